from winnowry import cli
from winnowry.llm import jobs

if __name__ == "__main__":
    cli.main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
