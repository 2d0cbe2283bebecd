"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def find_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first file found at or under ``pattern``, skipping hidden and marker files."""
    fs, hadoop_path = _resolve(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path, without a trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""

    def qualify(raw_path: str) -> str:
        fs, hadoop_path = _resolve(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify(path).startswith(qualify(directory))


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Delete a directory when the application exits. Use only on directories this application created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def delete_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories this application created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
