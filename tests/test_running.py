"""Tests for the CLI, checkpoint storage and output path validation."""

from types import SimpleNamespace

import pytest

from tests.support import read_output_lines
from winnowry import catalog, cli, filesystem, workspace
from winnowry.plans.events import clean_events


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in catalog.discover_jobs())]
)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: winnowry" in capsys.readouterr().out


def test_cli_options_are_parsed_to_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    assert (
        parse_args(
            ["merge_late_sessions", "in", "--cutoff", "1970-01-02"]
        ).cutoff.timestamp()
        == 86_400
    )
    assert parse_args(["load_flights", "in", "--year", "2008"]).year == 2008
    options = parse_args(["clean_events", "in", "--strict", "--time-formats", "a", "b"])
    assert (options.strict, options.time_formats, options.output) == (
        True,
        ["a", "b"],
        None,
    )


def test_cli_runs_job_end_to_end(spark, data, tmp_path):
    cli.main(
        [
            "summarize_sessions",
            data,
            "--output",
            f"{tmp_path}/text",
            "--result",
            f"{tmp_path}/table",
        ]
    )
    result_rows = spark.read.parquet(f"{tmp_path}/table").collect()
    assert (
        read_output_lines(tmp_path / "text")
        == sorted(row.summary for row in result_rows)
        != []
    )


def test_rejects_output_path_containing_input(spark, tmp_path):
    log_path = tmp_path / "event_log"
    log_path.write_text("{}")
    for source, output in (
        (str(log_path), f"file://{tmp_path}/"),
        (str(tmp_path), str(log_path)),
    ):
        with pytest.raises(ValueError, match="holds the input"):
            clean_events(spark, source, output)
    assert log_path.exists()


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(5)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_temp_dir(master):
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace._get_local_temp_dir(SimpleNamespace(master=master))


def test_only_short_lived_results_are_cleaned_up(spark):
    retained_df = workspace.materialize(spark.range(5))
    with workspace.short_lived_results(spark):
        temp_files = workspace.checkpoint(spark.range(5)).inputFiles()
    assert temp_files and not any(filesystem.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 5
