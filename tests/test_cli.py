import pytest

from cratebook.cli import build_parser, run
from cratebook.jobs import JOBS
from tests.support.compare import assert_matches_sql
from tests.support.jobs import SQL_DEFINITIONS
from tests.support.stored import list_data_files


def run_cli(spark, *arguments: str) -> int:
    return run(spark, build_parser().parse_args(arguments))


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=" ".join)
def test_help_is_printed(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*arguments, "--help"])
    assert "usage: cratebook" in capsys.readouterr().out


def test_report_runs_standalone_with_options(spark, awkward_lake, out_dir, schema):
    options = [
        "--raw",
        awkward_lake,
        "--out",
        out_dir,
        "--schema",
        schema,
        "--max-files",
        "1",
    ]
    assert run_cli(spark, "orders_report", *options) == 0
    assert len(list_data_files(out_dir, "orders_report")) == 1
    assert_matches_sql(
        spark.table(f"{schema}.orders"), SQL_DEFINITIONS["orders_report"], awkward_lake
    )


def test_result_of_job_without_sink_is_printed_or_written(
    spark, awkward_lake, out_dir, capsys
):
    assert run_cli(spark, "order_completeness", "--raw", awkward_lake) == 0
    assert "with_customer" in capsys.readouterr().out
    assert (
        run_cli(spark, "order_completeness", "--raw", awkward_lake, "--out", out_dir)
        == 0
    )
    output_df = spark.read.parquet(f"{out_dir}/order_completeness")
    assert_matches_sql(output_df, SQL_DEFINITIONS["order_completeness"], awkward_lake)


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report_batch", "--raw", "lake"])
    assert "--out" in capsys.readouterr().err


def test_failed_batch_exits_nonzero_and_reports_batch_id(
    spark, tmp_path, out_dir, schema, capsys
):
    options = [
        "--raw",
        str(tmp_path / "missing"),
        "--out",
        out_dir,
        "--schema",
        schema,
        "--batch-id",
        "nightly",
    ]
    assert run_cli(spark, "report_batch", *options) == 1
    assert "batch nightly failed" in capsys.readouterr().err
