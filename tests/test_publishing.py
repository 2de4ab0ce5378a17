"""Readers get all old or all new rows wherever a publish stops, and marts come back in a new catalog."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from cratebook.cli import build_parser, run
from cratebook.files import Files
from cratebook.marts import reports
from cratebook.marts.reports import (
    CUSTOMERS_MART,
    LINEITEMS_MART,
    ORDERS_MART,
    SUPPLIERS_MART,
    lineitems_report,
)
from cratebook.marts.upkeep import declare_marts, lineitems_report_versions
from cratebook.sinks import versions
from cratebook.sinks.catalog import ExternalTable
from cratebook.sinks.versions import EXPIRED, get_versioned_table
from cratebook.sources.tables import LINEITEM
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.jobs import run_job
from tests.support.lakes import append_data_file, make_records, write_lake
from tests.support.stored import list_data_files


class PowerCut(BaseException):
    """Stops a publish without giving it a chance to tidy up."""


@contextmanager
def stopping_after(steps: int, module: object) -> Iterator[list[str]]:
    """Cut the power after so many writes, moves and catalog changes. Yields the names of those made."""
    made = []

    def counted(step: Callable) -> Callable:
        def take(*arguments: object) -> None:
            step(*arguments)
            made.append(step.__name__)
            if len(made) == steps:
                raise PowerCut

        return take

    with pytest.MonkeyPatch.context() as patch:
        for owner, name in [
            (module, "write_new"),
            (Files, "move"),
            (Files, "remove"),
            (ExternalTable, "serve"),
        ]:
            patch.setattr(owner, name, counted(getattr(owner, name)))
        try:
            yield made
        except PowerCut:
            pass


def write_lake_with_order_keys(folder: Path, *keys: int) -> str:
    return Path(
        write_lake(
            folder, {LINEITEM: [{"l_orderkey": key, "l_linenumber": 1} for key in keys]}
        )
    ).as_uri()


def test_a_report_is_served_whole_after_a_stop_at_any_step_and_a_rerun_mends_it(
    spark, tmp_path, schema
):
    old = write_lake_with_order_keys(tmp_path / "old", 1, 2)
    new = write_lake_with_order_keys(tmp_path / "new", 3, 4, 5)
    out_dir, served = (tmp_path / "out").as_uri(), []
    for steps in count(1):
        assert_rows_equal(
            lineitems_report(spark, old, out_dir, schema).select("L_ORDERKEY"),
            [(1,), (2,)],
        )
        with stopping_after(steps, reports) as made:
            lineitems_report(spark, new, out_dir, schema)
        table = spark.newSession().table(f"{schema}.lineitems")
        served.append(sorted(key for (key,) in collect_rows(table, "L_ORDERKEY")))
        if len(made) < steps:
            break
    assert served == [[1, 2]] + [[3, 4, 5]] * len(made)
    assert all("/lineitems_report/" in path for path in table.inputFiles())


def test_a_partitioned_version_is_served_whole_after_a_stop_at_any_step_and_can_be_finished(
    spark, tmp_path, schema
):
    old, new = (
        spark.range(first, first + 4).selectExpr("id", "string(id div 2) AS half")
        for first in (0, 2)
    )
    for steps in count(1):
        name = f"stopped_{steps}"
        get_versioned_table(spark, tmp_path.as_uri(), schema, name, "half").publish(old)
        with stopping_after(steps, versions) as made:
            get_versioned_table(spark, tmp_path.as_uri(), schema, name, "half").publish(
                new
            )
        assert_rows_equal(
            spark.newSession().table(f"{schema}.{name}"),
            collect_rows(new if "serve" in made else old),
        )
        get_versioned_table(spark, tmp_path.as_uri(), schema, name, "half").finish()
        assert_rows_equal(
            spark.table(f"{schema}.{name}"), collect_rows(new if steps > 1 else old)
        )
        if len(made) < steps:
            break


@pytest.mark.parametrize(
    "job", ["order_lines_wide", "lineitems_compaction", "lineitems_quarantine"]
)
def test_tables_as_large_as_the_lines_are_never_moved(
    spark, tmp_path, out_dir, schema, job
):
    lake = write_lake_with_order_keys(tmp_path / "lake", 1)
    run_job(job, spark, lake, out_dir=out_dir, schema=schema)
    first = set(Path(out_dir).rglob("*.parquet"))
    run_job(job, spark, lake, out_dir=out_dir, schema=schema)
    assert first and first < set(Path(out_dir).rglob("*.parquet")) == set(
        list_data_files(out_dir)
    )


def test_expiry_spares_the_served_and_newest_versions_and_deletes_only_its_own(
    spark, out_dir, schema
):
    get_versioned_table(spark, out_dir, schema, "numbers").publish(spark.range(1))
    table = get_versioned_table(spark, out_dir, schema, "numbers")
    for rows in (2, 3, 4):
        table.publish(spark.range(rows))
    table.roll_back()
    table.expire(keep=1)

    assert (
        table.served(),
        table.readable(),
        spark.table(f"{schema}.numbers").count(),
    ) == (3, [3, 4], 3)
    assert sorted(
        {int(path.parent.name[1:7]) for path in list_data_files(out_dir)}
    ) == [1, 3, 4]
    assert sorted(
        int(path.name[1:7]) for path in Path(out_dir, "numbers", EXPIRED).glob("v*")
    ) == [1, 2]


def test_each_version_action_finds_its_state_in_the_output_folder(
    spark, tmp_path, out_dir, schema
):
    lake = write_lake_with_order_keys(tmp_path / "lake", 1)

    def after(action: str) -> tuple:
        return lineitems_report_versions(spark, lake, out_dir, schema, action).first()[
            :3
        ]

    assert after("publish") == (1, "1", 1)
    append_data_file(tmp_path / "lake", LINEITEM, make_records("l_orderkey", (2,)))
    assert after("stage") == (1, "1", 1)
    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    assert after("finish") == (2, "1,2", 2)
    assert after("roll_back") == after("finish") == (1, "1,2", 1)
    with pytest.raises(LookupError, match="no earlier version"):
        after("roll_back")


def test_marts_are_declared_from_fitting_folders_only_with_a_warning_about_the_catalog(
    spark, out_dir, schema, caplog
):
    marts = (LINEITEMS_MART, ORDERS_MART, CUSTOMERS_MART, SUPPLIERS_MART)
    lineitems, orders, customers, suppliers = (
        spark.range(0).to(mart.row_type) for mart in marts
    )
    stored = (
        lineitems,
        orders.toDF(*map(str.upper, orders.columns)),
        customers,
        suppliers.drop("max_acctbal"),
    )
    for mart, rows in zip(marts, stored, strict=True):
        rows.write.parquet(mart.folder(out_dir))
    Path(CUSTOMERS_MART.folder(out_dir), "_temporary").mkdir()
    before = list_data_files(out_dir)

    assert (
        run(
            spark,
            build_parser().parse_args(
                ["declare_marts", "--out", out_dir, "--schema", schema]
            ),
        )
        == 0
    )
    declared = [("lineitems", "declared", 0), ("orders", "declared", 0)]
    refused = [
        ("customers", "missing", None),
        ("suppliers", "mismatch", None),
        ("parts", "missing", None),
    ]
    assert_rows_equal(
        declare_marts(spark, out_dir, schema).select("mart", "outcome", "row_count"),
        declared + refused,
    )
    assert {
        table.name for table in spark.catalog.listTables(schema) if table.namespace
    } == {"lineitems", "orders"}
    assert (
        spark.table(f"{schema}.orders").schema == ORDERS_MART.row_type
        and list_data_files(out_dir) == before
    )
    assert (
        "suppliers_report gets no table" in caplog.text
        and "in-memory catalog" in caplog.text
    )
