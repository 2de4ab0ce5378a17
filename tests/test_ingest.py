from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark.sql.types import StructType

from cratebook.files import Files
from cratebook.ingest.changes import (
    CHANGE_COLUMN_MAP,
    CurrentOrders,
    orders_change_merge,
)
from cratebook.ingest.compaction import lineitems_compaction
from cratebook.ingest.deliveries import MissingColumnError, load_order_deliveries
from cratebook.ingest.erasure import ErasureError, dormant_customer_erasure
from cratebook.ingest.history import customer_history
from cratebook.ingest.price_lists import offers_stage_load
from cratebook.ingest.smoke import sample_copy
from cratebook.sinks.buckets import MIN_BUCKET_WIDTH
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    OFFER_RECORDS,
    ORDER_CHANGES,
    ORDERS,
    PARTSUPP,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    collect_rows,
)
from tests.support.jobs import SQL_DEFINITIONS
from tests.support.lakes import DEFAULT_LOAD_TIME, make_records, write_lake
from tests.support.stored import list_data_files, is_ascending


def test_sample_copy_previews_distinct_rows_and_overwrites_target(
    spark, tmp_path, capsys
):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    spark.range(1000).write.parquet(source)
    for _ in range(2):
        sample_copy(spark, str(tmp_path), source=source, target=target)
    copied_rows = collect_rows(spark.read.parquet(target))
    assert len(copied_rows) == len(set(copied_rows)) == 100
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_price_list_load_accepts_or_quarantines_records_idempotently(
    spark, tmp_path, out_dir
):
    # Synthetic input: a duplicated, padded record with pipes in its comment, and a record with a decimal comma.
    raw_lines = [" 07 |2|| 4.5 |a|b", " 07 |2|| 4.5 |a|b", "1|2|3|4,5|x"]
    staged_rows = make_records(
        "st_recordkey st_file st_text",
        *((key, "list.txt", text) for key, text in enumerate(raw_lines)),
    )
    lake = write_lake(tmp_path / "lake", {OFFER_RECORDS: staged_rows})
    for _ in range(2):
        offers_stage_load(spark, lake, out_dir)

    accepted_df, quarantined_df = (
        spark.read.parquet(f"{out_dir}/offers_{name}")
        for name in ("accepted", "quarantine")
    )
    assert accepted_df.schema == StructType.fromDDL(PARTSUPP.schema)
    assert_rows_equal(accepted_df, [(7, 2, None, 4.5, "a|b", DEFAULT_LOAD_TIME)] * 2)
    assert_rows_equal(
        quarantined_df.select("st_file", "st_text", "reject_reason"),
        [("list.txt", raw_lines[2], "cost")],
    )


def test_deliveries_with_schema_drift_load_into_one_table(spark, tmp_path, out_dir):
    common_columns = "1 AS O_ORDERKEY, 2L AS o_custkey, ' f' AS o_orderstatus, 9.5 AS o_totalprice, '' AS o_orderpriority"
    drifted_columns = {
        1: "'2024-03-10' AS O_ORDERDATE",
        2: "TIMESTAMP_NTZ '2024-03-10 23:30:00' AS o_orderdate, 'desk' AS o_clerk",
        10: "DATE '2024-03-10' AS o_orderdate, 'desk' AS o_clerk, true AS o_unheard_of",
    }
    for delivery, columns in drifted_columns.items():
        spark.sql(f"SELECT {columns}, {common_columns}").write.parquet(
            f"{tmp_path}/in/delivery={delivery}"
        )
    assert_rows_equal(
        load_order_deliveries(spark, f"{tmp_path}/in", out_dir),
        [
            (
                delivery,
                1,
                2,
                " f",
                9.5,
                date(2024, 3, 10),
                "",
                "desk" if delivery > 1 else None,
            )
            for delivery in drifted_columns
        ],
    )


def test_missing_required_column_error_names_delivery_and_column(
    spark, awkward_lake, tmp_path, out_dir
):
    RawLayer(spark, awkward_lake).read(ORDERS).drop("o_totalprice").write.parquet(
        f"{tmp_path}/in/delivery=4"
    )
    with pytest.raises(MissingColumnError, match="delivery 4 lacks o_totalprice"):
        load_order_deliveries(spark, f"{tmp_path}/in", out_dir)
    assert not list_data_files(out_dir)


def test_merge_handles_out_of_order_and_overlapping_batches(
    spark, awkward_lake, out_dir
):
    raw = RawLayer(spark, awkward_lake)
    orders = CurrentOrders(spark, out_dir)
    orders.start_from(raw.current(ORDERS, *CHANGE_COLUMN_MAP))
    for batch_filter in ("ch_seq > 250", "ch_seq % 2 = 0", "ch_seq < 300"):
        orders.merge(raw.read(ORDER_CHANGES).filter(batch_filter))
    assert_matches_sql(
        orders.read(), SQL_DEFINITIONS["orders_change_merge"], awkward_lake
    )


@pytest.mark.parametrize("moves_before_stop", [1, 2, 3])
def test_merge_recovers_from_interruption_between_file_moves(
    spark, tmp_path, out_dir, monkeypatch, moves_before_stop
):
    keys = [1, 2, 4 * MIN_BUCKET_WIDTH, 4 * MIN_BUCKET_WIDTH + 1]
    changes = make_records(
        "ch_seq ch_op ch_orderkey ch_totalprice",
        (1, "U", keys[0], 2.0),
        (2, "D", keys[2], None),
    )
    tables = {
        ORDERS: make_records("o_orderkey o_totalprice", *((key, 1.0) for key in keys)),
        ORDER_CHANGES: changes,
    }
    lake = write_lake(tmp_path / "lake", tables)
    original_move = Files.move
    completed_moves = []

    def move_or_interrupt(fs: Files, source: str, target: str) -> None:
        if len(completed_moves) == moves_before_stop:
            raise KeyboardInterrupt
        completed_moves.append(original_move(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "move", move_or_interrupt)
        orders_change_merge(spark, lake, out_dir)
    merged_df = orders_change_merge(spark, lake, out_dir).select(
        "o_orderkey", "o_totalprice", "origin"
    )
    assert_rows_equal(
        merged_df,
        [(keys[0], 2.0, "updated"), (keys[1], 1.0, "kept"), (keys[3], 1.0, "kept")],
    )


def test_compaction_writes_full_rows_sorted_within_ship_month_partitions(
    spark, awkward_lake, out_dir, schema
):
    lineitems_compaction(spark, awkward_lake, out_dir, schema)
    files = list_data_files(out_dir, "lineitems_current")
    columns = StructType.fromDDL(LINEITEM.schema).names
    current_df, null_key_df = (
        spark.table(f"{schema}.lineitems_{name}") for name in ("current", "keyless")
    )

    assert_rows_equal(
        current_df.select(*columns),
        query_duckdb(awkward_lake, "SELECT * FROM current_lines"),
    )
    assert_rows_equal(
        null_key_df,
        query_duckdb(
            awkward_lake, "SELECT * FROM raw_lineitem WHERE l_orderkey IS NULL"
        ),
    )
    assert (
        len(list(groupby(path.parent for path in files)))
        == current_df.select("ship_month").distinct().count()
    )
    assert all(is_ascending([path], *LINEITEM.key) for path in files)


def test_erasure_covers_all_rows_of_dormant_customers_only_and_is_idempotent(
    spark, tmp_path, out_dir, schema
):
    before_cutoff = datetime(2022, 12, 31)
    cutoff = datetime(2023, 1, 1)
    tables = {
        CUSTOMER: make_records(
            "c_custkey c_name c_loaded_at",
            (1, "", before_cutoff),
            (2, "b", cutoff),
            (3, "c", before_cutoff),
            (4, "d", before_cutoff),
        ),
        ORDERS: make_records(
            "o_orderkey o_custkey o_orderdate o_comment o_loaded_at",
            *[
                (1, 2, before_cutoff.date(), "first", before_cutoff),
                (1, 1, before_cutoff.date(), "moved", cutoff),
            ],
            *[
                (3, 3, cutoff.date(), "recent", cutoff),
                (4, 4, None, "undated", before_cutoff),
            ],
        ),
        LINEITEM: make_records(
            "l_orderkey l_comment", (1, "x"), (1, "x"), (3, "y"), (None, "z")
        ),
    }
    lake = write_lake(tmp_path / "lake", tables)
    for _ in range(2):
        assert_rows_equal(
            dormant_customer_erasure(spark, lake, out_dir, schema),
            [
                (1, True, 1, 2, 2, 5, 0),
                (2, False, 1, 0, 0, 0, 1),
                (3, False, 1, 1, 1, 0, 3),
                (4, False, 1, 1, 0, 0, 2),
            ],
        )
        expected_sql = "SELECT * REPLACE (if(l_orderkey = 1, NULL, l_comment) AS l_comment) FROM raw_lineitem"
        assert_matches_sql(spark.table(f"{schema}.erased_lineitem"), expected_sql, lake)


def test_erasure_fails_if_personal_data_remains(
    spark, tmp_path, out_dir, schema, monkeypatch
):
    monkeypatch.setattr("cratebook.ingest.erasure.erase", lambda df, table, keys: df)
    dormant_customers = make_records(
        "c_custkey c_name c_loaded_at", (1, "a", datetime(2021, 1, 1))
    )
    lake = write_lake(tmp_path / "lake", {CUSTOMER: dormant_customers})
    with pytest.raises(ErasureError):
        dormant_customer_erasure(spark, lake, out_dir, schema)


def test_history_adds_scd2_version_only_when_nation_or_segment_changes(
    spark, tmp_path, out_dir
):
    days = [datetime(2024, 1, day) for day in range(1, 6)]
    snapshots = [
        (1, 0, None, 5.0),
        (1, 0, None, 6.0),
        (1, 0, "TRADE", 6.0),
        (1, 0, None, 6.0),
        (1, 0, None, 7.0),
    ]
    rows = make_records(
        "c_custkey c_nationkey c_mktsegment c_acctbal c_loaded_at",
        *((*snapshot, day) for snapshot, day in zip(snapshots, days, strict=True)),
    )
    lake = write_lake(tmp_path / "lake", {CUSTOMER: rows * 2})
    for _ in range(2):
        assert_rows_equal(
            customer_history(spark, lake, out_dir),
            [
                (1, 1, 0, None, days[0], days[2]),
                (1, 2, 0, "TRADE", days[2], days[3]),
                (1, 3, 0, None, days[3], None),
            ],
        )
