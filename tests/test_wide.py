"""The wide table's string columns are dictionary-encoded for shuffles and decoded to their original values."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from cratebook.definitions import load_sql_definition
from cratebook.marts.wide import order_lines_wide
from cratebook.operators import codebook
from cratebook.sources.tables import CUSTOMER, LINEITEM, ORDERS, PART
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.lakes import make_records, write_lake
from tests.support.session import create_non_adaptive_session, find_plan_nodes
from tests.support.stored import list_data_files, is_ascending

ENCODED_STRING_COLUMNS = {
    "c_mktsegment",
    "customer_nation",
    "customer_region",
    "supplier_nation",
    "p_type",
    "p_container",
}


def test_lines_are_shuffled_and_sorted_without_decoded_strings(
    spark, awkward_lake, out_dir, schema, monkeypatch
):
    seen_columns = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        for node in (
            *find_plan_nodes(writer._df, "Exchange"),
            *find_plan_nodes(writer._df, "Sort"),
        ):
            if "l_linenumber" in (columns := set(node.schema().fieldNames())):
                seen_columns.update(columns)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    order_lines_wide(create_non_adaptive_session(spark), awkward_lake, out_dir, schema)
    assert seen_columns and not seen_columns & ENCODED_STRING_COLUMNS
    assert all(is_ascending([path], *LINEITEM.key) for path in list_data_files(out_dir))


@pytest.mark.parametrize(
    "max_codes", [codebook.MAX_CODES, 2], ids=["coded", "too many kinds to code"]
)
def test_preserves_null_empty_and_duplicate_strings(
    spark, tmp_path, out_dir, schema, monkeypatch, max_codes
):
    monkeypatch.setattr(codebook, "MAX_CODES", max_codes)
    parts = [
        (1, "TIN", None),
        (2, None, "TIN"),
        (3, None, None),
        (4, "", ""),
        (5, "tin ", "BOÎTE"),
    ]
    lines = [(key % 3, key, key) for key in range(7)] + [(1, 9, None), (None, 1, 1)]
    tables = {
        PART: make_records("p_partkey p_type p_container", *parts, *parts),
        LINEITEM: make_records("l_orderkey l_linenumber l_partkey", *lines, *lines),
        ORDERS: make_records(
            "o_orderkey o_custkey o_orderdate",
            (1, 1, date(2024, 3, 5)),
            (2, None, None),
        ),
        CUSTOMER: make_records("c_custkey c_mktsegment", (1, ""), (1, "")),
    }
    lake = write_lake(tmp_path / "lake", tables)
    wide_df = order_lines_wide(spark, lake, out_dir, schema)
    assert_matches_sql(wide_df, load_sql_definition("marts", "order_lines_wide"), lake)


def test_dictionary_encoding_is_skipped_for_high_cardinality_columns(spark):
    df = spark.range(codebook.MAX_CODES + 1).selectExpr("string(id) AS name")
    encoded_df, decode = codebook.dictionary_encode(df, ["name"], "code")
    assert encoded_df.columns == ["name"]
    assert_rows_equal(
        decode(encoded_df), [(str(i),) for i in range(codebook.MAX_CODES + 1)]
    )
