"""Load supplier price lists from pipe-delimited records: ``product|supplier|quantity|cost|comment``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, size, split, trim, when

from cratebook.sinks.folders import replace_folders
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import OFFER_RECORDS
from cratebook.workspace import resolve_output_dir

FIELD_TYPES = {
    "ps_partkey": "bigint",
    "ps_suppkey": "bigint",
    "ps_availqty": "int",
    "ps_supplycost": "double",
    "ps_comment": "string",
}
HEADER_START = "PS_PARTKEY|"
KEY_FORMAT = "[0-9]{1,18}"
QUANTITY_FORMAT = "(-?[0-9]{1,9})?"
COST_FORMAT = r"([0-9]{1,12}(\.[0-9]{1,2})?)?"


def _matches_pattern(field: Column, pattern: str) -> Column:
    # Anchor with \z because $ also matches before a trailing newline.
    return field.rlike(rf"\A{pattern}\z")


def parse_offers(records: DataFrame) -> DataFrame:
    """Parse each record into typed offer columns, or set ``reject_reason`` to the first failed check.

    The comment is everything after the fourth delimiter and may contain pipes. Quotes are treated as literals.
    """
    text, tokens = col("st_text"), col("_pieces")
    partkey, suppkey, quantity, cost = (trim(get(tokens, index)) for index in range(4))
    reject_reason = (
        when(text.isNull() | (text == ""), "empty")
        .when(text.startswith(HEADER_START), "header")
        .when(size(tokens) < len(FIELD_TYPES), "fields")
        .when(
            ~(
                _matches_pattern(partkey, KEY_FORMAT)
                & _matches_pattern(suppkey, KEY_FORMAT)
            ),
            "key",
        )
        .when(~_matches_pattern(quantity, QUANTITY_FORMAT), "quantity")
        .when(~_matches_pattern(cost, COST_FORMAT), "cost")
    )
    fields = (partkey, suppkey, quantity, cost, get(tokens, 4))
    typed_columns = {
        name: when(isnull("reject_reason") & (field != ""), field).cast(data_type)
        for (name, data_type), field in zip(FIELD_TYPES.items(), fields, strict=True)
    }
    return (
        records.withColumn("_pieces", split(text, r"\|", len(FIELD_TYPES)))
        .withColumn("reject_reason", reject_reason)
        .withColumns(typed_columns)
        .drop("_pieces")
    )


def offers_stage_load(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse staged price lists into ``offers_accepted`` and write invalid records to ``offers_quarantine``.

    Both directories are overwritten, so reruns are idempotent. Returns the validation result for every record.
    """
    parsed = parse_offers(RawLayer(spark, raw_dir).read(OFFER_RECORDS))
    accepted = parsed.filter("reject_reason IS NULL").selectExpr(
        *FIELD_TYPES, "st_loaded_at AS ps_loaded_at"
    )
    rejected = parsed.filter("reject_reason IS NOT NULL").drop(*FIELD_TYPES)
    replace_folders(
        spark,
        resolve_output_dir(spark, out_dir),
        offers_accepted=accepted,
        offers_quarantine=rejected,
    )
    return parsed.select("st_recordkey", *FIELD_TYPES, "reject_reason")
