"""Dictionary encoding: replace repeated strings with integer codes to reduce shuffle and sort size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
)

from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize

Decoder = Callable[[DataFrame], DataFrame]

# The codebook is broadcast to every task, so its size must be bounded.
MAX_CODES = 10_000
# Codes are assigned within this many hash buckets, so no single task processes all values.
CODEBOOK_BUCKETS = 1_024


def dictionary_encode(
    df: DataFrame, columns: Sequence[str], code_col: str
) -> tuple[DataFrame, Decoder]:
    """Replace ``columns`` with the integer column ``code_col``, returning the encoded DataFrame and a decoder.

    Null is encoded like any other value. Decoding is a projection, so it preserves partitioning and row order.
    With more than ``MAX_CODES`` distinct combinations, ``df`` is returned unchanged and the decoder is a no-op.
    """
    combinations = (
        df.select(struct(*columns).alias("texts")).distinct().limit(MAX_CODES + 1)
    )
    # Materialize so that encoding and decoding see the entries in the same order.
    codebook = materialize(combinations.agg(collect_list("texts").alias("entries")))
    if codebook.select(size("entries")).first()[0] > MAX_CODES:
        return df, lambda unencoded: unencoded

    def decode(encoded: DataFrame) -> DataFrame:
        decoded = encoded.withColumn(code_col, get(codebook.scalar(), code_col))
        return decoded.select("*", f"{code_col}.*").drop(code_col)

    code_lookup = codebook.select(
        posexplode("entries").alias(code_col, "texts")
    ).select(code_col, "texts.*")
    return (
        lookup_join(df, broadcast(code_lookup), columns, null_safe=True).drop(*columns),
        decode,
    )


def build_codebook(df: DataFrame, columns: Sequence[str], code_col: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with a unique, deterministic code in ``code_col``.

    Unlike :func:`dictionary_encode`, this materializes and broadcasts nothing. It suits plans that group by the code
    and join the values back to a small result. The all-null combination gets no code, so it is grouped together
    with the unmatched rows of a left join.
    """
    bucket = pmod(F.hash(*columns), lit(CODEBOOK_BUCKETS))
    row_num = (
        row_number().over(Window.partitionBy(bucket).orderBy(*columns)).cast("bigint")
    )
    return (
        df.select(*columns)
        .dropna("all")
        .distinct()
        .withColumn(code_col, row_num * CODEBOOK_BUCKETS + bucket)
    )
