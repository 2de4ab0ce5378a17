"""Bloom filtering that drops most unmatched rows without shuffling them, for key sets of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# With under 2,000 partitions, the filter has at most 4 million rows of two bigints.
WORDS_PER_PARTITION = 1 << 11
BITS_PER_KEY = 3


def bloom_filter_rows(
    df: DataFrame, keys: DataFrame, key_col: str, partition_id: Column
) -> DataFrame:
    """Return rows of ``df`` whose ``key_col`` is in ``keys`` (null-safe), plus some false positives.

    ``df`` is not shuffled. Each ``partition_id`` gets a fixed-size segment of the Bloom filter, so a saturated
    partition that passes all its rows does not raise the false positive rate of the others.
    """
    key_hash = xxhash64(key_col)
    word_index = partition_id.cast("bigint") * WORDS_PER_PARTITION + pmod(
        shiftright(key_hash, 32), lit(WORDS_PER_PARTITION)
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(`{key_col}`) >> {6 * n} & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )
