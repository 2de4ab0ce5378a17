import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, repeat

from cratebook.llm.corpus import (
    BATCH_BYTES,
    BATCH_SETTING,
    map_texts,
    configure_arrow_batch_size,
)
from tests.llm.support import create_df
from tests.support.compare import assert_rows_equal


def test_arrow_batches_respect_byte_limit(spark):
    session, text_bytes = spark.newSession(), 100_000
    configure_arrow_batch_size(session)
    docs = session.range(100, numPartitions=1).select(
        repeat(lit("x"), text_bytes).alias("text")
    )
    sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    sizes = [row.n for row in sizes_df.collect()]
    assert sum(sizes) == 100 and max(sizes) * text_bytes <= BATCH_BYTES + text_bytes


def test_preserves_existing_session_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "16m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "16m"


def test_text_exceeding_batch_size_is_not_truncated(spark):
    docs = create_df(spark, [(1, "a"), (2, "x" * 2 * BATCH_BYTES), (3, None)])
    lengths = map_texts(
        docs,
        lambda texts: [np.array(pc.binary_length(texts), np.int64)],
        "length bigint",
    )
    assert_rows_equal(lengths, [(1, 1), (2, 2 * BATCH_BYTES), (3, 0)])
