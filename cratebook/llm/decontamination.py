"""Detect and remove benchmark contamination in a corpus using only built-in Spark functions.

The benchmark's word n-grams are matched against every document n-gram with a broadcast hash join. Matches
are verified by comparing the words to rule out hash collisions. Only the matches and one row per document
are shuffled.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    explode_outer,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cratebook.llm.corpus import document_key, join_decisions
from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize

NGRAM_SIZE = 10
# Every non-alphanumeric ASCII character is a word separator.
SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = r"[a-zA-Z0-9\P{ASCII}]+"
MAX_BROADCAST_BYTES = 128 << 20
# Estimated broadcast table overhead per row and per array element (word or item id), excluding string data.
ROW_BYTES, ELEMENT_BYTES = 96, 16


def _tokenize_text() -> Column:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    lowered = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words")


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram (``window``) with its hash and the benchmark ``items`` that contain it."""
    items = benchmark.select(col("item_id").cast("string"), _tokenize_text()).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = items.withColumn("start", explode(starts)).withColumn(
        "window", F.slice("words", "start", ngram_size)
    )
    return ngrams.groupBy("window").agg(
        collect_set("item_id").alias("items"), xxhash64("window").alias("hash")
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark_ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return ``start``, ``stop`` and ``items`` per match, always keeping each document's rows at position 0."""
    key = document_key()
    positions = (
        docs.select(
            *(value.alias(name) for name, value in key.items()), _tokenize_text()
        )
        .withColumn(
            "start", explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
        )
        .withColumn("length", explode(lit(lengths)))
    )
    ngram = F.slice("words", col("start") + 1, col("length"))
    joined = positions.join(
        broadcast(benchmark_ngrams), xxhash64(ngram) == col("hash"), "left"
    )
    is_match = col("window").isNotNull() & (col("window") == ngram)
    return joined.filter(is_match | (col("start") == 0)).select(
        *key,
        size("words").cast("bigint").alias("n_words"),
        "start",
        when(is_match, col("start") + size("window")).alias("stop"),
        when(is_match, col("items")).alias("items"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find where each document's ``text`` shares ``ngram_size`` consecutive words with a benchmark item.

    A shorter item counts as a single n-gram; items without words are ignored. Returns ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered by a match), those words as sorted,
    disjoint ``spans`` (zero-based ``start``, exclusive ``stop``) and the sorted ``item_ids`` as strings.

    Null texts have no words. Rows with the same id and text are deduplicated. An item with a null id is
    matched but not listed. If the benchmark n-grams exceed ``max_broadcast_bytes``, they are broadcast in
    parts, with one pass over the documents per part and the same result.
    """
    ngrams = materialize(_build_benchmark_ngrams(benchmark, ngram_size))
    row_bytes = octet_length(concat_ws("", "window", "items")) + ROW_BYTES
    total_bytes, lengths = ngrams.agg(
        F.sum(row_bytes + ELEMENT_BYTES * (size("window") + size("items"))),
        collect_set(size("window")),
    ).first()
    n_parts = math.ceil((total_bytes or 1) / max_broadcast_bytes)
    matches_by_part = [
        materialize(
            _find_ngram_matches(
                docs,
                ngrams.filter(pmod("hash", lit(n_parts)) == part),
                lengths or [ngram_size],
            )
        )
        for part in range(n_parts)
    ]

    key = list(document_key())
    preceding_rows = (
        Window.partitionBy(*key)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = reduce(DataFrame.union, matches_by_part).withColumn(
        "reached", F.max("stop").over(preceding_rows)
    )
    is_span_start = col("stop").isNotNull() & (
        col("start") > coalesce("reached", lit(-1))
    )
    per_doc = (
        matches.withColumn("item_id", explode_outer("items"))
        .groupBy(*key, "n_words")
        .agg(
            sort_array(collect_set(when(is_span_start, col("start")))).alias("starts"),
            sort_array(collect_set(when(is_span_start, col("reached")))).alias(
                "earlier_stops"
            ),
            F.max("stop").alias("last_stop"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    spans = zip_with(
        "starts",
        "earlier_stops",
        lambda start, stop: struct(
            start.alias("start"), coalesce(stop, "last_stop").alias("stop")
        ),
    )
    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return per_doc.withColumn("spans", spans).select(
        *key, "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, including duplicates, in which :func:`find_contamination` found no match."""
    key = document_key()
    contaminated = materialize(findings.filter("n_hit > 0").select(*key))
    return join_decisions(docs, contaminated, key, "left_anti").select("document.*")


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the words matched in ``findings`` and their trailing separators, keeping every row of ``docs``.

    All other characters and columns are unchanged, and a text may end up empty. Words that become adjacent
    after a removal are not checked again.
    """
    key = document_key()
    packed = docs.select(
        struct("*").alias("document"),
        *(value.alias(name) for name, value in key.items()),
    )
    spans = materialize(findings.filter("n_hit > 0").select(*key, "spans"))
    text = col("document.text")
    clean_words = F.filter(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}[{SEPARATOR_CHARS}]*"), 0),
        lambda _, index: ~exists(
            "spans", lambda span: (span.start <= index) & (index < span.stop)
        ),
    )
    clean_text = concat_ws(
        "", regexp_extract(text, f"^[{SEPARATOR_CHARS}]*", 0), clean_words
    )
    document = col("document").withField(
        "text", when(col("spans").isNull(), text).otherwise(clean_text)
    )
    return (
        lookup_join(packed, spans, list(key), null_safe=True)
        .select(document.alias("document"))
        .select("document.*")
    )
