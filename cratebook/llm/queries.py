"""Jobs that run the operators on a corpus directory with the project's standard settings.

The directory contains ``documents.parquet`` and, as needed, ``labels``, ``benchmark`` and ``embeddings``.
Each job reads its input tables in full and returns a comparatively small report.
"""

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    size,
)

from cratebook import files
from cratebook.llm.chat import ChatTemplate, format_chats
from cratebook.llm.corpus import CHUNK_ROWS, join_decisions
from cratebook.llm.decontamination import find_contamination
from cratebook.llm.importance import gumbel_top_k, compute_importance_weights
from cratebook.llm.language import identify_languages, train_language_model
from cratebook.llm.license_templates import MENTIONS
from cratebook.llm.licenses import distinct_labels, scan_licenses
from cratebook.llm.mixing import plan_mix
from cratebook.llm.near_duplicates import cluster_near_duplicates
from cratebook.llm.neighbours import find_nearest_neighbours
from cratebook.llm.reply_trees import turns_to_messages
from cratebook.llm.token_store import TokenStore
from cratebook.llm.toxicity import score_toxicity, train_toxicity_chain
from cratebook.operators.ordered import row_number, sliced_window
from cratebook.workspace import materialize, resolve_output_dir

SOURCE_WEIGHTS = [5, 2, 1]
HOLDOUT_MODULUS = 5
QUERY_ID_MODULUS = 50
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
# Common insults. The labels only say whether a text is toxic; this pattern identifies insults among toxic texts.
INSULT_PATTERN = r"(?i)\b(dumb|fool|idiot|imbecile|jerk|loser|moron|stupid)"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in ``docs``, sorted by code point with nulls last."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    ranked_sources = sliced_window(
        sources, [], ["unnamed", "source"], place=row_number()
    )
    weight_index = ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked_sources.select(
        "source", lit(SOURCE_WEIGHTS)[weight_index].alias("weight")
    )


def store_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Write the token ids of ``docs`` to ``<out_dir>/tokens``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    store = TokenStore(
        docs.sparkSession,
        files.join(resolve_output_dir(docs.sparkSession, out_dir), "tokens"),
    )
    store.write(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return store


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the words sampled per document (``taken``) for a mix of 150% of the corpus, capped at two copies each."""
    docs = read_table(spark, corpus_dir, "documents")
    return plan_mix(docs, assign_source_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
        "repeats",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = (F.crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(
        0
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's spam, insult and toxicity probabilities, along with a ``toxic`` flag."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_toxic = col("toxic") == 1
    categories = {
        "spam": col("quality") == 0,
        "insult": is_toxic & col("text").rlike(INSULT_PATTERN),
        "toxic": is_toxic,
    }
    scores = score_toxicity(
        docs,
        train_toxicity_chain(
            docs, labels.select("doc_id", "quality", "toxic"), categories
        ),
    )
    return scores.select("doc_id", "toxic", "toxic_score", "insult_score", "spam_score")


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license ``labels``, and the count and positions of mentions of the four base licenses."""
    scan_results = scan_licenses(read_table(spark, corpus_dir, "documents"))
    with_base_mentions = scan_results.withColumn(
        "base", F.filter("matches", lambda match: match.label.isin(*dict(MENTIONS)))
    )
    return with_base_mentions.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), vectors
    )


def quality_selection(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the high-quality documents, and a ``selected`` flag.

    The sampling fraction is the fraction of high-quality labels, or 1 if there are no labels. The target
    model is fitted on all documents labelled high quality. Duplicate labels do not affect that model.
    """
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    high_quality_ids = materialize(
        labels.filter("quality = 1").select("doc_id").dropna().distinct()
    )
    texts = docs.select("doc_id", "text")
    target_texts = join_decisions(
        texts, high_quality_ids, {"doc_id": col("doc_id")}, "left_semi"
    ).select("document.text")
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return gumbel_top_k(
        compute_importance_weights(docs, target_texts),
        round(sample_fraction * docs.count()),
    )


def token_checksums(
    spark: SparkSession, corpus_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the corpus as token ids, then read back each document's offset, token count and CRC-32."""

    @arrow_udf("bigint")
    def crc32(documents: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in documents],
            pa.int64(),
        )

    stored_tokens = store_tokens(
        read_table(spark, corpus_dir, "documents"), out_dir
    ).read()
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item ids."""
    contamination = find_contamination(
        *(read_table(spark, corpus_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, with ``keep`` flagging the cluster's representative."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents")).drop(
        "text_hash"
    )


def chat_checksums(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a log of turns, then parse the output to compute digests of each conversation's turns and loss mask.

    Rows with a null ``conv_id`` belong to no conversation and are dropped.
    """
    chats = format_chats(turns_to_messages(conversations), template)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for row in range(len(batch))
            for part in batch.slice(row, 1).to_pylist()
        )
        digests = (
            {"conv_id": conv_id, **_compute_digests(conv_parts, template)}
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, CHUNK_ROWS)):
            yield pa.RecordBatch.from_pylist(rows)

    digest_schema = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    large_chats = (
        chats.filter("large")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        chats.filter("NOT large")
        .union(large_chats)
        .mapInArrow(hash_conversations, f"conv_id bigint, {digest_schema}")
    )


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    """Compute a conversation's digests by streaming its parts in order, since SHA-256 cannot be parallelised."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(formatted := part["formatted"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(formatted[span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
