"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. All but the last return rows of the input table, preserving
any extra columns. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cratebook.llm.decontamination import drop_contaminated, find_contamination
from cratebook.llm.language import filter_by_language, train_language_model
from cratebook.llm.mixing import mix_sources
from cratebook.llm.near_duplicates import drop_near_duplicates
from cratebook.llm.queries import read_table, assign_source_weights, store_tokens
from cratebook.workspace import cleanup_scratch_tables, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. A document's ``lang`` may be null, and duplicates are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null ids sort last. Null texts and texts with no words are deduplicated by exact match only.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    Null is treated as its own source. Texts with no words are dropped, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs, assign_source_weights(docs))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return the stored ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    Each copy of a document is stored at its own offset. A null text produces only the end-of-document token.
    """
    return store_tokens(docs, out_dir).read()


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result as Parquet.

    Token ids are written to ``<out_dir>/tokens``. ``out_dir`` defaults to a new directory in the shared workspace.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, out_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="folder under which the token ids are stored"
    )
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as spark:
        try:
            run(spark, args.corpus, args.out).selectExpr(
                "count(*) documents", "sum(n_tokens) tokens"
            ).show()
        finally:
            cleanup_scratch_tables(spark)


if __name__ == "__main__":
    main()
