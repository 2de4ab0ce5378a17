import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cratebook.llm.ftrl import TrainingProblem
from cratebook.llm.language import train_language_model
from cratebook.llm.toxicity import train_toxicity_chain
from tests.llm.support import create_df

IDS = range(10)


class RecordingTrainer:
    """Stub trainer that records the IDs of its training examples and returns zero weights."""

    def __init__(self):
        self.ids = []

    def fit(self, examples: DataFrame, problem: TrainingProblem) -> np.ndarray:
        self.ids += [row.doc_id for row in examples.select("doc_id").collect()]
        return np.zeros(problem.allowed.shape)


@pytest.fixture(scope="module")
def docs(spark):
    duplicate_id_rows = [(0, f"version {n % 100}", "aa") for n in range(300)]
    return create_df(
        spark,
        duplicate_id_rows + [(n, "plain", "aa") for n in IDS],
        "doc_id bigint, text string, lang string",
    )


def test_language_training_deduplicates_examples_by_id(docs):
    trainer = RecordingTrainer()
    train_language_model(docs, max_examples=len(IDS), trainer=trainer)
    assert trainer.ids.count(0) == 1 and len(trainer.ids) <= len(IDS)


def test_toxicity_training_deduplicates_examples_by_id(spark, docs):
    trainer = RecordingTrainer()
    labels = create_df(spark, [(n, n % 2) for n in IDS] * 2, "doc_id bigint, toxic int")
    train_toxicity_chain(
        docs,
        labels,
        {"toxic": col("toxic") == 1},
        max_examples=len(IDS),
        trainer=trainer,
    )
    assert sorted(trainer.ids) == list(IDS)
