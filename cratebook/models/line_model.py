"""A regression model over order lines, or other rows, that can be saved and loaded to score new data.

Categorical features are hashed into a fixed-size vector. Supplier and product keys have too high a cardinality
for that, so they are target-encoded: each key gets the mean label of its training rows, shrunk towards the
global mean. The encodings are stored as tables and joined, so nothing held in memory grows with the data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    try_divide,
    var_pop,
)

from cratebook import files
from cratebook.files import Files
from cratebook.operators.joins import lookup_join
from cratebook.sinks.folders import COMMIT_MARKER, write_new
from cratebook.workspace import materialize, generate_unique_name

HASHED_FEATURES = 1 << 10
# Target encoding smoothing: the global mean has the same weight as this many lines.
PRIOR_LINES = 10
REG_PARAM = 0.003
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class ModelSpec:
    """A model's input columns. String ``features`` are categorical; numeric ones must not be null."""

    name: str
    is_classifier: bool
    features: tuple[str, ...]
    tracked_keys: tuple[str, ...]

    def estimator(self, max_iterations: int) -> Pipeline:
        input_columns = [
            *self.features,
            *(f"{key}_record" for key in self.tracked_keys),
        ]
        regression_cls = LogisticRegression if self.is_classifier else LinearRegression
        return Pipeline(
            stages=[
                FeatureHasher(
                    inputCols=input_columns,
                    outputCol="features",
                    numFeatures=HASHED_FEATURES,
                ),
                regression_cls(
                    weightCol="count",
                    regParam=REG_PARAM,
                    maxIter=max_iterations,
                    tol=1e-4,
                    aggregationDepth=3,
                ),
            ]
        )


@dataclass(frozen=True)
class LineModel:
    spec: ModelSpec
    regression: PipelineModel
    track_records: Mapping[str, DataFrame]

    @classmethod
    def train(
        cls, spec: ModelSpec, examples: DataFrame, out_dir: str, max_iterations: int
    ) -> "LineModel":
        """Fit a model to the ``label`` of ``examples``, and save it as a new version under ``out_dir``.

        Training stops when the loss converges or after ``max_iterations``.
        """
        folder = files.join(out_dir, spec.name, generate_unique_name())
        examples = examples.select(
            *spec.features, *spec.tracked_keys, col("label").cast("double")
        )
        global_mean, variance = (
            examples.agg(avg("label"), var_pop("label")).fillna(0).first()
        )

        training_df = examples
        for key in spec.tracked_keys:
            totals = examples.groupBy(key).agg(
                F.sum("label").alias("total"), count("*").alias("lines")
            )
            encoding = _target_encode(spec, global_mean, col("total"), col("lines"))
            write_new(
                totals.withColumn(f"{key}_record", encoding), files.join(folder, key)
            )
            # Leave out each row's own label, or target leakage would make the model overfit keys with few rows.
            leave_one_out = _target_encode(
                spec, global_mean, col("total") - col("label"), col("lines") - 1
            )
            encodings_df = examples.sparkSession.read.parquet(files.join(folder, key))
            training_df = (
                lookup_join(training_df, encodings_df, key)
                .withColumn(f"{key}_record", leave_one_out)
                .drop("total", "lines")
            )

        if variance:
            # Fitting makes many passes over the data, so collapse duplicate examples into rows weighted by count.
            weighted_df = training_df.groupBy(
                *training_df.drop(*spec.tracked_keys).columns
            ).count()
            regression = spec.estimator(max_iterations).fit(materialize(weighted_df))
        else:
            constant_predictor = SQLTransformer(
                statement=f"SELECT *, double({global_mean!r}) AS prediction FROM __THIS__"
            )
            regression = PipelineModel([constant_predictor])
        regression.save(files.join(folder, "regression"))
        Files(examples.sparkSession, folder).write_text(
            files.join(folder, COMMIT_MARKER), ""
        )
        return cls(
            spec,
            regression,
            _read_target_encodings(examples.sparkSession, spec, folder),
        )

    @classmethod
    def load(cls, spark: SparkSession, spec: ModelSpec, out_dir: str) -> "LineModel":
        """Load the latest committed model version under ``out_dir``."""
        root = files.join(out_dir, spec.name)
        fs = Files(spark, root)
        for version in reversed(fs.names(root)):
            folder = files.join(root, version)
            if fs.exists(files.join(folder, COMMIT_MARKER)):
                regression = PipelineModel.load(files.join(folder, "regression"))
                return cls(
                    spec, regression, _read_target_encodings(spark, spec, folder)
                )
        raise FileNotFoundError(f"no saved model in {root}")

    def score(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column: the expected label, which for a classifier is a probability."""
        encoded_df = df
        for key, encodings_df in self.track_records.items():
            encoded_df = lookup_join(
                encoded_df, encodings_df.select(key, f"{key}_record"), key
            ).fillna(0, [f"{key}_record"])
        scored = self.regression.transform(encoded_df)
        estimate = (
            vector_to_array("probability")[1]
            if "probability" in scored.columns
            else col("prediction")
        )
        return scored.select(*df.columns, estimate.alias("estimate"))


def _target_encode(
    spec: ModelSpec, global_mean: float, label_sum: Column, row_count: Column
) -> Column:
    """Return the smoothed mean label's offset from ``global_mean``, in log odds for a classifier."""
    smoothed_mean = (label_sum + PRIOR_LINES * global_mean) / (row_count + PRIOR_LINES)
    offset = (
        log(
            try_divide(
                smoothed_mean * (1 - global_mean), (1 - smoothed_mean) * global_mean
            )
        )
        if spec.is_classifier
        else smoothed_mean - global_mean
    )
    return coalesce(offset, lit(0.0))


def _read_target_encodings(
    spark: SparkSession, spec: ModelSpec, folder: str
) -> dict[str, DataFrame]:
    return {
        key: spark.read.parquet(files.join(folder, key)) for key in spec.tracked_keys
    }
