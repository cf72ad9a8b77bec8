"""Train, save, apply and evaluate linear models on long-format features.

Linear models train in a bounded number of passes that each return one small gradient, so they scale to every device
in a country.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthscope.operators.joins import skew_join
from hearthscope.operators.ranking import with_row_number
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.workspace import materialize, materialize_as_table

log = logging.getLogger(__name__)

# Every feature gets a coefficient, however rare. L2 regularisation shrinks those supported by few rows.
RIDGE_PENALTY = 0.05


def is_held_out(key_col: str, salt: str) -> Column:
    """Flag about 20% of ids as the holdout set, using a deterministic hash that is independent of the label."""
    return F.pmod(F.xxhash64(F.lit(salt), key_col), 5) == 0


def index_features(features: DataFrame) -> DataFrame:
    """Assign each distinct `feature` a zero-based vector `position`, ordered by name."""
    numbered = with_row_number(
        materialize_as_table(features.select("feature").distinct()),
        [],
        ["feature"],
        "position",
    )
    return numbered.select(
        "feature", (F.col("position") - 1).cast("int").alias("position")
    )


def with_vectors(
    df: DataFrame,
    features: DataFrame,
    key_cols: Sequence[str],
    feature_index: DataFrame,
) -> DataFrame:
    """Add a sparse vector column, `features`, using the positions in the stored `feature_index`."""
    entries = F.sort_array(F.collect_list(F.struct("position", "value"))).alias(
        "entries"
    )
    joined = df.join(
        skew_join(features, feature_index, "feature").groupBy(*key_cols).agg(entries),
        list(key_cols),
        "left",
    )
    indices, values = (
        F.coalesce(f"entries.{field}", F.array()) for field in ("position", "value")
    )
    return joined.select("*", _sparse_vector(feature_index, indices, values)).drop(
        "entries"
    )


def _sparse_vector(feature_index: DataFrame, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON, the only way to avoid a Python UDF. A trailing 0 ensures it is never empty."""
    size = feature_index.count() + 1
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        F.struct(*(field.alias(name) for name, field in fields.items())).alias("vector")
    )
    vector = F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": size}})


@dataclass(frozen=True)
class Classification:
    """Classification task with labels 0 to `n_classes` - 1. Outputs `prediction` and a `probabilities` array."""

    n_classes: int = 2
    model_class = LogisticRegressionModel

    def estimator(self) -> Estimator:
        return LogisticRegression(regParam=RIDGE_PENALTY, maxIter=50, tol=1e-4)

    def unseen_labels(self, train_df: DataFrame) -> list[float]:
        seen = {row.label for row in train_df.select("label").distinct().collect()}
        return [float(label) for label in range(self.n_classes) if label not in seen]

    def outputs(self) -> list[Column]:
        return [
            F.col("prediction"),
            vector_to_array(F.col("probability")).alias("probabilities"),
        ]

    def grade(self, predictions: DataFrame) -> dict:
        confusion_counts = predictions.groupBy("label", "prediction").count().collect()
        n_rows = sum(count for _, _, count in confusion_counts)
        if not n_rows:
            return {"n_rows": 0}
        class_sizes = [
            sum(count for label, _, count in confusion_counts if label == k)
            for k in range(self.n_classes)
        ]
        metrics = {
            "n_rows": n_rows,
            "accuracy": sum(
                count
                for label, prediction, count in confusion_counts
                if label == prediction
            )
            / n_rows,
            "commonest_class_share": max(class_sizes) / n_rows,
        }
        if self.n_classes == 2 and all(class_sizes):
            scores = predictions.select(
                "label", F.col("probabilities")[1].alias("rawPrediction")
            )
            metrics["area_under_roc"] = BinaryClassificationEvaluator().evaluate(scores)
        return metrics


@dataclass(frozen=True)
class Regression:
    """Regression task with numeric labels. Outputs `prediction`, which is `fallback` if the training set is empty."""

    fallback: float
    model_class = LinearRegressionModel

    def estimator(self) -> Estimator:
        return LinearRegression(
            regParam=RIDGE_PENALTY, solver="l-bfgs", maxIter=50, tol=1e-4
        )

    def unseen_labels(self, train_df: DataFrame) -> list[float]:
        return [self.fallback] if train_df.isEmpty() else []

    def outputs(self) -> list[Column]:
        return [F.col("prediction")]

    def grade(self, predictions: DataFrame) -> dict:
        rmse = F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))
        metrics = predictions.agg(
            F.count("*").alias("n_rows"),
            rmse.alias("rmse"),
            F.stddev_pop("label").alias("label_sd"),
        )
        return metrics.first().asDict()


class StoredModel:
    """A model in a folder of its own: Spark's `model`, its table of `features` and its held-out `quality.json`."""

    def __init__(
        self, spark: SparkSession, path: str, task: Classification | Regression
    ) -> None:
        self.path = path
        self.task = task
        self._spark = spark
        self._files = FileSystem(spark, path)

    def index(self) -> DataFrame:
        """Read the index that maps each `feature` to the `position` of its coefficient."""
        return self._spark.read.parquet(f"{self.path}/features")

    def quality(self) -> dict:
        return json.loads(self._files.read_text(f"{self.path}/quality.json"))

    def learn(
        self, examples: DataFrame, features: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Train and save the model, evaluate the saved copy, and return its predictions for all examples.

        `examples` has one row per key, with a nullable `label` and a `held_out` flag. Labelled rows are used for
        evaluation if held out, and for training otherwise.
        """
        features = materialize(features)
        index_features(features).write.parquet(f"{self.path}/features")
        feature_index = self.index()
        examples = examples.withColumn("label", F.col("label").cast("double"))
        examples = materialize(
            with_vectors(examples, features, key_cols, feature_index)
        )
        has_label = F.col("label").isNotNull()
        train_df = examples.filter(has_label & ~F.col("held_out")).select(
            "label", "features"
        )
        self.task.estimator().fit(self._with_every_label(train_df, feature_index)).save(
            f"{self.path}/model"
        )

        predictions = materialize(self._apply(examples))
        metrics = self.task.grade(predictions.filter(has_label & F.col("held_out")))
        self._files.create_text(f"{self.path}/quality.json", json.dumps(metrics))
        log.info("held-out quality of %s: %s", self.path, metrics)
        return predictions

    def score(
        self, df: DataFrame, features: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Score new data, such as a later month, with the saved model."""
        return self._apply(with_vectors(df, features, key_cols, self.index()))

    def _apply(self, df: DataFrame) -> DataFrame:
        model = self.task.model_class.load(f"{self.path}/model")
        return (
            model.transform(df)
            .select(*df.columns, *self.task.outputs())
            .drop("features")
        )

    def _with_every_label(
        self, train_df: DataFrame, feature_index: DataFrame
    ) -> DataFrame:
        """Add one zero-vector smoothing row per label missing from the training set, so a model can always be fit."""
        if not (missing_labels := self.task.unseen_labels(train_df)):
            return train_df
        zero_vector = _sparse_vector(feature_index, F.array(), F.array())
        return train_df.union(
            self._spark.range(1).select(F.explode(F.lit(missing_labels)), zero_vector)
        )
