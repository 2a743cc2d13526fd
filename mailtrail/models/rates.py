"""Binary classifier for high-cardinality categorical features, such as addresses.

Each value is target-encoded using its smoothed positive rate, and a logistic regression is fitted
on the encoded features. Training uses out-of-fold rates, with folds assigned by message, to keep
rare values from leaking their own labels.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from mailtrail.folders import StoragePath
from mailtrail.operators.joins import HotKeys, lookup_join

_NUM_FOLDS = 10

# Pseudo-count used to shrink each value's rate toward the overall rate.
_SMOOTHING_STRENGTH = 3.0

_RATES_SCHEMA = "value bigint, examples array<bigint>, positives array<bigint>"


@dataclass
class RateModel:
    """A model saved in `<root>/model.json`, with rate tables in the subdirectory `rates`."""

    root: str
    prior: float
    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    rates: str = ""

    @classmethod
    def train(
        cls, examples: DataFrame, features: Sequence[str], root: str
    ) -> RateModel:
        """Train on the 0/1 `label` column and save to `root`, which must not contain a model.

        `examples` needs a `message_id` and is read several times, so it should be materialized.
        If all examples have the same label, the model predicts a constant score.
        """
        model_dir = StoragePath(examples.sparkSession, root)
        total, positives = examples.agg(count("*"), count_if(col("label") == 1)).first()
        prior = (positives + 1) / (total + 2)
        model = cls(model_dir.uri, prior, _log_odds(prior))
        if 0 < positives < total:
            with_folds = examples.withColumn(
                "_fold", pmod(F.hash("message_id"), lit(_NUM_FOLDS))
            )
            rates_dir = model_dir.new_folder("rates")
            _count_feature_values(with_folds, features).write.parquet(
                rates_dir.uri, "append", "feature"
            )
            model.rates = rates_dir.name
            model._fit(with_folds, features)
        params = {
            name: value for name, value in asdict(model).items() if name != "root"
        }
        (model_dir / "model.json").write_text(json.dumps(params, indent=2))
        return model

    @staticmethod
    def is_saved(spark: SparkSession, root: str) -> bool:
        """Return whether a fully trained model exists at `root`."""
        return (StoragePath(spark, root) / "model.json").exists()

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> RateModel:
        """Load the model saved at `root`. Rate tables are not read until scoring."""
        model_dir = StoragePath(spark, root)
        return cls(model_dir.uri, **json.loads((model_dir / "model.json").read_text()))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1. Unseen values fall back to the prior."""
        features = [name for name, weight in self.weights.items() if weight]
        margin = sum(
            (col(_evidence(name)) * self.weights[name] for name in features),
            lit(self.intercept),
        )
        score = (1 / (1 + exp(-margin))).alias("score")
        return self._with_evidence(df, features).select(*df.columns, score)

    def _fit(self, examples: DataFrame, features: Sequence[str]) -> None:
        encoded = self._with_evidence(examples, features, without_fold=col("_fold"))
        vectors = array_to_vector(array(*map(_evidence, features))).alias("features")
        # Keep coefficients non-negative so a higher historical rate never lowers the score.
        lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
        regression = LogisticRegression(
            regParam=1e-3, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
        )
        fitted = regression.fit(encoded.select("label", vectors))
        self.intercept = fitted.intercept
        self.weights = dict(zip(features, map(float, fitted.coefficients.toArray())))

    def _with_evidence(
        self, df: DataFrame, features: Sequence[str], without_fold: Column | None = None
    ) -> DataFrame:
        """Add a column per feature with the value's smoothed log odds minus the prior log odds."""

        def get_count(name: str) -> Column:
            counts = col(name)
            held_out_count = lit(0) if without_fold is None else counts[without_fold]
            return zeroifnull(counts[_NUM_FOLDS] - held_out_count)

        smoothed_positives = get_count("positives") + _SMOOTHING_STRENGTH * self.prior
        smoothed_negatives = (
            get_count("examples")
            - get_count("positives")
            + _SMOOTHING_STRENGTH * (1 - self.prior)
        )
        evidence = log(smoothed_positives / smoothed_negatives) - _log_odds(self.prior)

        hashed_values = explode(array(*map(xxhash64, features))).alias("value")
        hot_keys = HotKeys(df.select(hashed_values), ["value"], joins=len(features))
        encoded = df
        for name in features:
            reader = df.sparkSession.read.schema(_RATES_SCHEMA)
            encoded = lookup_join(
                encoded.withColumn("value", xxhash64(name)),
                reader.parquet(f"{self.root}/{self.rates}/feature={name}"),
                ["value"],
                "left",
                weigh_by=hot_keys,
            ).select(*encoded.columns, evidence.alias(_evidence(name)))
        return encoded


def _count_feature_values(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count examples and positives per feature and hashed value: each fold, then the total."""

    def count_by_fold(condition: Column) -> Column:
        fold_counts = (
            count_if(condition & (col("_fold") == fold)) for fold in range(_NUM_FOLDS)
        )
        return array(*fold_counts, count_if(condition))

    feature_values = (
        struct(lit(name).alias("feature"), xxhash64(name).alias("value"))
        for name in features
    )
    return (
        examples.select("_fold", "label", inline(array(*feature_values)))
        .groupBy("feature", "value")
        .agg(
            count_by_fold(lit(True)).alias("examples"),
            count_by_fold(col("label") == 1).alias("positives"),
        )
    )


def _evidence(feature: str) -> str:
    return f"_evidence_{feature}"


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
