"""Linear and logistic regression over high-cardinality categorical features, such as stops.

Categories are target encoded: each value is represented by its effect, the difference between
its target mean and the global mean, shrunk towards zero for rare values. The encodings are
stored in a table and joined to the input, so only a few coefficients are held in memory. Values
not seen in training are encoded as zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from kerbtime.operators.joins import splittable_join
from kerbtime.session import create_literal_df
from kerbtime.sinks.scratch import Scratch, write_table

NUM_FOLDS = 5
# Smoothing strength: the encoding of a value with this many samples is shrunk by half.
SHRINKAGE_PRIOR_COUNT = 5
L2_PENALTY = 0.001
ROBUST_ITERATIONS = 4
# Round coefficients so they do not depend on the floating-point summation order across tasks.
COEFFICIENT_DECIMALS = 5

_COEFFICIENTS_SCHEMA = "intercept double, weights array<double>"


@dataclass(frozen=True)
class EffectsModel:
    """Predicts an integer ``target`` or, with ``logistic``, the probability that a 0/1 target is 1.

    Each entry of ``categories`` is a list of columns that are target encoded together. If
    ``max_pull`` is set, the target must be centred on zero and is fitted with Huber loss: every
    sample contributes, but residuals are clipped to this threshold.
    """

    target: str
    categories: Sequence[Sequence[str]]
    numbers: Sequence[str] = ()
    logistic: bool = False
    max_pull: int | None = None

    def train(self, df: DataFrame, fold_col: str, path: str) -> None:
        """Fit the model and save it to ``path``.

        Training uses out-of-fold encodings, with folds assigned by hashing ``fold_col``. Otherwise
        a rare value would leak the row's own target and the model would overfit.
        """
        spark = df.sparkSession
        folded_df = df.withColumn("_fold", pmod(F.hash(fold_col), NUM_FOLDS))
        global_mean = df.agg(avg(self._limited(col(self.target)))).first()[0]
        encodings_df = write_table(
            self._effects(folded_df, global_mean or 0.0), f"{path}/effects"
        ).rows
        coefficients = [0.0] * (1 + len(self.categories) + len(self.numbers))
        if global_mean is not None:
            encoded_df, features = self._featured(
                folded_df, encodings_df, col("without_fold")[col("_fold")]
            )
            coefficients = self._fit(encoded_df, features)
        write_table(
            create_literal_df(
                spark, [(coefficients[0], coefficients[1:])], _COEFFICIENTS_SCHEMA
            ),
            f"{path}/formula",
        )

    def score(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add the predictions of the model saved at ``path`` as ``output_col``."""
        spark = df.sparkSession
        intercept, weights = (
            spark.read.schema(_COEFFICIENTS_SCHEMA).parquet(f"{path}/formula").first()
        )
        encodings_df = spark.read.parquet(f"{path}/effects")
        encoded_df, features = self._featured(df, encodings_df, col("effect"))
        raw_prediction = _linear_predictor([intercept, *weights], features)
        prediction = 1 / (1 + exp(-raw_prediction)) if self.logistic else raw_prediction
        return encoded_df.select(*df.columns, prediction.alias(output_col))

    def _values(self) -> list[Column]:
        """Return one hash expression per category, identifying the row's value in that category."""
        return [xxhash64(lit(i), *columns) for i, columns in enumerate(self.categories)]

    def _effects(self, folded_df: DataFrame, global_mean: float) -> DataFrame:
        def compute_encoding(mask: Column) -> Column:
            target_sum = F.sum(when(mask, self._limited(col(self.target))).otherwise(0))
            return (target_sum - global_mean * count_if(mask)) / (
                count_if(mask) + SHRINKAGE_PRIOR_COUNT
            )

        out_of_fold = [
            compute_encoding(col("_fold") != fold) for fold in range(NUM_FOLDS)
        ]
        return (
            folded_df.withColumn("_value", explode(array(*self._values())))
            .groupBy("_value")
            .agg(
                compute_encoding(lit(True)).alias("effect"),
                array(*out_of_fold).alias("without_fold"),
            )
        )

    def _featured(
        self, df: DataFrame, encodings_df: DataFrame, encoding: Column
    ) -> tuple[DataFrame, list[Column]]:
        encoded_cols = [f"_effect_{i}" for i in range(len(self.categories))]
        for name, value_hash in zip(encoded_cols, self._values(), strict=True):
            joined_df = splittable_join(
                df.withColumn("_value", value_hash), encodings_df, ["_value"], "left"
            )
            df = joined_df.select(*df.columns, encoding.alias(name))
        return df, [
            zeroifnull(name).cast("double") for name in (*encoded_cols, *self.numbers)
        ]

    def _limited(self, residual: Column) -> Column:
        if self.max_pull is None:
            return residual
        return greatest(least(residual, lit(self.max_pull)), lit(-self.max_pull))

    def _fit(self, df: DataFrame, features: list[Column]) -> list[float]:
        """Fit the coefficients. Huber loss is minimised by iterating least squares on clipped residuals."""
        estimator_cls = LogisticRegression if self.logistic else LinearRegression
        feature_values = [col("values")[i] for i in range(len(features))]
        coefficients = [0.0] * (1 + len(features))
        with Scratch(df.sparkSession, "training") as scratch:
            samples_df = scratch.save(
                df.select(array(*features).alias("values"), self.target)
            ).rows
            for _ in range(1 if self.max_pull is None else ROBUST_ITERATIONS):
                prediction = _linear_predictor(coefficients, feature_values)
                label = prediction + self._limited(col(self.target) - prediction)
                training_df = samples_df.select(array_to_vector("values"), label).toDF(
                    "features", "label"
                )
                model = estimator_cls(regParam=L2_PENALTY).fit(training_df)
                raw_coefficients = [model.intercept, *model.coefficients.toArray()]
                coefficients = [
                    round(float(value), COEFFICIENT_DECIMALS)
                    for value in raw_coefficients
                ]
        return coefficients


def _linear_predictor(
    coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    intercept, *weights = coefficients
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(intercept))
