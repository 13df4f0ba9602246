"""Linear and logistic regression over named SQL features, with target encoding for categorical inputs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termgrid.operators.skew import broadcast_if_small
from termgrid.storage.scratch import materialize_observed

RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearScore:
    """A fitted weighted sum of features, applied as a plain column expression."""

    features: Mapping[str, str]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        target: str,
        logistic: bool = False,
    ) -> "LinearScore":
        """Fit a linear model of ``target``, or of its log odds if ``logistic`` is set. ``df`` must not be empty."""
        if logistic:
            estimator = LogisticRegression(
                regParam=RIDGE_PENALTY, maxIter=30, tol=1e-4, family="binomial"
            )
        else:
            estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
        feature_vector = array_to_vector(
            F.expr(
                f"array({', '.join(f'double({expr})' for expr in features.values())})"
            )
        )
        model = estimator.fit(
            df.select(
                feature_vector.alias("features"), F.expr(f"double({target}) AS label")
            )
        )
        return cls(
            features,
            dict(zip(features, map(float, model.coefficients.toArray()))),
            model.intercept,
        )

    def column(self) -> Column:
        terms = (
            f"{weight!r}d * double({self.features[name]})"
            for name, weight in self.weights.items()
        )
        return F.expr(" + ".join(["0d", *terms])) + self.intercept


@dataclass(frozen=True)
class CategoryLevels:
    """Smoothed target encoding: the mean target per category, shrunk towards the global mean for rare categories."""

    category: str
    levels: DataFrame
    overall: float
    row_count: int

    @classmethod
    def fit(
        cls, df: DataFrame, category: str, target: str, prior_weight: float = 0.5
    ) -> "CategoryLevels":
        sums = df.groupBy(category).agg(
            F.expr(f"sum({target}) AS total"), F.expr("count(*) AS size")
        )
        sums, metrics = materialize_observed(
            sums,
            rows=F.expr("coalesce(sum(size), 0)"),
            total=F.sum("total"),
            categories=count("*"),
        )
        global_mean = metrics["total"] / metrics["rows"] if metrics["rows"] else 0.0
        smoothed_mean = (col("total") + prior_weight * global_mean) / (
            col("size") + prior_weight
        )
        levels = broadcast_if_small(
            sums.select(category, smoothed_mean.alias("level")), metrics["categories"]
        )
        return cls(category, levels, global_mean, metrics["rows"])

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the target encoding as ``level``. A null or unseen category gets the global mean."""
        return df.join(self.levels, self.category, "left").fillna(
            self.overall, ["level"]
        )
