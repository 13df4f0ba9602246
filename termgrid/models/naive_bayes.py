"""Multinomial naive Bayes over term sets, with the model stored as a DataFrame.

Spark ML's estimator holds a dense label-by-vocabulary matrix in one process. This model is sparse,
with one entry per co-occurring label and term, and prediction is a join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit, log

from termgrid.operators.skew import broadcast_if_small, skewed_lookup_join
from termgrid.operators.terms import (
    explode_terms,
    count_terms_by_group,
    with_total_term,
)
from termgrid.storage.scratch import materialize_observed

# Scores within this tolerance are tied, so floating-point summation order cannot change a prediction.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    # Each term's contribution to each label's score. The empty term holds the log priors.
    gains: DataFrame
    # Each label's log smoothed denominator, subtracted once per in-vocabulary term.
    costs: DataFrame
    label_count: int

    @classmethod
    def fit(cls, records: DataFrame, label_col: str) -> "NaiveBayes":
        """Fit with Laplace (add-one) smoothing. ``label_col`` must not contain nulls."""
        counts, metrics = materialize_observed(
            count_terms_by_group(
                with_total_term(records.withColumnRenamed(label_col, "label")),
                ["label"],
            ),
            records=expr("coalesce(sum(if(term = '', term_count, 0)), 1)"),
            labels=expr("count_if(term = '')"),
        )
        gain_expr = (
            f"if(term = '', ln(term_count / {metrics['records']}), ln(term_count + 1))"
        )
        gains = counts.groupBy("term").agg(
            expr(f"collect_list(struct(label, {gain_expr} AS gain)) AS gains"),
            expr("sum(term_count) AS uses"),
        )
        vocab_size = counts.filter("term != ''").agg(count_distinct("term")).scalar()
        label_totals = counts.groupBy("label").agg(
            expr("sum(if(term = '', 0, term_count)) AS mass")
        )
        costs = label_totals.select(
            "label", log(greatest(col("mass") + vocab_size, lit(1))).alias("cost")
        )
        return cls(
            gains, broadcast_if_small(costs, metrics["labels"]), metrics["labels"]
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Replace ``terms`` with the highest-scoring ``label`` and its ``score``. Ties go to the smallest label.

        The remaining columns must form a unique key. Out-of-vocabulary terms are ignored.
        """
        key_cols = [name for name in records.columns if name != "terms"]
        postings = explode_terms(with_total_term(records), *key_cols)
        matched_postings = skewed_lookup_join(
            postings, self.gains, "term", "uses", row_weight=1 + self.label_count
        )
        # Append a null-label entry to each term to count the record's in-vocabulary terms, excluding the empty term.
        entries = matched_postings.selectExpr(
            *key_cols,
            "inline(array_append(gains, (string(NULL) AS label, double(term != '') AS gain)))",
        )
        label_sums = (
            entries.groupBy(*key_cols, "label")
            .agg(expr("sum(gain) AS gain"))
            .join(self.costs, "label", "left")
        )
        return (
            label_sums.groupBy(*key_cols)
            .agg(
                expr("max(gain) FILTER (WHERE label IS NULL) AS known"),
                expr(
                    "collect_list(struct(label, gain, cost)) FILTER (WHERE label IS NOT NULL) AS options"
                ),
            )
            .withColumn(
                "score",
                expr("array_max(transform(options, o -> o.gain - known * o.cost))"),
            )
            .withColumn(
                "best",
                expr(
                    f"filter(options, o -> o.gain - known * o.cost >= score - {TIE_TOLERANCE})"
                ),
            )
            .selectExpr(*key_cols, "array_min(best.label) AS label", "score")
        )
