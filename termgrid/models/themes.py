"""Topic model for short texts: a mixture of unigrams, fitted by expectation-maximisation (Nigam et al. 2000).

A headline has too few words to be split over several themes, as latent Dirichlet allocation would
do, so each is assumed to have a single theme.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit

from termgrid.models.embeddings import context_vectors
from termgrid.models.term_matrix import TermMatrix, Weigh, once
from termgrid.models.vector_tables import map_vectors, spanning_vectors, vector_sum
from termgrid.operators.ordering import top_k_per_group
from termgrid.storage.scratch import Workspace

SMOOTHING = 0.05


class ThemeModel:
    """A mixture model that stores, for each ``term``, its expected record ``counts`` per theme."""

    def __init__(self, matrix: TermMatrix, counts: DataFrame, num_themes: int):
        self._matrix, self._themes = matrix, num_themes
        stored_counts = matrix.store(counts)
        self.counts = once(stored_counts).select("term", "counts")
        self._weights = stored_counts.withColumnRenamed("counts", "vector")
        theme_sizes, self._term_count = self.counts.agg(
            vector_sum("counts", num_themes), count("*")
        ).first()
        self._sizes = np.array(theme_sizes)

    @classmethod
    def fit(
        cls,
        matrix: TermMatrix,
        vocabulary: DataFrame,
        vocab_size: int,
        num_themes: int,
        iterations: int = 4,
    ) -> "ThemeModel":
        """Fit on a non-empty block table of ``vocab_size`` terms. Initialising from embeddings saves most iterations."""
        num_themes = min(num_themes, vocab_size)
        with Workspace() as workspace:
            embeddings = context_vectors(matrix, vocabulary, num_themes + 8).table()
            model = cls(
                matrix,
                _initialize_themes(embeddings, vocab_size, num_themes),
                num_themes,
            )
            for _ in range(iterations):
                expected_counts = matrix.sum_by_term(
                    model._weights,
                    num_themes,
                    model._posterior(),
                    weigh=model._log_probabilities(),
                )
                model = cls(
                    matrix,
                    expected_counts.withColumnRenamed("total", "counts"),
                    num_themes,
                )
                workspace.keep_only(model.counts)
        return model

    def leading_terms(self, k: int) -> DataFrame:
        """Return each ``theme`` with its ``k`` most probable terms as ``leading_terms``."""

        # Ranking sorts one row per term and theme, so prefilter each batch to its top k per theme, including ties.
        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = (
                    batch["counts"].flatten().to_numpy().reshape(batch.num_rows, -1)
                )
                cutoffs = np.sort(counts, axis=0)[-k:][0]
                yield batch.filter((counts >= cutoffs).any(axis=1))

        candidates = self.counts.mapInArrow(filter_candidates, self.counts.schema)
        term_theme_counts = candidates.selectExpr(
            "term", "posexplode(counts) AS (position, count)"
        )
        top_terms = top_k_per_group(
            term_theme_counts, ["position"], [desc("count"), "term"], k
        )
        terms_by_rank = expr(
            "sort_array(collect_list(struct(rank, term))).term AS leading_terms"
        )
        return top_terms.groupBy(self._theme()).agg(terms_by_rank)

    def shares(self, group_col: str) -> DataFrame:
        """Return each theme's expected ``share`` of the records for each value of ``group_col``."""
        posteriors = self._matrix.rows(
            self._weights, self._themes, self._posterior(), self._log_probabilities()
        )
        total = vector_sum("vector", self._themes).alias("total")
        group_totals = posteriors.groupBy(group_col).agg(
            expr("count(*) AS records"), total
        )
        expected_counts = group_totals.selectExpr(
            group_col, "records", "posexplode(total) AS (position, expected)"
        )
        return expected_counts.select(
            self._theme(), group_col, expr("expected / records AS share")
        )

    def _theme(self) -> Column:
        """Map a vector ``position`` to its theme ID. Themes are numbered from 0 by descending size."""
        theme_ids = np.argsort(np.argsort(-self._sizes, kind="stable"))
        return lit(theme_ids.tolist())[col("position")].cast("bigint").alias("theme")

    def _log_probabilities(self) -> Weigh:
        totals = self._sizes + SMOOTHING * self._term_count
        return lambda counts, _: np.log((counts + SMOOTHING) / totals)

    def _posterior(self) -> Callable[[np.ndarray], np.ndarray]:
        log_prior = np.log(self._sizes + SMOOTHING)

        def compute_posterior(log_likelihoods: np.ndarray) -> np.ndarray:
            log_joint = log_likelihoods + log_prior
            unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            return unnormalized / unnormalized.sum(axis=1, keepdims=True)

        return compute_posterior


def _initialize_themes(
    vectors: DataFrame, vocab_size: int, num_themes: int
) -> DataFrame:
    """Select informative anchor terms with dissimilar vectors and soft-assign each term to its nearest anchor."""
    weighted_vectors = once(vectors).selectExpr(
        "transform(vector, v -> v * sqrt(doc_freq)) AS vector"
    )
    anchors = spanning_vectors(weighted_vectors, vocab_size, num_themes)
    shares = map_vectors(
        lambda rows: np.eye(num_themes)[np.argmax(rows @ anchors.T, axis=1)] + 0.02,
        "vector",
    )
    counts = expr("transform(shares, s -> s * doc_freq)")
    return (
        vectors.withColumn("shares", shares)
        .withColumn("counts", counts)
        .drop("vector", "shares")
    )
