"""Monthly news digest: a small set of headlines that best covers each month's terms."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, trunc

from termgrid.operators.skew import broadcast_if_small, salted_lookup
from termgrid.operators.terms import (
    anti_join_terms,
    explode_terms,
    count_terms_by_group,
    select_stopwords,
)
from termgrid.sources.headlines import load_dated_headlines
from termgrid.sources.tables import read_table
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_observed,
)


@frees_intermediates
def monthly_news_digest(
    spark: SparkSession, data_dir: str, n_stop: int = 20, picks: int = 5
) -> DataFrame:
    """Greedily select up to ``picks`` headlines per month, maximizing the marginal coverage gain per term.

    A term's weight is its document frequency within the month, or zero for a stopword. A headline's ``gain``
    is the total weight of its terms not covered by earlier selections. Ties are broken by lowest ``line_id``,
    and a month stops early once no gain is left. Each iteration processes all months in a single scan.
    """
    if picks < 1:
        raise ValueError(f"picks must be at least 1, got {picks}")
    headlines = _load_weighted_headlines(spark, data_dir, n_stop)
    candidates = headlines
    selections = []
    covered_term_count = 0
    for rank in range(1, picks + 1):
        gains = candidates.withColumn(
            "gain", expr("aggregate(terms, 0L, (sum, own) -> sum + own.weight)")
        )
        best = gains.groupBy("month_start").agg(
            expr("min(struct(-gain / size, line_id, gain, terms.term)) AS best")
        )
        best = best.selectExpr(
            "month_start",
            f"{rank}L AS rank",
            "best.line_id",
            "best.gain",
            "best.term AS terms",
        )
        best, metrics = materialize_observed(
            best.filter("gain > 0"), terms=expr("coalesce(sum(size(terms)), 0)")
        )
        selections.append(best)
        covered_term_count += metrics["terms"]
        selected = reduce(DataFrame.union, selections)
        covered_terms = selected.groupBy("month_start").agg(
            expr("flatten(collect_list(terms)) AS covered")
        )
        candidates = headlines.join(
            broadcast_if_small(covered_terms, covered_term_count), "month_start"
        ).withColumn(
            "terms", expr("filter(terms, own -> NOT array_contains(covered, own.term))")
        )
    selected_lines = read_table(spark, data_dir, "headline_lines").join(
        broadcast_if_small(selected, covered_term_count), "line_id"
    )
    return selected_lines.selectExpr(
        "month_start", "rank", "line_id", "substring(line, 10) AS headline", "gain"
    )


def _load_weighted_headlines(
    spark: SparkSession, data_dir: str, n_stop: int
) -> DataFrame:
    """Load each headline's total term count as ``size`` and its non-stopword ``terms`` with their weights."""
    month = trunc("day", "month").alias("month_start")
    headlines = materialize(
        load_dated_headlines(spark, data_dir).select(month, "line_id", "terms")
    )
    counts = materialize(count_terms_by_group(headlines, ["month_start"]))
    stopwords = select_stopwords(
        counts.groupBy("term").agg(expr("sum(term_count) AS doc_freq")), n_stop
    )
    postings = explode_terms(
        headlines, "month_start", "line_id", size("terms").alias("size")
    )
    weights = anti_join_terms(counts, stopwords, n_stop)
    weighted_postings = salted_lookup(
        postings, weights, ["month_start", "term"], "term_count"
    )
    terms_agg = expr("collect_list(struct(term, term_count AS weight)) AS terms")
    return materialize(
        weighted_postings.groupBy("month_start", "line_id", "size").agg(terms_agg)
    )
