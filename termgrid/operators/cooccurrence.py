"""Term co-occurrence analysis: top co-occurring terms, frequent itemsets and centrality.

These operators take *baskets*: the distinct term sets of a collection, each with a unique ``serial``
and its number of occurrences in ``copies``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from termgrid.models.term_matrix import TermMatrix, once
from termgrid.operators.ordering import top_k_per_group
from termgrid.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from termgrid.operators.terms import explode_terms, semi_join_terms
from termgrid.storage.scratch import (
    Workspace,
    frees_intermediates,
    materialize,
    materialize_observed,
)


def top_cooccurring_terms(
    baskets: DataFrame, topics: DataFrame, max_topics: int, k: int
) -> DataFrame:
    """Return the top ``k`` terms per ``topic`` by co-occurrence count (``together``), breaking ties by code point."""
    topic_baskets = semi_join_terms(
        explode_terms(baskets, "terms", "copies"), topics, max_topics
    )
    pair_counts = (
        topic_baskets.selectExpr(
            "term AS topic", "explode(terms) AS companion", "copies"
        )
        .filter("companion != topic")
        .groupBy("topic", "companion")
        .agg(expr("sum(copies) AS together"))
    )
    return top_k_per_group(pair_counts, ["topic"], [desc("together"), "companion"], k)


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return all sorted itemsets of up to ``max_size`` ``terms`` with a ``support`` of at least ``min_support``.

    Itemsets grow by one term per level, and a basket generates a candidate only if it contains two frequent
    itemsets that differ only in their last term (Apriori; Agrawal and Srikant 1994). Spark's FP-growth has no
    size limit, and would enumerate every subset of a long text that is repeated a few times.
    """
    itemset_key = ["stem", "term"]
    candidates = explode_terms(
        baskets, "serial", "copies", lit(0).cast("bigint").alias("stem")
    )
    levels = []
    for size in range(1, max_size + 1):
        frequent = (
            candidates.groupBy(*itemset_key)
            .agg(expr("sum(copies) AS support"))
            .filter(col("support") >= min_support)
        )
        if levels:
            prefixes = levels[-1].selectExpr("set_id AS stem", "terms")
            frequent = frequent.join(prefixes, "stem").withColumn(
                "terms", expr("array_append(terms, term)")
            )
        else:
            frequent = frequent.withColumn("terms", array("term"))
        frequent, stats = materialize_observed(
            frequent.withColumn("set_id", monotonically_increasing_id()),
            rows=count("*"),
            most=F.max("support"),
        )
        levels.append(frequent)
        if size == max_size or stats["rows"] < 2:
            break
        itemset_ids = broadcast_if_small(
            frequent.select(*itemset_key, "set_id"), stats["rows"]
        )
        basket_itemsets = salted_join(
            candidates,
            itemset_ids,
            itemset_key,
            find_hot_keys(frequent, itemset_key, "support", stats["most"]),
        )
        prefix_groups = basket_itemsets.groupBy("serial", "copies", "stem").agg(
            expr("sort_array(collect_list(struct(term, set_id))) AS sets")
        )
        prefix_groups = prefix_groups.filter("size(sets) > 1").selectExpr(
            "serial", "copies", "sets.term AS ends", "sets.set_id"
        )
        candidates = (
            materialize(prefix_groups)
            .selectExpr(
                "serial", "copies", "ends", "posexplode(set_id) AS (position, stem)"
            )
            .selectExpr(
                "serial",
                "copies",
                "stem",
                "explode(slice(ends, position + 2, size(ends))) AS term",
            )
        )
    return reduce(
        DataFrame.union, (level.select("terms", "support") for level in levels)
    )


@frees_intermediates
def term_pagerank(
    baskets: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the weighted degree (``strength``) and weighted PageRank ``score`` of each co-occurring term.

    The edge weight between two terms is the number of records containing both, but the edges are never built.
    Through each basket, a term receives the sum of all the basket's contributions minus its own,
    so an iteration is one pass over a :class:`TermMatrix` and does not shuffle the baskets.
    """
    matrix = TermMatrix(baskets.filter("size(terms) > 1").select("terms", "copies"))
    term_count = matrix.frequencies.count() or 1

    def sum_contributions(source_terms: DataFrame, contribution_expr: str) -> DataFrame:
        weights = source_terms.withColumn(
            "vector", expr(f"array({contribution_expr})")
        ).drop("score")
        return matrix.sum_by_term(weights, 1, own=False, copies="copies")

    initial_cols = {"strength": expr("bigint(total[0])"), "score": lit(1 / term_count)}
    new_score = (1 - damping) / term_count + damping * expr("total[0]")
    with Workspace() as workspace:
        scores = matrix.store(
            sum_contributions(matrix.terms.drop("doc_freq"), "1d")
            .withColumns(initial_cols)
            .drop("total")
        )
        for _ in range(iterations):
            scores = matrix.store(
                sum_contributions(scores, "score / strength")
                .withColumn("score", new_score)
                .drop("total")
            )
            workspace.keep_only(scores)
    return once(scores).select("term", "strength", "score")
