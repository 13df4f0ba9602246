"""Mix data sources to target weights, producing shards that are each representative of the whole mixture.

Each source is treated as an infinite stream that repeats its documents in a fixed random order every epoch.
The stream is truncated at the source's target and split into blocks with equal word counts.
:mod:`.splitting_tree` assigns the blocks to shards, and each shard is shuffled independently. Only DataFrame
functions are used and the sources are never collected to the driver, so any number of sources is supported.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from termgrid.llm.frames import doc_id, serial, pack_row, word_count
from termgrid.llm.splitting_tree import assign_blocks_to_shards
from termgrid.operators.ordering import with_position, with_running_totals
from termgrid.operators.skew import broadcast_if_small, salted_lookup
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

MIN_SHARDS = 64


def assign_cyclic_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with null last."""
    sources = with_position(
        materialize(docs.select("source").distinct()),
        [_source_key()],
        "position",
        start=0,
    )
    return sources.select(
        "source", lit(weights)[col("position") % len(weights)].alias("weight")
    )


class DataMixture:
    """A resampling of ``docs`` with the same total word count, allocated by the ``weight`` of each ``source``.

    No source is read more than ``max_epochs`` times; any shortfall is redistributed to the other sources by
    weight. Sources without a positive weight are excluded. Documents are never truncated: one is included if
    its midpoint falls before the target, so a source misses its target by at most half a document.

    ``size`` is the document size and defaults to the word count of ``text``, or 0 if it is null. Documents of
    size 0 are never sampled. Null is a valid source, every row is a separate document regardless of its
    ``doc_id``, other columns are passed through, and an empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        size: Column | None = None,
        max_epochs: int = 3,
        block_size: int = 4096,
        shard_size: int = 2**23,
        seed: int = 0,
    ):
        size = word_count() if size is None else greatest(size.cast("bigint"), lit(0))
        rows = docs.select(
            pack_row(),
            doc_id(),
            _source_key().alias("source_key"),
            size.alias("size"),
            serial(),
        )
        self._rows, metrics = materialize_observed(
            rows, total=expr("coalesce(sum(size), 0)")
        )
        depth = math.ceil(math.log2(max(metrics["total"] / shard_size, MIN_SHARDS)))
        self.shards = 2**depth

        doc_sizes = self._rows.drop("row").withColumn(
            "luck", xxhash64("doc_id", "size", lit(seed))
        )
        targets = _compute_source_targets(
            doc_sizes, weights, metrics["total"], max_epochs
        )
        streams = with_running_totals(
            doc_sizes, ["source_key"], ["luck", "serial"], {"before": col("size")}
        )
        self._streams = salted_lookup(
            materialize(streams), targets, ["source_key"], "documents"
        )

        samples = (
            self._streams.withColumn(
                "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
            )
            .withColumn("start", expr("epoch * source_size + before"))
            .filter("size > 0 AND start + size / 2 < target")
            .selectExpr(
                "serial",
                "source_key",
                f"start div {block_size} AS block",
                "xxhash64(luck, start) AS turn",
            )
        )
        blocks = assign_blocks_to_shards(
            targets.withColumn("quota", ceil(col("target") / block_size)), depth, seed
        )
        self._draws, self._draw_count = materialize_counted(
            samples.join(blocks, ["source_key", "block"]).select(
                "serial", "shard", "turn"
            )
        )

    def usage(self) -> DataFrame:
        """Return per-document usage: ``doc_id``, ``size``, the source's ``source_size`` and ``target``, the words
        sampled (``taken``), and the assigned ``shards`` as a space-separated list in ascending order.
        """
        shards_per_doc = self._draws.groupBy("serial").agg(
            expr("sort_array(collect_list(shard)) AS drawn")
        )
        return self._streams.join(shards_per_doc, "serial", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(drawn), 0) AS taken",
            "concat_ws(' ', drawn) AS shards",
        )

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return the sampled rows, including repeats, sorted by shard per partition and shuffled within each shard."""
        sampled = self._rows.select("serial", "row").join(
            broadcast_if_small(self._draws, self._draw_count), "serial"
        )
        num_partitions = min(self.shards, get_shuffle_partitions(sampled.sparkSession))
        shuffled = sampled.repartitionById(
            num_partitions, col("shard")
        ).sortWithinPartitions("shard", "turn")
        return shuffled.select(
            "row.*", *([col("shard").alias(shard_column)] if shard_column else [])
        )


def _source_key() -> Column:
    """Return a non-null key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_size: int, max_epochs: int
) -> DataFrame:
    """Return ``source_key``, ``documents``, ``source_size`` and ``target``, which is ``min(cap, level * weight)``.

    The level is found by water-filling. Sources reach their caps in order of cap-to-weight ratio. Assuming that
    exactly the sources before a given one are capped yields a lower bound on the level. The bound is tight for
    one source, so the level is the maximum of these bounds.
    """
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": max_epochs * col("source_size"),
            }
        )
    )
    weighted_sources = sources.filter("weight > 0")
    total_cap = weighted_sources.agg(F.sum("cap")).first()[0] or 0
    suffix_sums = {"later_caps": col("cap"), "later_weight": col("weight")}
    levels = with_running_totals(
        weighted_sources, [], [-col("cap") / col("weight"), "source_key"], suffix_sums
    )
    level = levels.selectExpr(
        f"max(({total_size - total_cap} + cap + later_caps) / (weight + later_weight))"
    ).first()[0]
    target = least(col("cap").cast("double"), (level or 0.0) * col("weight"))
    return sources.select(
        "source_key", "documents", "source_size", target.alias("target")
    )
