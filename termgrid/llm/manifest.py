"""Merkle manifest of a dataset: a root hash that commits to every record, and a witness (inclusion proof) for each.

Each group of records has its own tree, and a top-level tree is built over the group roots (subroots). A tree is split
into aligned blocks of fixed height. One task appends a block's leaves to a :class:`.witnesses.WitnessTree`; the block
roots become the leaves of the next tier, until a single root remains. A top-down pass then extends the witnesses of
each block's leaves with the witness of the block's root.

No task holds more than one block, regardless of group size. Records are read once and only their digests are
shuffled. The leaf witnesses, which dominate the data volume, are computed last and are never shuffled or materialized.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from termgrid.llm.frames import unpack_row, pack_row
from termgrid.llm.witnesses import Witness, WitnessTree
from termgrid.operators.ordering import with_position, with_running_totals
from termgrid.storage.scratch import materialize, materialize_observed

WITNESS_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def record_digest(*fields: Column) -> Column:
    """Return the SHA-256 of the fields, each encoded unambiguously as ``<bytes>:<text>``, or ``-`` if null."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts += [
            coalesce(concat(octet_length(text).cast("string"), lit(":")), lit("-")),
            text,
        ]
    return sha2(concat_ws("", *parts), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """Recompute the root from a leaf and its witness. It matches the manifest root only if both are authentic."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def witness_digest(witness: Column) -> Column:
    """Return the SHA-256 of all sibling hashes in a witness, level by level and from left to right."""
    return sha2(
        concat_ws(
            "", transform(witness, lambda step: concat(step["left"], step["right"]))
        ),
        256,
    )


def audit_dataset(
    entries: DataFrame, witnesses: DataFrame, key: str, root: str | None
) -> DataFrame:
    """Verify a copy of a dataset against the original's ``root`` and :meth:`Manifest.witnesses`.

    ``entries`` holds the ``key`` and ``leaf`` of each record in the copy. For each ``key`` on either side, returns the
    number of records that are ``verified``, ``unproven``, or ``missing`` (proven but absent from the copy). A modified
    record counts as one unproven and one missing. Witnesses that do not hash to the root are ignored. A record is
    expected once per witness, so ``witnesses`` must be the manifest's complete table.

    Null is a valid key, a null leaf is treated as empty, other columns are ignored, and two empty inputs produce no
    rows. Witnesses are verified before the shuffle; only the counts per key and leaf are shuffled.
    """
    leaf = coalesce("leaf", lit(""))
    record_cols = col(key).alias("key"), leaf.alias("leaf")
    valid_witnesses = witnesses.where(folded_root(leaf, col("witness")) == lit(root))
    combined = entries.select(*record_cols, lit(False).alias("is_proof")).union(
        valid_witnesses.select(*record_cols, lit(True))
    )
    counts = combined.groupBy("key", "leaf").agg(
        expr("count_if(NOT is_proof) AS copies"), expr("count_if(is_proof) AS proofs")
    )
    return counts.groupBy("key").agg(
        expr("sum(least(copies, proofs)) AS verified"),
        expr("sum(greatest(copies - proofs, 0)) AS unproven"),
        expr("sum(greatest(proofs - copies, 0)) AS missing"),
    )


class Manifest:
    """Merkle trees over each entry's ``leaf`` (for example its :func:`record_digest`), with their overall ``root``.

    Within a ``group``, leaves are sorted by ``order`` and then by leaf value. Subroots are sorted bytewise by the group
    cast to a string. Both sorts are ascending with nulls first. ``arity`` is the branching factor, and ``block_height``
    is the number of levels per block, which does not affect the results.

    Every row becomes a leaf, including duplicates; a null ``leaf`` is treated as empty. Other columns pass through
    several shuffles, so drop large text columns after hashing them. ``root`` is None for an empty input.
    """

    def __init__(
        self,
        entries: DataFrame,
        group: str,
        order: str,
        arity: int = 8,
        block_height: int = 4,
    ):
        if arity < 2 or block_height < 1:
            raise ValueError("arity must be at least 2 and block_height at least 1")
        tree_key = coalesce(concat(lit("="), col(group).cast("string")), lit("")).cast(
            "binary"
        )
        rows = materialize(entries.select(pack_row(), tree_key.alias("tree")))
        leaves = with_running_totals(
            rows, ["tree"], [col("row")[order], "row.leaf"], {"position": lit(1)}
        )
        leaves = materialize(leaves).withColumn("digest", coalesce("row.leaf", lit("")))
        self._groups = _MerkleForest(leaves, arity, block_height)

        subroots = with_position(
            self._groups.roots.selectExpr("tree AS subtree", "digest"),
            ["subtree"],
            "position",
            0,
        )
        self._top = _MerkleForest(
            subroots.withColumn("tree", lit(b"")), arity, block_height
        )
        self.root: str | None = next(
            (row.digest for row in self._top.roots.collect()), None
        )

    def subroots(self) -> DataFrame:
        """Return each ``group``, as a string, with its ``subroot``. Compare subroots to find groups that changed."""
        group_expr = "if(length(tree) = 0, NULL, string(substring(tree, 2)))"
        return self._groups.roots.selectExpr(
            f"{group_expr} AS group", "digest AS subroot"
        )

    def witnesses(self) -> DataFrame:
        """Return the entries with ``subroot``, ``root`` and ``witness``, replacing any columns of those names.

        A witness has one step per level, via the subroot up to the root, holding the ``left`` and ``right`` siblings.
        """
        empty_witness = array().cast(from_arrow_type(WITNESS_TYPE))
        subroots = self._top.witnessed(
            self._top.roots.select("tree", "position", empty_witness.alias("witness"))
        )
        subroot_witnesses = materialize(
            subroots.selectExpr(
                "subtree AS tree", "0L AS position", "witness", "digest AS subroot"
            )
        )
        leaves = self._groups.witnessed(subroot_witnesses).withColumn(
            "root", lit(self.root).cast("string")
        )
        return unpack_row(leaves, "subroot", "root", "witness")


class _MerkleForest:
    """Merkle trees over materialized nodes, each with a ``digest`` and a zero-based ``position`` in its ``tree``."""

    def __init__(self, leaves: DataFrame, arity: int, block_height: int):
        self._arity, self._height = arity, block_height

        def compute_block_root(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
            root, _ = _build_block_tree(nodes.sort_by("position"), arity, block_height)
            return pa.table(
                {
                    "tree": [key[0].as_py()],
                    "position": [key[1].as_py()],
                    "digest": [root],
                }
            )

        self._tiers = []
        self.roots = leaves
        needs_next_tier = True
        while needs_next_tier:
            self._tiers.append(self.roots)
            blocks = self._in_blocks(self.roots.select("tree", "position", "digest"))
            roots = blocks.applyInArrow(
                compute_block_root, "tree binary, position bigint, digest string"
            )
            self.roots, metrics = materialize_observed(roots, last=F.max("position"))
            needs_next_tier = bool(metrics["last"])

    def witnessed(self, parents: DataFrame) -> DataFrame:
        """Return the leaves with their ``witness``, given each root's witness. Extra root columns are propagated."""
        arity, height = self._arity, self._height
        inherited_cols = [
            name
            for name in parents.columns
            if name not in ("tree", "position", "witness")
        ]

        def extend_witnesses(nodes: pa.Table, root: pa.Table) -> pa.Table:
            nodes = nodes.drop_columns("block").sort_by("position")
            root_steps = [
                (step["left"], step["right"]) for step in root["witness"][0].as_py()
            ]
            _, block_witnesses = _build_block_tree(nodes, arity, height)
            full_witnesses = [
                [(step.left, step.right) for step in witness] + root_steps
                for witness in block_witnesses
            ]
            nodes = nodes.append_column(
                "witness", pa.array(full_witnesses, WITNESS_TYPE)
            )
            for name in inherited_cols:
                nodes = nodes.append_column(
                    name, pa.repeat(root[name][0], nodes.num_rows)
                )
            return nodes

        for nodes in reversed(self._tiers):
            roots = parents.selectExpr(
                "tree AS tree", "position AS block", "witness", *inherited_cols
            )
            schema = StructType(
                [*nodes.schema, *roots.drop("tree", "block").schema]
            ).toNullable()
            parents = (
                self._in_blocks(nodes)
                .cogroup(roots.groupBy("tree", "block"))
                .applyInArrow(extend_witnesses, schema)
            )
        return parents

    def _in_blocks(self, nodes: DataFrame) -> GroupedData:
        return nodes.selectExpr(
            "*", f"position div {self._arity**self._height} AS block"
        ).groupBy("tree", "block")


def _build_block_tree(
    nodes: pa.Table, arity: int, height: int
) -> tuple[str, list[Witness]]:
    """Return the root of a block of sorted nodes, and each node's witness up to that root.

    A tree's first block is either full or the only block, so its height is inferred from its nodes.
    """
    tree = WitnessTree(arity)
    witnesses = [tree.append(digest) for digest in nodes["digest"].to_pylist()]
    return tree.close(height if nodes["position"][0].as_py() else 0), witnesses
