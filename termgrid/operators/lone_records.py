"""A prefilter for self-joins on distance and similarity in which most records have no match."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from termgrid import limits
from termgrid.operators.parcels import apply_to_groups
from termgrid.operators.skew import broadcast_if_small
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import materialize_counted


def prune_unmatched_records(
    records: DataFrame,
    block_key: Sequence[str],
    max_distance: float,
    min_similarity: float,
    axes: Sequence[str],
) -> DataFrame:
    """Return a superset of the rows that have a nearby, similar match within their ``block_key``.

    A pair belongs to the block where ``is_home`` is true for its larger term set. Each row is shuffled once, to
    the task that applies the prefix, position and signature filters to its block. Oversized blocks and rows that
    share a hot term are too much for one task, so they pass through unfiltered to a join that handles the skew.
    """
    max_pairs = limits.PAIRS_PER_TASK

    def prune_block(block: pa.Table) -> pa.Table:
        term_lists = block["terms"].combine_chunks()
        row_indices = pc.list_parent_indices(term_lists).to_numpy()
        term_codes = (
            term_lists.flatten()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        set_sizes = np.bincount(row_indices, minlength=len(term_lists))

        # Rank terms by their frequency in this block, and sort each record's terms rarest first.
        ranks = np.argsort(np.argsort(np.bincount(term_codes)))
        terms = np.sort(
            row_indices * len(ranks) + ranks[term_codes]
        ) - row_indices * len(ranks)
        suffix_lengths = set_sizes.cumsum()[row_indices] - np.arange(len(row_indices))
        signatures = np.zeros(len(term_lists), np.uint64)
        np.bitwise_or.at(
            signatures, row_indices, np.uint64(1) << (terms % 64).astype(np.uint64)
        )

        def build_prefix_postings(
            min_overlap_ratio: float, mask: np.ndarray | bool
        ) -> np.ndarray:
            entries = np.flatnonzero(
                mask
                & (
                    suffix_lengths
                    >= set_sizes[row_indices] * min_overlap_ratio * (1 - 1e-12)
                )
            )
            return entries[np.argsort(terms[entries])]

        probe_postings = build_prefix_postings(
            min_similarity, block["is_home"].to_numpy()[row_indices]
        )
        index_postings = build_prefix_postings(
            2 * min_similarity / (1 + min_similarity), True
        )
        probe_counts, index_counts = (
            np.bincount(terms[postings], minlength=len(ranks))
            for postings in (probe_postings, index_postings)
        )
        is_hot = probe_counts * index_counts > max_pairs
        keep_mask = np.zeros(len(term_lists), bool)
        for postings in (probe_postings, index_postings):
            keep_mask[row_indices[postings[is_hot[terms[postings]]]]] = True

        probe_postings, index_end_offsets = (
            probe_postings[~is_hot[terms[probe_postings]]],
            index_counts.cumsum(),
        )
        coordinates = [block[axis].to_numpy().astype(float) for axis in axes]
        batch_ids = index_counts[terms[probe_postings]].cumsum() // (
            max_pairs // 32 + 1
        )
        for batch in np.split(probe_postings, np.flatnonzero(np.diff(batch_ids)) + 1):
            counts = index_counts[terms[batch]]
            probe_entries = np.repeat(batch, counts)
            index_entries = index_postings[
                np.repeat(index_end_offsets[terms[batch]] - counts.cumsum(), counts)
                + np.arange(len(probe_entries))
            ]
            left = row_indices[probe_entries]
            right = row_indices[index_entries]
            max_overlap = np.minimum(
                suffix_lengths[probe_entries], suffix_lengths[index_entries]
            )
            for rows, other_rows in ((left, right), (right, left)):
                max_overlap = np.minimum(
                    max_overlap,
                    set_sizes[rows]
                    - np.bitwise_count(signatures[rows] & ~signatures[other_rows]),
                )
            is_candidate = (left != right) & (
                max_overlap / (set_sizes[left] + set_sizes[right] - max_overlap)
                >= min_similarity
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_candidate = set_sizes[left] >= set_sizes[right]
            for axis_values in coordinates:
                is_candidate &= np.abs(
                    axis_values[left] - axis_values[right]
                ) <= max_distance * (1 + 1e-9)
            keep_mask[left[is_candidate]] = keep_mask[right[is_candidate]] = True
        return block.drop_columns("_block").filter(keep_mask)

    block_key = list(block_key)
    oversized_blocks, num_oversized = materialize_counted(
        records.groupBy(*block_key).count().filter(f"count > {limits.ROWS_PER_TASK}")
    )
    oversized_blocks = broadcast_if_small(oversized_blocks, num_oversized)
    prunable = (
        records.join(oversized_blocks, block_key, "left_anti")
        if num_oversized
        else records
    )
    keyed = prunable.withColumn("_block", xxhash64(*block_key))
    candidates = apply_to_groups(
        keyed,
        "_block",
        prune_block,
        prunable.schema,
        get_shuffle_partitions(records.sparkSession),
    )
    return (
        candidates.unionByName(records.join(oversized_blocks, block_key, "left_semi"))
        if num_oversized
        else candidates
    )
