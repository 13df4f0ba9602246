"""An approximate similarity join by MinHash banding (Broder 1997; Indyk and Motwani 1998)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from termgrid.functions.sets import signature
from termgrid.operators.copies import DeduplicatedRecords
from termgrid.operators.pairs import (
    as_left,
    as_right,
    filter_by_similarity,
    split_sides,
    union_sides,
)
from termgrid.operators.skew import balanced_join
from termgrid.operators.terms import explode_terms
from termgrid.storage.scratch import frees_intermediates, materialize

HASHES_PER_BAND = 4


def band_count(min_similarity: float, recall: float) -> int:
    """Return the number of bands needed to find a pair exactly at the threshold with probability ``recall``."""
    if not (0 < min_similarity <= 1 and 0 < recall < 1):
        raise ValueError(
            "the similarity threshold must lie in (0, 1] and the recall in (0, 1)"
        )
    miss_probability = 1 - min_similarity**HASHES_PER_BAND
    return math.ceil(math.log(1 - recall, miss_probability)) if miss_probability else 1


@frees_intermediates
def minhash_join(
    left: DataFrame, right: DataFrame, min_similarity: float, recall: float = 0.995
) -> DataFrame:
    """Return most pairs that reach ``min_similarity``, and all with identical terms, with their exact ``similarity``.

    Inputs need ``line_id`` and ``terms`` columns. Unlike the exact join, this needs no term frequencies, and a
    small vocabulary does not slow it down. Duplicate term sets on each side are sketched and compared only once.
    The band postings omit the terms, which are joined back onto the candidate pairs.
    """

    def band_hash_sql(band_index: int) -> str:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return f"xxhash64({', '.join(f'min(hash(code, {seed}))' for seed in seeds)})"

    bands_sql = ", ".join(
        band_hash_sql(band_index)
        for band_index in range(band_count(min_similarity, recall))
    )
    deduplicated = DeduplicatedRecords(
        materialize(union_sides(left, right).select("side", "line_id", "terms")),
        ["terms"],
    )
    records = deduplicated.distinct.withColumn("signature", signature())
    hashed_terms = explode_terms(records, "side", "line_id", "signature").withColumn(
        "code", xxhash64("term")
    )
    sketches = hashed_terms.groupBy("side", "line_id", "signature").agg(
        expr("count(*) AS size"), expr(f"array({bands_sql}) AS bands")
    )
    postings = materialize(sketches).selectExpr(
        "*", "xxhash64(bands) AS whole", "posexplode(bands) AS (band_no, band)"
    )
    left_postings, right_postings = split_sides(postings.drop("bands"))
    # Similar sets differ in few terms, which bounds the Hamming distance between their signatures.
    max_hamming_distance = (
        expr("left_size + right_size") * (1 - min_similarity) / (1 + min_similarity)
        + 1e-6
    )
    candidates = (
        balanced_join(
            as_left(left_postings, ["band"]),
            as_right(right_postings, ["band"]),
            ["band"],
        )
        .filter(
            expr("bit_count(left_signature ^ right_signature)") <= max_hamming_distance
        )
        # Identical sets collide in every band, so keep only the first.
        .filter("left_whole != right_whole OR left_band_no = 0")
        .select("left_line_id", "right_line_id")
        .distinct()
    )
    left, right = split_sides(records)
    pairs = candidates.join(as_left(left), "left_line_id").join(
        as_right(right), "right_line_id"
    )
    similar_pairs = deduplicated.unfold_pairs(
        filter_by_similarity(pairs, min_similarity), "similarity"
    )
    return similar_pairs.select("left_line_id", "right_line_id", "similarity")
