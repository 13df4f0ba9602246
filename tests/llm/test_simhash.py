import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from termgrid.llm import gray_index, simhash
from termgrid.llm.gray_index import GrayIndex, gray_rank
from termgrid.llm.queries import near_duplicate_groups
from termgrid.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicates,
)
from tests.llm.support import EDGE_CASE_DOCS, ascii_lower, documents, words
from tests.support import (
    assert_same_rows,
    make_df,
    reference_connected_components,
    collect_tuples,
)

BASE_WORDS = [f"Word{i}" for i in range(400)]
DOCS = [
    *EDGE_CASE_DOCS,
    *((doc_id, " ".join(BASE_WORDS[: 400 - doc_id % 60])) for doc_id in range(90)),
]


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(codes, max_distance):
    edges = [
        (a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= max_distance
    ]
    return reference_connected_components([*edges, *zip(codes, codes)])


def groups(docs):
    codes = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    components = reference_components({code for _, code in codes}, 4)
    for doc_id, code in codes:
        member_ids = [
            other_id
            for other_id, other_code in codes
            if components[other_code] == components[code] and other_id is not None
        ]
        yield doc_id, code, min(member_ids, default=None)


def make_clustered_codes(seed):
    """Return distinct 64-bit codes, most within a small Hamming distance of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)] * 150 + [
        rng.getrandbits(64) for _ in range(100)
    ]
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            for centre in centres
        }
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
def test_index_finds_exactly_the_pairs_within_hamming_distance_per_group(
    monkeypatch, distance
):
    monkeypatch.setattr(gray_index, "FRONTIER", 300)
    codes = make_clustered_codes(distance)
    index = GrayIndex(
        np.array([code % 3 for code in codes]), np.array(codes, np.uint64)
    )
    batches = (
        index.fingerprints[np.transpose(batch)].tolist()
        for batch in index.neighbours(distance)
    )
    actual = [sorted(pair) for batch in batches for pair in batch]
    expected = [
        [a, b]
        for a, b in combinations(codes, 2)
        if a % 3 == b % 3 and (a ^ b).bit_count() <= distance
    ]
    assert sorted(actual) == expected


def test_splitting_oversized_groups_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_SIZE", 45)
    codes = make_clustered_codes(1)
    fingerprints_df = make_df(
        spark, [(code - (code >> 63 << 64),) for code in codes], "fingerprint bigint"
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in collect_tuples(build_fingerprint_edges(fingerprints_df, 4))
    ]
    assert reference_connected_components(
        [*edges, *zip(codes, codes)]
    ) == reference_components(codes, 4)


def test_sample_documents_match_brute_force(spark, corpus_dir, corpus):
    expected = groups([(doc["doc_id"], doc["text"]) for doc in corpus])
    assert_same_rows(
        collect_tuples(near_duplicate_groups(spark, corpus_dir)),
        [(a, f"{b:016x}", c) for a, b, c in expected],
    )


def test_handles_edge_case_rows_and_transitive_near_duplicates(spark):
    actual = [
        (a, b % 2**64, c)
        for a, b, c in collect_tuples(near_duplicates(documents(spark, DOCS)))
    ]
    assert_same_rows(actual, groups(DOCS))
    assert {(-5, 0, -5), (-4, 0, -5), (-3, 0, -5)} <= set(actual)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, tiny_tasks):
    docs_df = documents(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id")),
        [row[:1] for row in set(groups(DOCS)) if row[0] == row[2]],
    )


def test_empty_table_returns_no_rows(spark):
    assert collect_tuples(near_duplicates(documents(spark, []))) == []
