import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, when

from termgrid.llm.manifest import (
    Manifest,
    audit_dataset,
    folded_root,
    record_digest,
    witness_digest,
)
from termgrid.llm.queries import audited_manifest
from termgrid.llm.witnesses import WitnessStep, WitnessTree
from tests.llm.support import EDGE_CASE_DOCS, ascii_lower, documents
from tests.support import assert_matches_plain_sql, assert_same_rows, collect_tuples

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
FIELDS = [field.split()[0] for field in SCHEMA.split(",")]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(record):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in record
        )
    )


def reference_merkle_tree(leaves, arity):
    """Build a Merkle tree level by level and return its root and each leaf's path of (left, right) siblings."""
    nodes, paths, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % arity
            path.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, leaves_per_node = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], paths


def reference_manifest(records, arity):
    """Yield each record with its leaf hash, subtree root, Merkle root and audit path."""
    langs = sorted(
        {record[2] for record in records},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_records = sorted(
        records,
        key=lambda record: (record[0] is not None, record[0] or 0, hash_leaf(record)),
    )
    groups = [
        [record for record in sorted_records if record[2] == lang] for lang in langs
    ]
    subtrees = [
        reference_merkle_tree([hash_leaf(record) for record in group], arity)
        for group in groups
    ]
    root, upper_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for group, (subroot, paths), upper_path in zip(groups, subtrees, upper_paths):
        yield from (
            (record, hash_leaf(record), subroot, root, path + upper_path)
            for record, path in zip(group, paths)
        )


def reference_audit(records):
    for record, leaf, subroot, root, path in reference_manifest(records, 8):
        doc_id, *_, text = record
        is_tampered = None not in (doc_id, text) and zlib.crc32(b"%d" % doc_id) % 3 == 0
        node = hash_leaf((*record[:-1], ascii_lower(text))) if is_tampered else leaf
        for left, right in path:
            node = digest(left, node, right)
        yield doc_id, leaf, subroot, root, digest(
            *(left + right for left, right in path)
        ), node, node == root


def make_manifest(spark, records, **tree_options):
    entries_df = documents(spark, records, SCHEMA).withColumn(
        "leaf", record_digest(*map(col, FIELDS))
    )
    return Manifest(
        entries_df.drop("text").selectExpr("*", "1 AS tree", "2 AS root"),
        "lang",
        "doc_id",
        **tree_options,
    )


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_incremental_tree_matches_reference_root_and_witnesses(arity):
    for size in range(1, 83):
        leaves, tree = [digest(str(i)) for i in range(size)], WitnessTree(arity)
        witnesses = [tree.append(leaf) for leaf in leaves]
        root = tree.close()
        assert (
            root,
            [[(step.left, step.right) for step in witness] for witness in witnesses],
        ) == reference_merkle_tree(leaves, arity)


def test_partial_witness_is_updated_as_later_siblings_complete():
    tree = WitnessTree(2)
    witness = tree.append("a")
    assert witness == [WitnessStep("", "")]
    tree.append("b")
    tree.append("c")
    assert witness == [WitnessStep("", "b"), WitnessStep("", "")]
    tree.append("d")
    assert witness[:2] == [WitnessStep("", "b"), WitnessStep("", digest("cd"))]


def test_sample_documents_match_reference_audit(spark, corpus_dir, corpus):
    result = audited_manifest(spark, corpus_dir).toArrow()
    assert_matches_plain_sql(result, corpus_dir, "audited_manifest")
    actual = collect_tuples(result)
    assert_same_rows(
        actual, reference_audit([tuple(doc[name] for name in FIELDS) for doc in corpus])
    )
    assert {row[-1] for row in actual} == {True, False}


@pytest.mark.parametrize(
    "records",
    [
        [(3, "web", "en", 4, "Only")],
        [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_DOCS],
    ],
    ids=["one record", "odd records"],
)
def test_single_tree_matches_reference_audit(spark, tmp_path, records):
    documents(spark, records, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        collect_tuples(audited_manifest(spark, str(tmp_path))), reference_audit(records)
    )


def test_matches_reference_with_small_blocks_skew_and_many_groups(spark, tiny_tasks):
    group_sizes = {None: 2, "": 1, "en": 165, "é": 4, "z": 5, "😀": 16, "\uffff": 17}
    group_sizes |= {f"g{size}": size for size in range(1, 12)}
    records = [
        (i // 2, "s", lang, i, "x")
        for lang, size in group_sizes.items()
        for i in range(size)
    ]
    manifest = make_manifest(spark, records, arity=2, block_height=2)
    expected = list(reference_manifest(records, 2))
    witness = col("witness")
    result_df = manifest.witnesses().select(
        "leaf",
        "subroot",
        "root",
        witness_digest(witness),
        folded_root(col("leaf"), witness),
        "tree",
    )
    assert_same_rows(
        collect_tuples(result_df),
        [
            (leaf, subroot, root, digest(*map("".join, path)), root, 1)
            for _, leaf, subroot, root, path in expected
        ],
    )
    assert manifest.root == expected[0][3]
    assert dict(collect_tuples(manifest.subroots())) == {
        record[2]: subroot for record, _, subroot, *_ in expected
    }


def test_empty_input_has_no_root(spark):
    manifest = make_manifest(spark, [])
    assert (
        manifest.root is None
        and collect_tuples(manifest.witnesses())
        == collect_tuples(manifest.subroots())
        == []
    )


def test_audit_detects_modified_missing_added_and_forged_records(spark, tmp_path):
    def make_record(doc_id, text="original"):
        return doc_id, "web", "en", None, text

    def make_entries_df(records):
        return documents(spark, records, SCHEMA).withColumn(
            "leaf", record_digest(*map(col, FIELDS))
        )

    manifest = make_manifest(
        spark, [make_record(doc_id) for doc_id in (None, 1, 2, 3, 4, 5, 5, 5)], arity=2
    )
    manifest.witnesses().write.parquet(str(tmp_path / "witnesses"))
    # Simulate tampering: overwrite the leaf hash of record 4 to match its modified text.
    forged_leaf = when(
        col("doc_id") == 4, hash_leaf(make_record(4, "changed"))
    ).otherwise(col("leaf"))
    witnesses_df = spark.read.parquet(str(tmp_path / "witnesses")).withColumn(
        "leaf", forged_leaf
    )
    audited_records = [
        make_record(None),
        make_record(1),
        make_record(2, "changed"),
        make_record(4, "changed"),
        make_record(5),
        make_record(5),
        make_record(6),
    ]
    assert_same_rows(
        collect_tuples(
            audit_dataset(
                make_entries_df(audited_records).selectExpr("*", "0 AS key"),
                witnesses_df,
                "doc_id",
                manifest.root,
            )
        ),
        [
            (None, 1, 0, 0),
            (1, 1, 0, 0),
            (2, 0, 1, 1),
            (3, 0, 0, 1),
            (4, 0, 1, 0),
            (5, 2, 0, 1),
            (6, 0, 1, 0),
        ],
    )
    assert (
        collect_tuples(
            audit_dataset(make_entries_df([]), witnesses_df.limit(0), "doc_id", None)
        )
        == []
    )
