import re
from collections import defaultdict
from hashlib import sha256

from termgrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from termgrid.llm.queries import exact_duplicate_groups
from tests.llm.support import EDGE_CASE_DOCS, ascii_lower, documents
from tests.support import assert_matches_plain_sql, assert_same_rows, collect_tuples

DOCS = [
    *EDGE_CASE_DOCS,
    *((100 + i, "A hot TEXT" if i % 2 else "a Hot text") for i in range(200)),
    (1, "École"),
    (2, "école"),
    (3, "ÉCOLE"),
    (4, "A TEXT without any id"),
    (5, "one id "),
]


def reference_dedup(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[ascii_lower(text)].append(doc_id)
    for normalized_text, doc_ids in groups.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(doc_ids):
            yield doc_id, doc_ids[0], len(doc_ids), rank == 0, sha256(
                normalized_text.encode()
            ).hexdigest()


def test_sample_documents_match_reference_sql_without_python_udfs(
    spark, corpus_dir, capsys
):
    groups_df = exact_duplicate_groups(spark, corpus_dir)
    assert_matches_plain_sql(groups_df.toArrow(), corpus_dir, "exact_duplicate_groups")
    groups_df.explain()
    plan = capsys.readouterr().out
    assert "partial_max" in plan and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan
    )


def test_handles_edge_cases_and_skewed_group(spark, any_task_size):
    assert_same_rows(
        collect_tuples(exact_duplicates(documents(spark, DOCS))), reference_dedup(DOCS)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        "termgrid.llm.exact_dedup._digest", lambda content: content.substr(1, 1)
    )
    result_df = exact_duplicates(documents(spark, DOCS)).drop("text_sha256")
    assert_same_rows(
        collect_tuples(result_df), [row[:4] for row in reference_dedup(DOCS)]
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, DOCS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = collect_tuples(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and set(rows) <= set(
        collect_tuples(docs_df)
    )
    assert_same_rows(
        [row[:1] for row in rows], [row[:1] for row in reference_dedup(DOCS) if row[3]]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(exact_duplicates(documents(spark, []))) == []
