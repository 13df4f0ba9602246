from collections import Counter

import pyarrow as pa

import corpus_pipeline
from termgrid.session import ARROW_BATCH_BYTES
from termgrid.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    ascii_lower,
    documents,
    reference_token_ids,
    pack_token_ids,
)
from tests.support import collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_each_stage_transforms_previous_stage_output(
    spark, corpus_dir, corpus, vocabulary
):
    base_doc = max(corpus, key=lambda doc: len(set(doc["text"].split())))
    # Inject a text with no letters, an uppercase duplicate and a near-duplicate.
    injected_docs = {
        9001: "12 34 -- 56",
        9002: base_doc["text"].encode().upper().decode(),
        9003: base_doc["text"] + " the",
    }
    rows = [(doc["doc_id"], doc["text"], doc["lang"], doc["source"]) for doc in corpus]
    rows += [(*doc, None, None) for doc in [*injected_docs.items(), *EDGE_CASE_DOCS]]
    docs_df = documents(spark, rows, SCHEMA)
    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df.collect())
    lang_filtered, exact_deduped, near_deduped, mixed, pieces = stage_outputs

    def get_doc_ids(stage_output):
        return {row.doc_id for row in stage_output}

    assert not {9001, -5, -4, -3} & get_doc_ids(lang_filtered)
    assert len(
        get_doc_ids(lang_filtered) & {doc["doc_id"] for doc in corpus}
    ) >= 0.98 * len(corpus)
    assert sorted(ascii_lower(row.text) for row in exact_deduped) == sorted(
        {ascii_lower(row.text) for row in lang_filtered}
    )
    duplicate_ids = {base_doc["doc_id"], 9002, 9003}
    assert duplicate_ids & get_doc_ids(exact_deduped) == {
        9002,
        9003,
    } and duplicate_ids & get_doc_ids(near_deduped) == {9002}
    assert set(mixed) < set(near_deduped) < set(exact_deduped) and max(
        Counter(mixed).values()
    ) in (2, 3)
    expected = [
        (row.doc_id, start, pack_token_ids(token_ids[start : start + 2048]))
        for row, token_ids in zip(
            mixed, reference_token_ids(vocabulary, (row.text for row in mixed))
        )
        for start in range(0, len(token_ids), 2048)
    ]
    assert Counter(
        (piece.doc_id, piece.start, piece.ids) for piece in pieces
    ) == Counter(expected)


def test_pipeline_handles_empty_input_and_preserves_session_config(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_BYTES)
    original_conf = dict(session.conf.getAll)
    assert collect_tuples(corpus_pipeline.run(session, str(tmp_path))) == []
    assert dict(session.conf.getAll) == original_conf
    corpus_pipeline.identify_languages(
        session, documents(session, [], SCHEMA), str(tmp_path)
    )
    assert dict(session.conf.getAll) == original_conf


def test_limits_arrow_batch_size_unless_explicitly_configured(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})

    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_BYTES)
    texts_df = session.range(0, 2000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    with corpus_pipeline.limit_arrow_batch_size(session):
        batch_stats = texts_df.mapInArrow(
            measure_batches, "rows bigint, size bigint"
        ).collect()
    assert (
        sum(batch.rows for batch in batch_stats) == 2000
        and max(batch.size for batch in batch_stats) < 3 * 2**20
    )

    session.conf.set(ARROW_BATCH_BYTES, "32m")
    with corpus_pipeline.limit_arrow_batch_size(session):
        assert session.conf.get(ARROW_BATCH_BYTES) == "32m"
