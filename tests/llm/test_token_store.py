import random
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termgrid.llm import rans
from termgrid.llm.queries import stored_token_ids
from termgrid.llm.rans import RansCoder, CorruptBlockError, quantize_frequencies
from termgrid.llm.token_store import read_tokens, write_tokens
from termgrid.llm.tokens import LETTERS, PUNCTUATION, TextEncoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCS,
    checksum,
    documents,
    reference_token_ids,
    pack_token_ids,
)
from tests.support import assert_same_rows, collect_tuples


def make_skewed_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name, end_id=1)
    rng = random.Random(1)
    fragments = [
        *LETTERS,
        *PUNCTUATION,
        *" " * 30,
        *"\t\n\x0b\x1c\x85\xa0́ İΣ12-_😀",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [text or "" for _, text in EDGE_CASE_DOCS] + [
        "".join(rng.choices(fragments, k=40)) for _ in range(3000)
    ]
    encoded = TextEncoder(vocabulary, "I").encode(pa.array(texts)).to_pylist()
    assert encoded == [
        pack_token_ids(ids) for ids in reference_token_ids(vocabulary, texts)
    ]


def test_simple_words_bypass_normalizer(vocabulary, monkeypatch):
    encoder = TextEncoder(vocabulary, "I")
    monkeypatch.setattr(
        encoder, "_encode_whole", encode_spy := Mock(wraps=encoder._encode_whole)
    )
    encoder.encode(pa.array(["Größe und Maß... oder?) it's"]))
    assert encode_spy.call_args.args == (["", "...", "?)", "it's"],)


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 1024, 5000])
def test_segments_decode_independently(monkeypatch, count):
    monkeypatch.setattr(rans, "MOST_LANES", 4)
    ids = make_skewed_ids(count)
    coder = RansCoder(quantize_frequencies(np.bincount(ids)))
    stream, checkpoints = coder.encode(ids)
    assert [checkpoint["position"] for checkpoint in checkpoints] == list(
        range(0, count, 1024)
    )
    for checkpoint in reversed(checkpoints):
        assert (
            coder.decode(stream, checkpoint).tolist()
            == ids[checkpoint["position"] :][:1024].tolist()
        )


def test_encoded_size_is_close_to_entropy():
    ids = make_skewed_ids(600_000)
    counts = np.bincount(ids)
    stream, _ = RansCoder(quantize_frequencies(counts)).encode(ids)
    assert 8 * len(stream) == pytest.approx(
        -np.log2(counts[ids] / len(ids)).sum(), rel=0.02
    )


def test_decode_detects_corrupt_stream():
    ids = make_skewed_ids(3000)
    coder = RansCoder(quantize_frequencies(np.bincount(ids)))
    stream, [checkpoint] = coder.encode(ids)
    # Intentionally corrupt streams: one with a flipped bit and one truncated.
    for corrupt_stream in (
        stream[:102] + bytes([stream[102] ^ 1]) + stream[103:],
        stream[:-40],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_stream, checkpoint)


def test_edge_case_documents_round_trip_in_order(spark, vocabulary, tmp_path):
    write_tokens(
        documents(spark, EDGE_CASE_DOCS),
        str(tmp_path / "store"),
        vocabulary,
        block_tokens=5,
    )
    rows = sorted(
        collect_tuples(read_tokens(spark, str(tmp_path / "store"))),
        key=lambda row: row[1],
    )
    expected = zip(
        EDGE_CASE_DOCS,
        reference_token_ids(vocabulary, (text for _, text in EDGE_CASE_DOCS)),
    )
    assert_same_rows(
        [(row[0], row[3]) for row in rows],
        [(doc[0], pack_token_ids(ids)) for doc, ids in expected],
    )
    assert [row[1] for row in rows] == list(
        accumulate((row[2] for row in rows[:-1]), initial=0)
    )

    files = sorted((tmp_path / "store/blocks").glob("part=*/*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert (
        stored_doc_ids
        == [row[0] for row in rows]
        == [None, *sorted(doc[0] for doc in EDGE_CASE_DOCS if doc[0] is not None)]
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(tmp_path / "store"), vocabulary)


def test_range_read_returns_only_requested_documents(
    spark, vocabulary, corpus_dir, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(rans, "MOST_LANES", 8)
    ids_per_doc = reference_token_ids(vocabulary, (doc["text"] for doc in corpus))
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc["doc_id"], offset, len(ids), checksum(ids))
        for doc, offset, ids in zip(corpus, offsets, ids_per_doc)
    ]
    assert_same_rows(
        collect_tuples(stored_token_ids(spark, corpus_dir, str(tmp_path / "store"))),
        expected,
    )
    range_df = read_tokens(
        spark, str(tmp_path / "store"), between=(expected[37][0], expected[58][0])
    )
    assert_same_rows(
        collect_tuples(
            range_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)")
        ),
        expected[37:59],
    )


def test_read_fails_on_corrupt_block(spark, vocabulary, tmp_path):
    write_tokens(
        documents(spark, [(1, "many different words " * 50)]),
        str(tmp_path / "good"),
        vocabulary,
    )
    spark.read.parquet(str(tmp_path / "good/frequencies")).write.parquet(
        str(tmp_path / "bad/frequencies")
    )
    blocks_df = spark.read.parquet(str(tmp_path / "good/blocks"))
    # Intentionally corrupt the stream by dropping its first four bytes.
    blocks_df.withColumn("stream", blocks_df.stream.substr(5, 2**30)).write.parquet(
        str(tmp_path / "bad/blocks")
    )
    with pytest.raises(Exception, match="does not match its checksum"):
        read_tokens(spark, str(tmp_path / "bad")).collect()


def test_empty_table_writes_empty_store(spark, vocabulary, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path / "store"), vocabulary)
    assert collect_tuples(read_tokens(spark, str(tmp_path / "store"))) == []
