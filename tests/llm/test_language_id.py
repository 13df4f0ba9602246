import math
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termgrid.llm.language_id import filter_by_language_score, train_language_model
from termgrid.llm.queries import document_languages
from termgrid.llm.string_kernel import SEGMENT_CHARS, Presence, split_into_segments
from tests.llm.support import EDGE_CASE_DOCS, documents
from tests.support import collect_tuples

SCHEMA = "doc_id bigint, text string, lang string"

# Syllables of the synthetic test languages.
SYLLABLES = {
    "kk": ["ka", "ki", "to", "ru"],
    "mm": ["mel", "lom", "ee", "to"],
    "ωω": ["λο", "γος", "ση", "μα"],
}


def make_sentence(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["kk"] * 400 + ["mm"] * 30 + ["ωω"] * 3
    rows = [
        (doc_id, make_sentence(rng, lang, rng.randint(3, 40)), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (None, "kaki", "kk"),
        (-1, None, "empty"),
        (-2, "12 34", "digits"),
        (-3, "no label", None),
    ]
    return train_language_model(
        documents(spark, rows, SCHEMA), per_language=20, landmarks=16
    )


def grams(text):
    return {
        text[start : start + n]
        for n in range(1, 5)
        for start in range(len(text) - n + 1)
    }


def reference_kernel(left_texts, right_texts):
    left_ngrams, right_ngrams = (
        [grams(f" {text.lower()} ") for text in texts]
        for texts in (left_texts, right_texts)
    )
    return np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def make_large_alphabet_text(rng, first_code_point, length):
    """Generate synthetic text from a 3,000-character alphabet with a skewed frequency distribution."""
    return "".join(
        map(chr, (first_code_point + 3000 ** rng.random(length)).astype(int).tolist())
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Der Bär, der Bär!", "le barbare d'ÄR", "a", "\x00", "😀漢字"]
    presence = Presence(
        [segment for text in texts for segment in split_into_segments(text)]
    )
    assert presence.kernel(presence) == pytest.approx(
        reference_kernel(texts, texts), abs=1e-12
    )


@pytest.mark.parametrize("length", [1, SEGMENT_CHARS - 2, SEGMENT_CHARS - 1, 10_000])
def test_segments_have_bounded_length_and_cover_all_ngrams(length):
    text = make_large_alphabet_text(np.random.default_rng(0), 0x4E00, length)
    segments = split_into_segments(text)
    assert (
        set().union(*map(grams, segments)) == grams(f" {text} ")
        and max(map(len, segments)) <= SEGMENT_CHARS + 3
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rng, langs = random.Random(3), sorted(SYLLABLES)
    labels = langs * 8
    train_texts, test_texts = (
        [make_sentence(rng, lang, rng.randint(2, 30)) for lang in labels]
        for _ in range(2)
    )
    trained_model = train_language_model(
        documents(spark, zip(range(24), train_texts, labels), SCHEMA), ridge=0.05
    )
    targets = np.array(labels)[:, None] == np.array(langs)
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.05 * np.eye(len(train_texts)),
        targets,
    )
    assert trained_model.outputs(pa.array(test_texts)) == pytest.approx(
        reference_kernel(test_texts, train_texts) @ dual_coef, abs=1e-5
    )


def test_label_and_score_are_stable_across_text_lengths_and_scripts(spark, corpus):
    rng = np.random.default_rng(4)
    scripts = {"han": 0x4E00, "hangul": 0xAC00}
    train_rows = [(doc["doc_id"], doc["text"], doc["lang"]) for doc in corpus]
    train_rows += [
        (i, make_large_alphabet_text(rng, code_point, 50 * i), lang)
        for lang, code_point in scripts.items()
        for i in range(1, 30)
    ]
    trained_model = train_language_model(documents(spark, train_rows, SCHEMA))

    english_words = " ".join(
        doc["text"] for doc in corpus if doc["lang"] == "en"
    ).split()
    test_rows = []
    for length in (1000, 50_000, 500_000, 2_000_000):
        test_rows += [
            (length, make_large_alphabet_text(rng, code_point, length), lang)
            for lang, code_point in scripts.items()
        ]
        test_rows.append(
            (
                length,
                " ".join(random.Random(length).choices(english_words, k=length // 7)),
                "en",
            )
        )
    filtered_df = filter_by_language_score(
        documents(spark, test_rows, SCHEMA), trained_model, least_score=0.85
    )
    actual = collect_tuples(
        filtered_df.select("lang", trained_model.predict()["lang"].alias("own"))
    )
    assert sorted(actual) == sorted((lang, lang) for *_, lang in test_rows)


def test_score_reflects_share_of_text_in_predicted_language(spark, model):
    rng = random.Random(5)
    rows = [
        (0, make_sentence(rng, "kk", 3000) + " " + make_sentence(rng, "ωω", num_words))
        for num_words in (0, 600, 9000)
    ]
    results = sorted(
        collect_tuples(documents(spark, rows).select(F.length("text"), model.predict()))
    )
    pure, mixed, suffix_dominant = (prediction for _, prediction in results)
    assert [pure["lang"], mixed["lang"], suffix_dominant["lang"]] == [
        "kk",
        "kk",
        "ωω",
    ] and pure["score"] > mixed["score"] + 0.1


def test_peak_memory_is_bounded_for_long_text(model):
    texts = pa.array(
        [make_large_alphabet_text(np.random.default_rng(6), 0x4E00, 2_000_000)]
    )
    tracemalloc.start()
    model.outputs(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * texts.nbytes


def test_breaks_ties_by_language_sort_order(spark):
    docs_df = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], SCHEMA
    )
    assert (
        collect_tuples(docs_df.select(train_language_model(docs_df).predict()))
        == [({"lang": "aa", "score": 0.5},)] * 2
    )


def test_identifies_languages_of_held_out_documents(spark, data_root):
    table = pq.read_table(data_root / "sf0.01/documents.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    rows = document_languages(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            "same words",
            "secret" if zlib.crc32(b"%d" % doc_id) % 5 == 0 else "open",
        )
        for doc_id in range(40)
    ]
    rows = [(doc_id, f"{lang} {text}", lang) for doc_id, text, lang in rows]
    documents(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"open"}


def test_learns_rare_languages_and_scores_full_text(spark, model):
    assert model.languages == ["kk", "mm", "ωω"]
    rng = random.Random(2)
    rows = [
        (0, make_sentence(rng, lang, 8).upper(), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    rows.append((0, "ka " * 100_000 + make_sentence(rng, "ωω", 200), "ωω"))
    predictions_df = documents(spark, rows, SCHEMA).select(
        "lang", model.predict()["lang"].alias("own")
    )
    assert all(
        lang == predicted_lang
        for lang, predicted_lang in collect_tuples(predictions_df)
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCS, (1, "12 + 34 = 46 😀"), (2, "kato kiru")]
    )
    for doc_id, prediction in collect_tuples(docs_df.select("doc_id", model.predict())):
        if doc_id in (-5, -4, -3, 1):
            assert prediction == {"lang": "und", "score": 0}
        else:
            assert prediction["lang"] in model.languages and math.isfinite(
                prediction["score"]
            )
    filtered_df = filter_by_language_score(docs_df, model, least_score=0)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_DOCS) - 2
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(documents(spark, [], SCHEMA))
    assert collect_tuples(
        documents(spark, [(1, "words")]).select(model.predict()["lang"])
    ) == [("und",)]
