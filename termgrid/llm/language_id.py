"""Language identification with a string kernel.

The kernel (:mod:`.string_kernel`) uses the Nystroem approximation over landmark segments (Williams and Seeger, 2001),
with a one-vs-rest ridge regression per language. Because the kernel is a product of presence matrices, the
landmarks can be absorbed into the weights, so scoring a batch of segments is a single matrix multiplication. Outputs
are averaged over all segments of a text, so long and short texts score on the same scale.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, when

from termgrid.llm.frames import to_valid_utf8
from termgrid.llm.string_kernel import MAX_SEGMENTS, Presence, split_into_segments
from termgrid.operators.ordering import top_k, top_k_per_group
from termgrid.operators.skew import salted_lookup
from termgrid.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
SEGMENTS_PER_BATCH = 24

# Each task returns partial sums about the size of the landmark kernel matrix to the driver.
TRAINING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """A linear model whose ``weights`` have a row per landmark n-gram (``grams``) and a column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return one row of regression outputs per text, averaged over its segments. Null texts get 0.

        Segments are weighted by their number of distinct n-grams, so repetitive filler does not outweigh prose.
        """
        totals = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros(len(texts))
        for rows, _, segments in _segment_batches(texts):
            np.add.at(
                totals,
                rows,
                segments.times(self.grams, self.weights) * segments.sizes[:, None],
            )
            np.add.at(ngram_counts, rows, segments.sizes)
        return totals / np.maximum(ngram_counts, 1)[:, None]

    def predict(self, column: str = "text") -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, its share (0 to 1) of positive :meth:`outputs`.

        The full text is scored. The score does not decrease with length, but is lower for mixed-language text.
        Ties go to the language that sorts first. Texts that are null or contain no letters get ``und`` with
        score 0, as do all texts if the model has no languages.
        """

        @arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.languages:
                valid_rows = np.flatnonzero(texts.is_valid())
                # Round so that single-precision floating-point error does not break ties.
                outputs = self.outputs(texts)[valid_rows].round(5)
                positive = np.maximum(outputs, 0)
                labels[valid_rows] = np.array(self.languages, object)[
                    outputs.argmax(axis=1)
                ]
                scores[valid_rows] = positive.max(axis=1) / np.maximum(
                    positive.sum(axis=1), 1e-30
                )
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), scores], ["lang", "score"]
            )

        return identify(_text_with_letters(column))


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 1000,
    max_examples: int = 20_000,
    landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``.

    Training samples at most ``per_language`` rows per language and ``max_examples`` rows in total. ``doc_id`` is
    only used for hash-based sampling, and rows with the same language and id are deduplicated. Examples and
    ``landmarks`` are selected round-robin across languages. Every segment of an example is used, weighted so that
    each example has a total weight of 1. Rows with a null language or no letters are skipped, and other columns
    are ignored.
    """
    if not 0 < landmarks <= MAX_SEGMENTS:
        raise ValueError(f"landmarks must lie between 1 and {MAX_SEGMENTS}")
    with scratch_scope(labelled_df.sparkSession):
        examples = materialize(
            _sample_examples(labelled_df, per_language, max_examples)
        )
        languages = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                [], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32)
            )
        landmark_segments = _select_landmark_segments(examples, landmarks)
        ktk, kty = np.hsplit(
            _build_normal_equations(examples, landmark_segments, languages),
            [len(landmark_segments)],
        )

    basis = Presence(landmark_segments)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    regularised = whitening.T @ ktk @ whitening + ridge * np.eye(whitening.shape[1])
    coefficients = whitening @ np.linalg.solve(regularised, whitening.T @ kty)
    return LanguageModel(languages, basis.grams, basis.spread(coefficients))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, least_score: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``least_score`` for a known language, preserving all columns."""
    prediction = model.predict()
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= least_score)
    )


def _text_with_letters(column: str) -> Column:
    return when(col(column).rlike(r"\p{L}"), to_valid_utf8(column))


def _segment_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, Presence]]:
    """Yield batches of (source row indices, weights, segments). The segment weights of each text sum to 1."""
    segmented = (
        (row, split_into_segments(text.as_py()))
        for row, text in enumerate(texts)
        if text.is_valid
    )
    records = (
        (row, 1 / len(text_segments), segment)
        for row, text_segments in segmented
        for segment in text_segments
    )
    while batch := list(islice(records, SEGMENTS_PER_BATCH)):
        rows, weights, segments = zip(*batch)
        yield np.array(rows), np.array(weights), Presence(segments)


def _sample_examples(
    labelled_df: DataFrame, per_language: int, max_examples: int
) -> DataFrame:
    """Sample examples as ``rank``, ``lang`` and ``text``. Sampling by id avoids shuffling the unselected text."""
    key_cols = ["lang", "luck"]
    df = labelled_df.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "xxhash64(doc_id) AS luck", "text"
    )
    keys_df = df.select(*key_cols).distinct()
    # Downsample each language to about twice its quota first, so that ranking large languages stays cheap.
    keys_with_counts_df = salted_lookup(
        keys_df, keys_df.groupBy("lang").count(), ["lang"], "count"
    )
    candidates_df = keys_with_counts_df.filter(
        pmod("luck", "count") < 2 * per_language + 64
    )
    ranked_df = top_k_per_group(candidates_df, ["lang"], ["luck"], per_language)
    sampled_df = top_k(
        ranked_df.groupBy(*key_cols).agg(F.min("rank").alias("turn")),
        ["turn", *key_cols],
        max_examples,
    )
    grouped = df.join(broadcast(sampled_df), key_cols).groupBy("rank", "lang")
    return grouped.agg(F.min(_text_with_letters("text")).alias("text")).filter(
        "text IS NOT NULL"
    )


def _select_landmark_segments(examples: DataFrame, landmarks: int) -> list[str]:
    """Return the middle segment of each of the first ``landmarks`` examples by rank."""

    @arrow_udf("string")
    def middle_segment(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                segments[len(segments) // 2]
                for segments in (split_into_segments(text.as_py()) for text in texts)
            ),
            pa.string(),
        )

    max_rank = (
        examples.select("rank")
        .orderBy("rank")
        .limit(landmarks)
        .agg(F.max("rank"))
        .first()[0]
    )
    landmarks_df = examples.filter(col("rank") <= max_rank).select(
        "rank", middle_segment("text")
    )
    return [segment for _, segment in sorted(landmarks_df.collect())]


def _build_normal_equations(
    examples: DataFrame, landmarks: list[str], languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the segment-by-landmark kernel matrix and Y holds one-hot language labels."""
    shape = len(landmarks), len(landmarks) + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis, sums = Presence(landmarks), np.zeros(shape)
        for batch in batches:
            lang_indices = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            for rows, weights, segments in _segment_batches(batch["text"]):
                kernel = segments.kernel(basis)
                targets = lang_indices[rows, None] == np.arange(len(languages))
                sums += (kernel.T * weights) @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        examples.coalesce(TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums) for row in partial_sums).reshape(shape)
