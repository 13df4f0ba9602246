import random
from collections import Counter
from datetime import datetime
from string import ascii_lowercase

import pytest

from termgrid import limits
from termgrid.operators import edit_distance
from termgrid.operators.edit_distance import within_edits
from termgrid.plans.headlines import spelling
from termgrid.plans.headlines.spelling import vocabulary_spelling_cleanup
from termgrid.session import overridden
from tests.made_up_tables import write_tables
from tests.support import make_df, get_shuffle_keys, collect_tuples


def reference_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def make_terms_df(spark, words):
    return make_df(spark, [(word,) for word in words], "term string")


def write_headline_table(tmp_path, lines):
    rows = [(line_id, datetime(2020, 1, 1), line) for line_id, line in lines]
    return write_tables(tmp_path / "in", {"headline_lines": rows})


@pytest.fixture
def join_sizes(spark, monkeypatch):
    """Return a function that counts the left rows, right rows and candidate pairs of an edit-distance join.

    It runs a self-join unless a second word list is given.
    """

    def measure(words, right_words=None):
        sizes = []
        original_join = edit_distance.balanced_join

        def spy_join(left, right, key):
            pairs = original_join(left, right, key)
            sizes.extend([left.count(), right.count(), pairs.count()])
            return pairs

        monkeypatch.setattr(edit_distance, "balanced_join", spy_join)
        terms = make_terms_df(spark, words)
        within_edits(
            terms, make_terms_df(spark, right_words) if right_words else terms, 4, 8
        )
        return sizes

    return measure


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"WORDS_PER_KEY": 0},
        {"WORDS_PER_KEY": 4},
        {"WORDS_PER_KEY": 0, "BROADCAST_ROWS": 50},
    ],
    ids=["no key crowded", "all crowded", "some crowded", "too many to broadcast"],
)
def test_edit_distance_self_join_matches_brute_force(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(limits, name, size)
    rng = random.Random(0)
    letters = "abé\U0001f370"
    words = set()
    for length in (3, 4, 6, 7, 8, 9, 10, 15, 27):
        original = rng.choices(letters, k=length)
        for _ in range(30):
            word = list(original)
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(word))
                word[pos : pos + rng.randint(0, 1)] = rng.choices(
                    letters, k=rng.randint(0, 1)
                )
            words.add("".join(word))
    candidates = (
        (a, b, reference_edit_distance(a, b))
        for a in words
        for b in words
        if len(a) >= 4 and abs(len(a) - len(b)) <= 2
    )
    terms = make_df(spark, [(word,) for word in words], "term string")
    expected = sorted(
        (a, b, edits) for a, b, edits in candidates if edits <= 1 + (len(a) >= 8)
    )
    assert sorted(collect_tuples(within_edits(terms, terms, 4, 8))) == expected


def test_unrelated_words_generate_few_join_keys(join_sizes):
    rng = random.Random(0)
    left_count, right_count, _ = join_sizes(
        "".join(rng.choices(ascii_lowercase, k=12)) for _ in range(100)
    )
    assert left_count <= 6 * 100 and right_count <= 42 * 100


def test_common_prefix_does_not_cause_all_pairs_comparison(join_sizes):
    rng = random.Random(0)
    left_count, _, pair_count = join_sizes(
        "aaaabbbb" + "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1000)
    )
    assert left_count <= 11 * 1000 and pair_count < 20 * 1000


def test_unmatched_join_keys_are_not_shuffled(join_sizes):
    # The words and the typo are synthetic test data.
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(200)]
    left_count, right_count, pair_count = join_sizes(
        [*words[:100], "huricane"], [*words[100:], "hurricane"]
    )
    assert left_count <= 6 and right_count <= 6 and pair_count >= 1


@pytest.mark.parametrize(
    "words_per_key", [128, 0], ids=["no key crowded", "all crowded"]
)
def test_edit_distance_join_of_disjoint_inputs_matches_brute_force(
    spark, monkeypatch, words_per_key
):
    monkeypatch.setattr(limits, "WORDS_PER_KEY", words_per_key)
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(3, 11))) for _ in range(600)}
    )
    left, right = words[::2], words[1::2]
    candidates = (
        (a, b, reference_edit_distance(a, b))
        for a in left
        for b in right
        if len(a) >= 4 and abs(len(a) - len(b)) <= 2
    )
    expected = sorted(
        (a, b, edits) for a, b, edits in candidates if edits <= 1 + (len(a) >= 8)
    )
    result = within_edits(
        make_terms_df(spark, [None, "", *left, *left]),
        make_terms_df(spark, [None, "", *right]),
        4,
        8,
    )
    assert expected and sorted(collect_tuples(result)) == expected


def test_edit_distance_join_does_not_reshuffle_vocabulary_on_each_read(
    spark, tmp_path, monkeypatch
):
    shuffle_keys = []

    def spy_within_edits(left, *args):
        shuffle_keys.append(get_shuffle_keys(left))
        return within_edits(left, *args)

    monkeypatch.setattr(spelling, "within_edits", spy_within_edits)
    # Synthetic headline in which neither word is frequent enough to be a correction for the other.
    result = vocabulary_spelling_cleanup(
        spark, write_headline_table(tmp_path, [(1, "20200101,storm stork")])
    )
    assert sorted(collect_tuples(result)) == [
        (word, 1, None, None, word, 1) for word in ("stork", "storm")
    ]
    assert shuffle_keys == [[]]


def test_joining_corrections_does_not_shuffle_vocabulary(spark, tmp_path, monkeypatch):
    shuffle_keys = []

    def spy_on(write_fn):
        def wrapper(df, *args):
            shuffle_keys.extend(get_shuffle_keys(df))
            return write_fn(df, *args)

        return wrapper

    monkeypatch.setattr(spelling, "materialize", spy_on(spelling.materialize))
    monkeypatch.setattr(spelling, "write_table", spy_on(spelling.write_table))
    # The headlines and the typo are synthetic test data.
    input_dir = write_headline_table(
        tmp_path, enumerate(["20200101,storm"] * 10 + ["20200101,storn ahead"])
    )
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        vocabulary_spelling_cleanup(spark, input_dir, str(tmp_path / "map"))
    assert "left_term" in shuffle_keys and "term" not in shuffle_keys
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path / "map")))) == [
        ("ahead", 1, None, None, "ahead"),
        ("storm", 10, None, None, "storm"),
        ("storn", 1, "storm", 1, "storm"),
    ]


@pytest.mark.parametrize(
    "lines",
    [[], [None, "", "storm", "20200101,"]],
    ids=["no line", "no word in any line"],
)
def test_headlines_without_terms_produce_empty_mapping(spark, tmp_path, lines):
    result = vocabulary_spelling_cleanup(
        spark, write_headline_table(tmp_path, enumerate(lines)), str(tmp_path / "map")
    )
    assert (
        collect_tuples(result)
        == collect_tuples(spark.read.parquet(str(tmp_path / "map")))
        == []
    )


def test_null_empty_and_duplicate_terms_add_no_pairs(spark):
    terms = make_df(
        spark, [(None,), ("",), ("storm",), ("storm",), ("stork",)], "term string"
    )
    expected = [
        ("stork", "stork", 0),
        ("stork", "storm", 1),
        ("storm", "stork", 1),
        ("storm", "storm", 0),
    ]
    assert sorted(collect_tuples(within_edits(terms, terms, 4, 8))) == expected


def test_skips_malformed_lines_and_counts_misspellings_once_per_line_id(
    spark, tmp_path, any_task_size
):
    # The headlines, typos and malformed lines are synthetic test data.
    lines = [(i // 2, "20200101,hurricane") for i in range(20)]
    lines += [(20, "20200101,huricane")] * 2 + [
        (20, "20200101,huricaine"),
        (21, None),
        (22, "huricane"),
        (23, ","),
    ]
    assert sorted(
        collect_tuples(
            vocabulary_spelling_cleanup(spark, write_headline_table(tmp_path, lines))
        )
    ) == [
        ("huricaine", 1, "hurricane", 2, "hurricane", 21),
        ("huricane", 2, "hurricane", 1, "hurricane", 21),
        ("hurricane", 20, None, None, "hurricane", 21),
    ]


def test_rare_terms_skip_lookups_that_cannot_change_them(spark, tmp_path, monkeypatch):
    lookup_counts = Counter()
    original_lookup = spelling.salted_lookup

    def spy_lookup(df, *args):
        lookup_counts.update(term for (term,) in collect_tuples(df.select("term")))
        return original_lookup(df, *args)

    monkeypatch.setattr(spelling, "salted_lookup", spy_lookup)
    # Synthetic correction chain: each word is one edit from the next and half as frequent.
    term_counts = {"cold": 1, "cord": 2, "card": 4, "ward": 8, "warm": 16, "unique": 1}
    lines = enumerate(f"20200101,{word}" for word in Counter(term_counts).elements())
    result = vocabulary_spelling_cleanup(
        spark, write_headline_table(tmp_path, lines), times_commoner=2
    )
    expected = [
        ("unique", "unique", 1) if word == "unique" else (word, "warm", 31)
        for word in term_counts
    ]
    assert sorted(
        collect_tuples(result.select("term", "clean_term", "clean_doc_freq"))
    ) == sorted(expected)
    assert lookup_counts["unique"] == 0 and lookup_counts["cold"] == 2
