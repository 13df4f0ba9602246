"""Compare the joins with a brute-force reference, the only way to catch pairs silently dropped by the grid or a filter."""

import math

import pytest

from termgrid.operators.grid import prefilter_by_proximity
from termgrid.operators.minhash import minhash_join
from termgrid.operators.set_join import (
    build_cell_term_postings,
    order_terms_by_rarity,
    with_prefix_terms,
    set_similarity_join,
)
from termgrid.operators.skew import balanced_join
from termgrid.operators.spatial_join import (
    spatial_text_join,
    spatial_text_self_join,
    join_within_distance,
)
from termgrid.plans.places.reports import (
    run_join_report,
    spatial_text_join_sorted_files,
)
from tests.support import (
    Place,
    assert_same_rows,
    make_places_df,
    make_random_places,
    read_part_files,
    collect_tuples,
)

PAIR_KEY = ["left_line_id", "right_line_id"]
LEFT = make_random_places(1)
RIGHT = make_random_places(2, 120)

# Synthetic test data.
LEFT_LINES = "A2#(0,0)#tea cake jam\r\na010#(-0.5,-0.5)#tea cake\r\nA11#(50,50)#\r\nA12#(20,20)#Tea\r\n"
RIGHT_LINES = """B1#(3,4)#tea cake pie
B3#(0,0.0078125)#cake tea tea
B4#(50,50)#
B5#(20,20)#tea
B6#(90,90)#tea cake jam"""


def matches(left, right, max_distance, min_similarity):
    pairs = [
        (a.line_id, b.line_id, a.distance(b), a.similarity(b))
        for a in left
        for b in right
    ]
    return [
        pair
        for pair in pairs
        if pair[2] <= max_distance and pair[3] > 0 and pair[3] >= min_similarity
    ]


@pytest.fixture
def sides(spark):
    return make_places_df(spark, LEFT), make_places_df(spark, RIGHT)


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "a").write_bytes(LEFT_LINES.encode())
    (tmp_path / "b").write_bytes(RIGHT_LINES.encode())
    return [str(tmp_path / name) for name in ("a", "b", "out")]


@pytest.mark.parametrize(
    ("max_distance", "min_similarity", "replicate"),
    [(5, 0.5, "auto"), (13, 0.0, "left"), (1, 1.0, "right")],
)
def test_spatial_text_join_matches_brute_force(
    sides, any_task_size, max_distance, min_similarity, replicate
):
    pairs = spatial_text_join(*sides, max_distance, min_similarity, replicate).select(
        *PAIR_KEY, "distance", "similarity"
    )
    assert sorted(collect_tuples(pairs)) == sorted(
        matches(LEFT, RIGHT, max_distance, min_similarity)
    )


def test_self_join_returns_each_pair_once(sides, tiny_tasks):
    pairs = spatial_text_self_join(sides[0], 5, 1 / 3).select(
        *PAIR_KEY, "distance", "similarity"
    )
    assert_same_rows(
        collect_tuples(pairs),
        [pair for pair in matches(LEFT, LEFT, 5, 1 / 3) if pair[0] < pair[1]],
    )


def test_distance_join_matches_brute_force(sides, any_task_size):
    expected = [
        (a.line_id, b.line_id) for a in LEFT for b in RIGHT if a.distance(b) <= 5
    ]
    assert_same_rows(
        collect_tuples(join_within_distance(*sides, 5).select(*PAIR_KEY)), expected
    )


def test_similarity_join_matches_brute_force(sides, any_task_size):
    pairs = set_similarity_join(*sides, 0.6).select(*PAIR_KEY)
    assert_same_rows(
        collect_tuples(pairs),
        [pair[:2] for pair in matches(LEFT, RIGHT, math.inf, 0.6)],
    )


@pytest.mark.parametrize("join", [set_similarity_join, minhash_join])
def test_duplicate_term_sets_are_compared_once_without_losing_pairs(
    spark, tiny_tasks, monkeypatch, join
):
    candidate_counts = []

    def spy_join(*args):
        pairs = balanced_join(*args)
        candidate_counts.append(pairs.select(*PAIR_KEY).distinct().count())
        return pairs

    monkeypatch.setattr(f"{join.__module__}.balanced_join", spy_join)
    left = [
        Place(line_id, 0.0, 0.0, list("abcde" if line_id % 2 else "edcba"))
        for line_id in range(40)
    ]
    right = [
        Place(line_id, 0.0, 0.0, list(["abcde", "abcd", "abcx", ""][line_id % 4]))
        for line_id in range(120)
    ]
    pairs = join(make_places_df(spark, left), make_places_df(spark, right), 0.8).select(
        *PAIR_KEY, "similarity"
    )
    expected = [
        (a, b, similarity)
        for a, b, _, similarity in matches(left, right, math.inf, 0.8)
    ]
    assert_same_rows(collect_tuples(pairs), expected)
    assert len(expected) == 40 * 60 and 2 <= sum(candidate_counts) <= 3


def test_proximity_prefilter_keeps_all_rows_within_distance(sides):
    retained_ids = [row.line_id for row in prefilter_by_proximity(*sides, 5).collect()]
    assert {a.line_id for a in LEFT if any(a.distance(b) <= 5 for b in RIGHT)} <= set(
        retained_ids
    )
    assert len(set(retained_ids)) == len(retained_ids) < len(LEFT)


def test_home_and_expanded_postings_share_join_key_for_every_match(sides):
    prefixed_df = with_prefix_terms(order_terms_by_rarity(sides[0]), 0.5)
    join_key = ["cell_x", "cell_y", "term"]
    home_df, expanded_df = (
        build_cell_term_postings(prefixed_df, 5, expand).select(*join_key, "line_id")
        for expand in (False, True)
    )
    candidates = set(
        collect_tuples(
            home_df.join(
                expanded_df.withColumnRenamed("line_id", "other"), join_key
            ).drop(*join_key)
        )
    )
    assert {pair[:2] for pair in matches(LEFT, LEFT, 5, 0.5)} <= candidates


def test_threshold_rounding_error_does_not_drop_pairs(spark):
    terms = [f"t{i:02}" for i in range(25)]
    left, right = (
        make_places_df(spark, [Place(1, 0.0, 0.0, side_terms)])
        for side_terms in (terms, terms[18:])
    )
    assert collect_tuples(
        set_similarity_join(left, right, 0.28).select("similarity")
    ) == [(7 / 25,)]


def test_pairs_at_max_distance_are_kept_at_cell_boundaries(spark):
    points = [Place(i, i * 0.1, -1e9, []) for i in range(-200, 200)]
    expected = [
        (a.line_id, b.line_id) for a in points for b in points if a.distance(b) <= 0.1
    ]
    pairs = join_within_distance(
        make_places_df(spark, points), make_places_df(spark, points), 0.1
    )
    assert_same_rows(collect_tuples(pairs.select(*PAIR_KEY)), expected)


def test_report_writes_single_file_in_numeric_order(spark, paths, tmp_path):
    run_join_report(spark, *paths, 5, 0.5)
    expected = b"(A2,B1):5.000000,0.500000\n(A2,B3):0.007812,0.666667\n(A10,B3):0.712652,1.000000\n"
    assert read_part_files(tmp_path / "out") == [expected]
    with pytest.raises(FileExistsError):
        run_join_report(spark, *paths, 5, 0.5)


def test_multi_file_report_is_globally_sorted(spark, awkward_dir, tmp_path):
    rows = (
        spatial_text_join_sorted_files(spark, awkward_dir, str(tmp_path / "out"))
        .orderBy("line_no")
        .collect()
    )
    files = read_part_files(tmp_path / "out")
    assert len(files) > 1
    assert b"".join(files) == "".join(f"{row.line}\n" for row in rows).encode()


def test_invalid_line_fails_report_before_writing_output(spark, paths, tmp_path):
    (tmp_path / "b").write_text(RIGHT_LINES + "\nB7#(1,2)")
    with pytest.raises(Exception, match=r"invalid place line: 'B7#\(1,2\)'"):
        run_join_report(spark, *paths, 5, 0.5, many_files=True)
    assert not (tmp_path / "out").exists()
    run_join_report(spark, *paths, 5, 0.5, skip_invalid=True, many_files=True)
    assert b"".join(read_part_files(tmp_path / "out")).endswith(
        b"(a010,B3):0.712652,1.000000\n"
    )


@pytest.mark.parametrize(
    "bounds",
    [
        (0, 0.5),
        (-1, 0.5),
        (math.inf, 0.5),
        (math.nan, 0.5),
        (5, -0.1),
        (5, 1.1),
        (5, math.nan),
    ],
)
def test_invalid_thresholds_are_rejected(spark, paths, bounds):
    with pytest.raises(ValueError, match="threshold"):
        run_join_report(spark, *paths, *bounds)
