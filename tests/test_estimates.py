"""Tests that compare approximate results with exact ones."""

import math
from collections import Counter, defaultdict

import pytest

from termgrid.operators.heavy_terms import find_heavy_hitters, lossy_counts
from termgrid.operators.join_size import estimate_join_size
from termgrid.plans.auctions.bidders import approx_shared_bidders
from termgrid.plans.auctions.summaries import approx_bid_quantiles
from termgrid.plans.headlines.estimates import approx_vocabulary_per_period
from termgrid.plans.places.blocking import approx_join_size
from termgrid.plans.places.joins import approx_term_similarity_join
from termgrid.session import ARROW_BATCH_BYTES, overridden
from tests.support import Place, make_places_df, run_plain_sql, collect_tuples


@pytest.fixture(params=["delivered", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "delivered" else awkward_dir


def test_vocabulary_per_period(spark, folder):
    headline_counts = Counter()
    vocabulary = defaultdict(set)
    for day, terms in collect_tuples(
        run_plain_sql(
            folder, "headlines", "SELECT day, terms FROM result WHERE day IS NOT NULL"
        )
    ):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            headline_counts[period] += 1
            vocabulary[period].update(terms)
    rows = collect_tuples(approx_vocabulary_per_period(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(headline_counts.items())
    for period, _, estimate in rows:
        assert estimate == pytest.approx(len(vocabulary[period]), rel=0.05, abs=2)


@pytest.mark.parametrize("batch_bytes", ["300k", "2m", "64m"])
def test_heavy_hitters_keep_few_counters_for_long_records(spark, batch_bytes):
    records_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        """concat(array(concat('fifth', id % 5), concat('rare', id % 5000)),
                  transform(sequence(1, 100), n -> concat(id, '-', n))) AS terms"""
    )
    with overridden(spark, ARROW_BATCH_BYTES, batch_bytes):
        heavy_hitters = dict(
            collect_tuples(find_heavy_hitters(records_df, share=0.001))
        )
        num_counters = lossy_counts(records_df, error=0.00025).count()
    assert set(heavy_hitters) == {f"fifth{i}" for i in range(5)}
    assert all(3995 <= estimate <= 4000 for estimate in heavy_hitters.values())
    assert num_counters == 2 * (len(heavy_hitters) + 1)


def test_bid_quantiles(spark, folder):
    query = "SELECT itemtype, list(bid::DOUBLE ORDER BY bid) FROM result WHERE bid > 0 AND itemtype != '' GROUP BY 1"
    amounts = dict(collect_tuples(run_plain_sql(folder, "archived_bids", query)))
    rows = collect_tuples(approx_bid_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (item_type, pct)
        for item_type in sorted(amounts)
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    for item_type, pct, count, amount in rows:
        min_rank = math.floor((pct - 0.5) * count / 100)
        max_rank = math.ceil((pct + 0.5) * count / 100)
        assert count == len(amounts[item_type])
        assert amount in amounts[item_type][max(min_rank - 1, 0) : max_rank]


def test_shared_bidders(spark, folder):
    query = "SELECT itemtype, list(bidder) FROM result WHERE bidder != '' AND itemtype != '' GROUP BY 1"
    bidders = {
        item_type: set(names)
        for item_type, names in collect_tuples(
            run_plain_sql(folder, "archived_bids", query)
        )
    }
    rows = collect_tuples(approx_shared_bidders(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in bidders for b in bidders if a < b
    )
    for a, b, union_size, intersection_size in rows:
        tolerance = max(2, 0.03 * len(bidders[a] | bidders[b]))
        assert abs(union_size - len(bidders[a] | bidders[b])) <= tolerance
        assert abs(intersection_size - len(bidders[a] & bidders[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_minhash_join_has_no_false_positives_and_high_recall(spark, folder):
    exact = set(
        collect_tuples(run_plain_sql(folder, "term_similarity_join").select([0, 1, 3]))
    )
    rows = collect_tuples(approx_term_similarity_join(spark, folder))
    assert len(rows) == len(set(rows)) >= 0.95 * len(exact)
    assert {pair for pair in exact if pair[2] == 1} <= set(rows) <= exact


def test_join_size(spark, folder):
    query = """SELECT d, count(*), count(*) FILTER (shared > 0 AND similarity >= 0.5)
                FROM result, unnest([100, 200, 400]) limits(d)
                WHERE left_side = 'A' AND right_side = 'B' AND distance <= d GROUP BY d ORDER BY d"""
    exact = collect_tuples(run_plain_sql(folder, "near_pairs", query))
    for estimate, expected in zip(
        sorted(collect_tuples(approx_join_size(spark, folder))), exact, strict=True
    ):
        assert estimate == pytest.approx(expected, rel=0.2)


def test_join_size_with_small_sample_includes_few_records_near_dense_cluster(spark):
    sparse = [Place(i, 1000.0 * i, 0.0, [f"t{i % 2}"]) for i in range(1, 6001)]
    dense = [Place(-i, 0.0, i / 100, ["t0"]) for i in range(3000)]
    left = sparse + dense[:3]
    right = [place._replace(terms=["t0"]) for place in sparse] + dense
    estimate_df = estimate_join_size(
        make_places_df(spark, left),
        make_places_df(spark, right),
        [100],
        0.5,
        sample_size=300,
    )
    assert collect_tuples(estimate_df)[0] == pytest.approx(
        (100, 6000 + 9000, 3000 + 9000), rel=0.1
    )


def test_join_size_is_exact_when_one_record_matches_heavily_duplicated_place(spark):
    left_df = make_places_df(
        spark, [Place(i, 0.0, 0.0, [f"t{i}"]) for i in range(2000)]
    )
    right_df = make_places_df(spark, [Place(i, 0.0, 0.0, ["t7"]) for i in range(500)])
    assert collect_tuples(
        estimate_join_size(left_df, right_df, [100], 0.5, sample_size=50)
    ) == [(100, 2000 * 500, 500)]
