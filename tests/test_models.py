"""Tests that evaluate models on holdout data or on synthetic data with known structure."""

import math
import random
from collections import defaultdict
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from termgrid.models.centres import fit_centres
from termgrid.models.recommend import recommend
from termgrid.plans.auctions.forecasts import (
    bid_win_model,
    closing_price_model,
    item_type_recommendations,
)
from termgrid.plans.places.areas import geo_service_centres
from termgrid.plans.places.learning import (
    linkage_probability_model,
    place_location_model,
)
from tests.made_up_tables import write_tables
from tests.support import assert_same_rows, make_df, run_plain_sql, collect_tuples


@pytest.fixture(scope="module")
def delivered(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def themed(tmp_path_factory):
    """Write synthetic headlines whose words are prefixed with their topic's letter. Topic d occurs only in 2021."""
    rng = random.Random(1)
    rows = []
    for line_id in range(3000):
        year = rng.choice([2020, 2021])
        topic = rng.choice("abc" if year == 2020 else "abcddd")
        words = [f"{topic}{rng.randint(0, 25)}" for _ in range(5)] + [
            "the",
            f"rare{rng.randint(0, 5000)}",
        ]
        rows.append((line_id, datetime(2022, 1, 1), f"{year}0101,{' '.join(words)}"))
    return write_tables(tmp_path_factory.mktemp("themed"), {"headline_lines": rows})


def perturb_holdout_future(source_dir, output_dir):
    """Copy the bids, changing the closing price and the bids after day one of holdout auctions to detect leakage."""
    bids = pq.read_table(f"{source_dir}/bids.parquet").to_pandas()
    is_holdout = bids.aucid.str[-1].isin(["0", "5"])
    bids.loc[is_holdout & (pd.to_numeric(bids.price, errors="coerce") > 0), "price"] = (
        "3"
    )
    bids.loc[is_holdout & (pd.to_numeric(bids.bidtime, errors="coerce") > 1), "bid"] = (
        "77777"
    )
    return write_tables(output_dir, {"bids": list(bids.itertuples(index=False))})


@pytest.fixture(scope="module")
def rare_theme(tmp_path_factory):
    """Write synthetic headlines with 3,300 unrelated words in 20 headlines each, plus a topic of only rarer words."""
    rng = random.Random(2)
    lines = []
    for year, prefix, vocab_size, doc_frequency in (
        (2020, "common", 3300, 20),
        ("20??", "rare", 600, 19),
    ):
        for _ in range(doc_frequency):
            words = [f"{prefix}{i}" for i in rng.sample(range(vocab_size), vocab_size)]
            lines += [
                f"{year}0101,{' '.join(words[start : start + 6])}"
                for start in range(0, vocab_size, 6)
            ]
    rows = [(line_id, datetime(2022, 1, 1), line) for line_id, line in enumerate(lines)]
    return write_tables(tmp_path_factory.mktemp("rare"), {"headline_lines": rows})


def test_recommend_handles_large_item_catalogue(spark):
    users_df = spark.range(60_000).selectExpr(
        "id",
        """CASE WHEN id = 0 THEN array('tea') WHEN id < 5000 THEN array('tea', 'cake')
                ELSE array(concat('a', id), concat('b', id)) END AS terms""",
        "array_repeat(1L, size(terms)) AS amounts",
    )
    assert collect_tuples(recommend(users_df, col("id") == 0, k=1, rank=4)) == [
        (0, 1, "cake")
    ]


def test_fit_centres_iterates_until_convergence(monkeypatch):
    def fake_describe_clusters(points, centres):
        mean = min(centres[0][0] + 1, 500.0)
        return [
            SimpleNamespace(
                centre=0, size=1, cost=1, mean_x=mean, mean_y=0.0, divisible=False
            )
        ]

    monkeypatch.setattr("termgrid.models.centres._grid_means", lambda *_: [(0.0, 0.0)])
    monkeypatch.setattr(
        "termgrid.models.centres._describe_clusters", fake_describe_clusters
    )
    assert fit_centres(None, 1) == [(500.0, 0.0)]


@pytest.mark.parametrize("data", ["delivered", "awkward_dir"])
def test_clusters_are_non_empty_converged_and_no_worse_than_grid_baseline(
    spark, request, data
):
    rows = geo_service_centres(spark, request.getfixturevalue(data)).toPandas()
    centres = (
        rows[["centre", "centre_x", "centre_y"]]
        .drop_duplicates()
        .sort_values(["centre_x", "centre_y"])
    )
    assert list(centres.centre) == list(range(16))
    points = rows[["x", "y"]]
    squared_distances = (
        (points.to_numpy()[:, None] - centres.to_numpy()[:, 1:]) ** 2
    ).sum(axis=2)
    assert np.array_equal(
        squared_distances[np.arange(len(rows)), rows.centre],
        squared_distances.min(axis=1),
    )

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    cells = (
        ((points - points.min()) / (points.max() - points.min()) * 4)
        .clip(upper=3)
        .astype(int)
    )
    cost = squared_distances.min(axis=1).sum()
    assert compute_inertia(rows.centre) >= 0.98 * cost
    assert cost <= compute_inertia([cells.x, cells.y])


def test_fit_centres_returns_distinct_points_when_fewer_than_k(spark):
    points = [(0.1, 0.1), (0.1, 0.7), (0.3, 0.1), (1e12, -3.0)]
    assert fit_centres(make_df(spark, points * 7, "x double, y double"), 16) == points


def test_closing_price_model_beats_median_baseline_without_leakage(
    spark, delivered, tmp_path
):
    rows = closing_price_model(spark, delivered).collect()
    baseline_query = """SELECT median(closing) FROM (
                      SELECT max(price)::DOUBLE AS closing FROM result WHERE aucid[-1] NOT IN ('0', '5') GROUP BY aucid
                  )"""
    [(median,)] = collect_tuples(
        run_plain_sql(delivered, "archived_bids", baseline_query)
    )
    error = sum(abs(math.log(row.predicted_price / row.closing_price)) for row in rows)
    assert error <= 0.4 * sum(abs(math.log(median / row.closing_price)) for row in rows)

    perturbed_rows = closing_price_model(
        spark, perturb_holdout_future(delivered, tmp_path)
    ).collect()
    predictions = {row.aucid: row.predicted_price for row in rows}
    assert {row.aucid: row.predicted_price for row in perturbed_rows} == pytest.approx(
        predictions
    )


def test_bid_win_model_has_high_auc_without_leakage(spark, delivered, tmp_path):
    rows = bid_win_model(spark, delivered).toPandas()
    assert rows.probability.between(0, 1).all()
    assert (
        rows.is_highest == (rows.bid == rows.groupby("aucid").bid.transform("max"))
    ).all()
    num_winners = rows.is_highest.sum()
    num_losers = (~rows.is_highest).sum()
    area_under_curve = (
        rows.probability.rank()[rows.is_highest].mean() - (num_winners + 1) / 2
    ) / num_losers
    assert area_under_curve >= 0.85

    def get_first_day_probabilities(result):
        return list(
            result[result.bidtime <= 1]
            .sort_values(["aucid", "bidder", "bidtime", "bid"])
            .probability
        )

    perturbed_rows = bid_win_model(
        spark, perturb_holdout_future(delivered, tmp_path)
    ).toPandas()
    assert get_first_day_probabilities(perturbed_rows) == pytest.approx(
        get_first_day_probabilities(rows)
    )


def test_recommendations_exclude_seen_types_and_meet_holdout_hit_rate(spark, delivered):
    history_query = """SELECT bidder, list(DISTINCT itemtype), first(itemtype ORDER BY aucid DESC, itemtype DESC)
                   FROM result WHERE aucid != '' AND bidder != '' AND itemtype != ''
                   GROUP BY bidder HAVING count(DISTINCT itemtype) >= 3"""
    expected = collect_tuples(run_plain_sql(delivered, "archived_bids", history_query))
    recommendations = defaultdict(dict)
    for bidder, rank, item_type, holdout in collect_tuples(
        item_type_recommendations(spark, delivered)
    ):
        recommendations[bidder, holdout][item_type] = rank
    assert set(recommendations) == {
        (bidder, holdout) for bidder, _, holdout in expected
    }
    for bidder, item_types, holdout in expected:
        assert sorted(recommendations[bidder, holdout].values()) == [1, 2, 3]
        assert set(recommendations[bidder, holdout]) & set(item_types) <= {holdout}
    assert sum(
        holdout in item_types for (_, holdout), item_types in recommendations.items()
    ) >= 0.65 * len(expected)


def test_recommendations_are_limited_to_item_types_in_training_data(spark, tmp_path):
    interactions = [
        ("1", "ann", "lamp"),
        ("2", "ann", "desk"),
        ("3", "ann", "only hidden"),
        ("4", "bo", "sofa"),
    ]
    bids = [
        (aucid, None, None, bidder, None, None, None, item_type, None)
        for aucid, bidder, item_type in interactions
    ]
    recommendations_df = item_type_recommendations(
        spark, write_tables(tmp_path, {"bids": bids})
    )
    assert collect_tuples(recommendations_df) == [("ann", 1, "sofa", "only hidden")]


def test_place_location_model_meets_accuracy_threshold(spark, delivered):
    errors = place_location_model(spark, delivered).toPandas().error.dropna()
    assert (errors <= 1000).mean() >= 0.25


def test_linkage_probabilities_match_pairwise_em_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    levels_query = """SELECT left_line_id, right_line_id,
                       (distance <= 50)::INT + (distance <= 100)::INT + (distance <= 150)::INT,
                       (similarity >= 0.25)::INT + (similarity >= 0.5)::INT + (similarity >= 0.75)::INT
                FROM result WHERE left_side = 'A' AND right_side = 'B' AND distance <= 200"""
    without_terms = collect_tuples(
        run_plain_sql(
            data_dir, "places", "SELECT side, line_id FROM result WHERE terms = []"
        )
    )
    near_pairs = collect_tuples(run_plain_sql(data_dir, "near_pairs", levels_query))
    pairs = [pair for pair in near_pairs if not {*zip("AB", pair)} & {*without_terms}]
    prior, m_probs, u_probs = (
        0.1,
        [[0.1, 0.2, 0.3, 0.4]] * 2,
        [[0.4, 0.3, 0.2, 0.1]] * 2,
    )

    def score(pair):
        match_weight = prior * m_probs[0][pair[2]] * m_probs[1][pair[3]]
        return match_weight / (
            match_weight + (1 - prior) * u_probs[0][pair[2]] * u_probs[1][pair[3]]
        )

    def fit_level_probs(weights):
        level_counts = (
            np.bincount([pair[feature] for pair in pairs], weights, 4)
            for feature in (2, 3)
        )
        return [((counts + 1) / (sum(weights) + 4)).tolist() for counts in level_counts]

    for _ in range(20):
        scores = [score(pair) for pair in pairs]
        prior, m_probs, u_probs = (
            sum(scores) / len(scores),
            fit_level_probs(scores),
            fit_level_probs([1 - p for p in scores]),
        )
    expected = [(*pair, score(pair)) for pair in pairs if round(score(pair), 9) >= 0.5]
    assert 0 < len(expected) < len(pairs)
    assert_same_rows(
        collect_tuples(linkage_probability_model(spark, data_dir)), expected
    )
