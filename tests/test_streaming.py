"""Each stream receives its rows in random order over three batches and is interrupted during the second."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from termgrid import limits
from termgrid.catalog import all_queries
from tests.made_up_tables import write_part, write_tables
from tests.support import assert_matches_plain_sql, collect_tuples, unreadable

# Each job's streaming source tables and its number of commits per batch.
STREAMS = {
    "stream_topic_terms": (["headline_lines"], 2),
    "stream_weekly_term_counts": (["headline_lines"], 2),
    "stream_geo_matches": (["geo_a_lines"], 1),
    "stream_geo_two_sided": (["geo_a_lines", "geo_b_lines"], 2),
    "stream_area_occupancy": (["geo_b_changes"], 1),
    "stream_auction_leaders": (["bid_lines"], 1),
    "stream_bid_rates": (["bid_lines"], 1),
    "stream_bidder_sessions": (["bid_lines"], 2),
}

# Jobs whose last two columns are also the full state of their final stateful operator.
STATEFUL_STREAMS = [
    "stream_weekly_term_counts",
    "stream_area_occupancy",
    "stream_bid_rates",
]


@pytest.mark.parametrize("name", ["stream_bid_rates", "stream_bidder_sessions"])
def test_late_batch_reads_only_affected_days(spark, tmp_path, monkeypatch, name):
    def make_bid(line_id, minutes, amount):
        return (
            line_id,
            datetime(2024, 12, 1) + timedelta(minutes=minutes),
            f"{amount % 3},{amount},1,ann,0,1,9,lamp,7",
        )

    def is_cold_file(file):
        timestamps = [
            value
            for row in collect_tuples(pq.ParquetFile(file).read())
            for value in row
            if isinstance(value, datetime)
        ]
        return max(timestamps) < datetime(2024, 11, 22)

    # Isolated bids on earlier days, then two multi-day sessions. A late-arriving duplicate bid merges the sessions.
    monkeypatch.setattr(limits, "FILE_ROWS_PER_ROOT", 4)
    isolated_bids = [make_bid(-i, -14_400 - 60 * i, 1000 + i) for i in range(1, 100)]
    session_bids = [make_bid(i, 20 * i, i) for i in range(300) if i != 150]
    input_dir = write_tables(
        tmp_path / "in", {"bid_lines": isolated_bids + session_bids}
    )
    all_queries()[name](spark, input_dir, str(tmp_path / "out"))
    cold_files = list(
        filter(is_cold_file, tmp_path.glob("out/*/segments/*/*/*.parquet"))
    )
    assert {file.parents[2] for file in cold_files} == set(
        tmp_path.glob("out/*/segments")
    )
    write_part(tmp_path / "in", "bid_lines", [make_bid(150, 20 * 150, 299)], 1)
    with unreadable(cold_files):
        result = all_queries()[name](spark, input_dir, str(tmp_path / "out"))
    assert_matches_plain_sql(result.toArrow(), input_dir, name)
