"""Tests for streaming aggregation with retractions, checked against a full recomputation after each batch."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr

from termgrid.session import overridden
from termgrid.streaming.places import stream_area_occupancy
from termgrid.streaming.retractions import aggregate_with_retractions
from termgrid.streaming.runner import WATERMARK_CHECK_CONF
from tests.made_up_tables import write_part, write_tables
from tests.support import assert_matches_plain_sql


def reference_vote_counts(votes):
    """Count each voter's latest choice, excluding voters whose latest choice is None."""
    latest_choices = {
        vote["voter"]: vote["choice"]
        for vote in sorted(votes, key=lambda vote: vote["time"])
    }
    return Counter(choice for choice in latest_choices.values() if choice)


def test_totals_stay_correct_when_keys_skip_batches_and_plan_is_jvm_only(
    spark, tmp_path, capsys
):
    rng = random.Random(1)
    votes = [
        {
            "voter": rng.choice([0, None, *rng.sample(range(60), 3)]),
            "time": time,
            "choice": rng.choice([*"abc", None]),
        }
        for time in sorted(range(200), key=lambda time: time + rng.gauss(0, 40))
    ]
    # The last batch only replays earlier votes.
    batches = [votes[start : start + 40] for start in range(0, 200, 40)] + [votes[::3]]
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    totals = aggregate_with_retractions(
        spark.readStream.schema("voter bigint, time bigint, choice string").parquet(
            str(input_dir)
        ),
        key=col("voter"),
        combine=[expr("max_by(choice, time) AS choice")],
        contribution=expr(
            "if(choice IS NULL, array(), array(struct(choice, 1L AS votes)))"
        ),
        group=["choice"],
    )
    batch_updates, current_totals = [], {}
    writer = totals.writeStream.outputMode("update").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    with overridden(spark, WATERMARK_CHECK_CONF, "false"), overridden(
        spark, "spark.sql.shuffle.partitions", "2"
    ):
        query = writer.foreachBatch(
            lambda batch_df, _: batch_updates.append(dict(batch_df.collect()))
        ).start()
    try:
        for batch_id, batch in enumerate(batches):
            pq.write_table(pa.Table.from_pylist(batch), tmp_path / "next")
            (tmp_path / "next").rename(input_dir / f"{batch_id}.parquet")
            while len(batch_updates) <= batch_id:
                query.processAllAvailable()
            current_totals |= batch_updates[batch_id]
            assert Counter(current_totals) == reference_vote_counts(
                sum(batches[: batch_id + 1], [])
            )
        query.explain()
    finally:
        query.stop()
    assert batch_updates[-1] == {}
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("Exchange hashpartitioning") == 2


def test_area_occupancy_counts_each_record_once_across_batches(spark, tmp_path):
    lines = list(
        enumerate(
            ["B1#(1,1)#inn", "B1#(2,2)#inn", "B1#(7000,-1)#inn", "B2#(3,3)#mill"] * 2
        )
    )
    input_dir = write_tables(tmp_path / "in", {"geo_b_lines": lines[:3]})
    stream_area_occupancy(spark, input_dir, str(tmp_path / "out"))
    write_part(tmp_path / "in", "geo_b_lines", lines[3:], 1)
    result = stream_area_occupancy(spark, input_dir, str(tmp_path / "out"))
    assert_matches_plain_sql(result.toArrow(), input_dir, "stream_area_occupancy")
