import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termgrid.plans.auctions.loading import bids_audit
from tests.made_up_tables import write_tables
from tests.support import assert_matches_plain_sql, collect_tuples

# All bids and bidders here, including the malformed ones, are synthetic test data.
EDGE_CASE_BIDS = [
    *[("1", "5", "1", "ann", "0", "1", "9", "lamp", "7")] * 3,
    # Not duplicates of the above: the same number formatted differently, and the same text with shifted field boundaries.
    ("1", "5.0", "1", "ann", "0", "1", "9", "lamp", "7"),
    ("1", "5", "1", "ann0", "", "1", "9", "lamp", "7"),
    ("1", "5", "1", "ann", "0", "1", "9", "desk", "7"),
    ("2", "5", "1", None, "0", "1", "9", "", "7"),
    ("2", "5", "1", "", "0", "1", "9", None, "7"),
    ("2", "5", "1", "bo", "0", "1", "9", "lamp", "7"),
    (None,) * 9,
    ("",) * 9,
    (None, "5", "1", "bo", "0", "1", "9", "lamp", "7"),
    ("", "5", "1", "bo", "0", "1", "9", "desk", "7"),
]


def count_shuffled_rows(column, plan):
    """Count the shuffle records written by the exchanges in an executed ``plan`` whose schema includes ``column``."""
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(column, plan.plan())
    child_total = sum(
        count_shuffled_rows(column, plan.children().apply(i))
        for i in range(plan.children().size())
    )
    if plan.nodeName() == "Exchange" and column in plan.schema().fieldNames():
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def test_shuffles_full_rows_only_for_duplicate_bids(spark, tmp_path):
    bids = [
        (str(i % 3), str(i), "1", "ann", "0", "1", "900", "lamp", "7")
        for i in range(1000)
    ]
    data_dir = write_tables(tmp_path / "in", {"bids": bids + bids[:10]})
    audit_df = bids_audit(spark, data_dir)
    assert ("repeated_row", 10, 3) in audit_df.collect()
    assert (
        10
        <= count_shuffled_rows(
            "bidder", audit_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        <= 20
    )


@pytest.mark.parametrize(
    "hashes_collide", [False, True], ids=["real hashes", "one hash for all rows"]
)
def test_duplicate_check_compares_strings_and_treats_null_as_empty(
    spark, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    data_dir = write_tables(tmp_path / "in", {"bids": EDGE_CASE_BIDS})
    actual = bids_audit(spark, data_dir).toArrow()
    assert {
        ("repeated_row", 4, 2),
        ("mixed_itemtype", 6, 1),
        ("missing_aucid", 4, 0),
    } <= set(collect_tuples(actual))
    assert_matches_plain_sql(actual, data_dir, "bids_audit")


def test_duplicate_count_is_exact_when_filter_is_saturated(spark, tmp_path, tiny_tasks):
    bids = [
        ("1", str(i), "1", "ann", "0", "1", "900", "lamp", "7") for i in range(3000)
    ]
    data_dir = write_tables(tmp_path / "in", {"bids": bids + bids[:2000]})
    assert_matches_plain_sql(
        bids_audit(spark, data_dir).toArrow(), data_dir, "bids_audit"
    )


@pytest.mark.parametrize(
    "bids", [[], EDGE_CASE_BIDS[:1]], ids=["no bid", "one sound bid"]
)
def test_reports_all_rules_when_there_are_no_violations(spark, tmp_path, bids):
    audit_df = bids_audit(spark, write_tables(tmp_path / "in", {"bids": bids}))
    assert collect_tuples(audit_df.drop("rule")) == [(0, 0)] * 9
