import pytest

from termgrid.operators.auctions import (
    bid_counts_by_item_type,
    distinct_item_types,
    max_auction,
    top_auctions,
)
from tests.support import make_df, collect_tuples


@pytest.fixture
def bids(spark):
    return make_df(
        spark,
        [("20", "desk")] * 3 + [("100", "lamp")] * 3 + [("9", "lamp")],
        "aucid string, itemtype string",
    )


def test_item_type_counts(bids):
    assert collect_tuples(distinct_item_types(bids)) == [(2,)]
    assert dict(collect_tuples(bid_counts_by_item_type(bids))) == {"lamp": 4, "desk": 3}


def test_top_auctions_breaks_ties_by_lexicographic_id(bids):
    assert collect_tuples(top_auctions(bids, 2)) == [("100", 3, 1), ("20", 3, 2)]


def test_max_auction_by_id_differs_from_max_by_bid_count(bids):
    assert collect_tuples(max_auction(bids)) == [("9", 1)]
    assert collect_tuples(max_auction(bids, by="count")) == [("100", 3)]
    with pytest.raises(ValueError):
        max_auction(bids, by="price")
