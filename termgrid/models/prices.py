"""Auction models that predict the closing price and the probability that a bid wins.

Both models express amounts on a log scale relative to the item type's mean log price (``level``), and clip
their features because the archive contains extreme outlier bids.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, when

from termgrid.models.linear import CategoryLevels, LinearScore


def _log_ratio_to_level(amount_col: str) -> str:
    return f"if({amount_col} > 0, least(greatest(ln({amount_col}) - level, -4), 4), 0)"


CLOSING_FEATURES = {
    "level": "level",
    # A nominal opening price, such as 0.99, carries no signal about the item's value.
    "real_opening": "coalesce(openbid > 1, false)",
    "opening": f"if(openbid > 1, {_log_ratio_to_level('openbid')}, 0)",
    "has_early_bid": "early_bids > 0",
    "early_high": _log_ratio_to_level("early_high"),
    "early_bids": "ln(1 + least(early_bids, 100))",
    "time_to_climb": "if(early_bids > 0, ln(least(greatest(coalesce(dtl, 7), 1), 30)), 0)",
}

_ELAPSED = "if(dtl > 0, least(greatest(bidtime / dtl, 0), 1), 0.5)"
WIN_FEATURES = {
    "elapsed": _ELAPSED,
    "log_time_left": f"ln(1.0001 - {_ELAPSED})",
    "amount": _log_ratio_to_level("bid"),
    "opening": f"if(openbid > 1, {_log_ratio_to_level('openbid')}, 0)",
    "is_first": "prior_high IS NULL",
    "raise": "if(prior_high IS NULL, 0, least(ln(bid / prior_high), 2))",
    "bids_so_far": "ln(least(bid_no, 100))",
}

_UNTRAINED_MODEL = LinearScore({}, {}, 0.0)


@dataclass(frozen=True)
class ClosingPriceModel:
    """Predicts closing prices from one row per auction: ``itemtype``, ``openbid``, ``dtl``, ``early_bids`` and ``early_high``."""

    levels: CategoryLevels
    log_price: LinearScore

    @classmethod
    def fit(cls, auctions: DataFrame) -> "ClosingPriceModel":
        """Fit on auctions whose ``closing_price`` is known."""
        levels = CategoryLevels.fit(auctions, "itemtype", "ln(closing_price)")
        if not levels.row_count:
            return cls(levels, _UNTRAINED_MODEL)
        return cls(
            levels,
            LinearScore.fit(
                levels.attach(auctions), CLOSING_FEATURES, "ln(closing_price)"
            ),
        )

    def predict(self, auctions: DataFrame) -> DataFrame:
        """Add ``predicted_price``."""
        return self.levels.attach(auctions).withColumn(
            "predicted_price", exp(self.log_price.column())
        )


@dataclass(frozen=True)
class BidWinModel:
    """Predicts a bid's win probability from the bid history so far and its auction's ``itemtype``, ``openbid`` and ``dtl``."""

    levels: CategoryLevels
    log_odds: LinearScore

    # A bid below the current high bid has already lost, so only the remaining bids are modelled.
    CONTENDING = "prior_high IS NULL OR bid >= prior_high"

    @classmethod
    def fit(cls, bids: DataFrame) -> "BidWinModel":
        """Fit on bids for which ``is_highest`` is known."""
        levels = CategoryLevels.fit(bids.filter("is_highest"), "itemtype", "ln(bid)")
        if not levels.row_count:
            return cls(levels, _UNTRAINED_MODEL)
        contending_bids = levels.attach(bids.filter(cls.CONTENDING))
        return cls(
            levels,
            LinearScore.fit(contending_bids, WIN_FEATURES, "is_highest", logistic=True),
        )

    def predict(self, bids: DataFrame) -> DataFrame:
        """Add ``probability``."""
        probability = when(
            expr(self.CONTENDING), 1 / (1 + exp(-self.log_odds.column()))
        ).otherwise(0.0)
        return self.levels.attach(bids).withColumn("probability", probability)
