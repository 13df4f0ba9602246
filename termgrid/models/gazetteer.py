"""Geolocate a place from its terms alone, using their spatial distribution (based on Serdyukov et al., SIGIR 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from termgrid.operators.grid import CELL_COLUMNS, with_grid_cell
from termgrid.operators.skew import skewed_lookup_join, salted_lookup
from termgrid.operators.terms import explode_terms, with_total_term
from termgrid.storage.scratch import materialize


class Gazetteer:
    """Maps each term to the grid cells that contain at least ``min_share`` of its occurrences.

    A term's vote for a cell is weighted by that cell's share of its occurrences. A widely dispersed term maps to no cell.
    """

    def __init__(self, places: DataFrame, cell_size: float, min_share: float = 0.05):
        counts = explode_terms(
            with_total_term(with_grid_cell(places, cell_size)), *CELL_COLUMNS, "x", "y"
        ).groupBy("term", *CELL_COLUMNS)
        counts = materialize(
            counts.agg(
                expr("count(*) AS here"), expr("avg(x) AS x"), expr("avg(y) AS y")
            )
        )
        self._busiest = counts.filter("term = ''").orderBy(
            desc("here"), *CELL_COLUMNS
        ).select("x", "y").first() or (0.0, 0.0)

        counts = counts.filter("term != ''")
        counts_with_totals = salted_lookup(
            counts,
            counts.groupBy("term").agg(expr("sum(here) AS uses")),
            ["term"],
            "uses",
        )
        # Integer votes make the sum order-independent, so identical term sets get identical predictions.
        vote_expr = (
            "struct(1000000 * here div (uses + 1) AS vote, cell_x, cell_y, x, y)"
        )
        significant_cells = counts_with_totals.filter(
            col("here") >= min_share * col("uses")
        )
        self._votes = significant_cells.groupBy("term", "uses").agg(
            expr(f"collect_list({vote_expr}) AS votes")
        )
        self._most_votes = int(1 / min_share)

    def locate(self, records: DataFrame, key: str = "line_id") -> DataFrame:
        """Add ``predicted_x`` and ``predicted_y``: the mean location of the strongest term in the cell with the most votes.

        A record whose ``terms`` map to no cell falls back to the densest cell, or to (0, 0) if there was no training data.
        """
        votes = skewed_lookup_join(
            explode_terms(records, key), self._votes, "term", "uses", self._most_votes
        )
        cell_votes = votes.selectExpr(key, "inline(votes)").groupBy(key, *CELL_COLUMNS)
        cell_votes = cell_votes.agg(
            expr("sum(vote) AS votes"), expr("max(struct(vote, x, y)) AS spot")
        )
        best_locations = cell_votes.groupBy(key).agg(
            expr("max(struct(votes, spot)).spot AS spot")
        )
        default_x, default_y = map(lit, self._busiest)
        prediction_columns = {
            "predicted_x": coalesce("spot.x", default_x),
            "predicted_y": coalesce("spot.y", default_y),
        }
        return (
            records.join(best_locations, key, "left")
            .withColumns(prediction_columns)
            .drop("spot")
        )
