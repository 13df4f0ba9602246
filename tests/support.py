"""Helpers for building inputs and comparing results."""

import math
import random
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termgrid import limits
from termgrid.plain_sql import build_statement
from termgrid.storage.files import Location

# Number of commits remaining before the injected failure, keyed by folder.
_countdowns: dict[str, Iterator[int]] = {}


class Place(NamedTuple):
    line_id: int
    x: float
    y: float
    terms: list[str]

    def distance(self, other: "Place") -> float:
        dx, dy = self.x - other.x, self.y - other.y
        return math.sqrt(dx * dx + dy * dy)

    def similarity(self, other: "Place") -> float:
        return len(set(self.terms) & set(other.terms)) / (
            len({*self.terms, *other.terms}) or 1
        )


def make_random_places(seed: int, size: int = 150) -> list[Place]:
    """Generate places on an integer grid, so that distances tie exactly.

    The data mixes co-located points, a dense cluster, a sparse region and a few distant outliers.
    """
    rng = random.Random(seed)
    places = []
    for line_id in rng.sample(range(-size, 3 * size), size):
        extent = rng.choice([0, 0, 4, 4, 4, 30, 30, 30, 10**7])
        terms = sorted(
            {f"t{int(14 ** rng.random())}" for _ in range(rng.randint(0, 6))}
        )
        places.append(
            Place(
                line_id,
                float(rng.randint(-extent, extent)),
                float(rng.randint(-extent, extent)),
                terms,
            )
        )
    return places


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_places_df(spark: SparkSession, places: Iterable[Place]) -> DataFrame:
    return make_df(
        spark, places, "line_id bigint, x double, y double, terms array<string>"
    )


def read_part_files(folder: Path) -> list[bytes]:
    """Return the contents of a folder's part files, sorted by file name."""
    return [path.read_bytes() for path in sorted(folder.glob("part-*"))]


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_plain_sql(
    data_dir: str, name: str, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run ``outer_query`` in DuckDB over ``data_dir``, with the named plain-SQL statement as the ``result`` CTE."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(
            f"WITH result AS ({build_statement(name)}) {outer_query}"
        ).to_arrow_table()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first partition key of each shuffle in the plan of ``df``, or "" if it is not hash partitioned."""
    return re.findall(
        r"\bExchange (?:hashpartitioning\((\w+))?",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, ref_row in zip(actual, expected):
        assert len(row) == len(ref_row) and all(
            map(values_match, row, ref_row)
        ), f"got {row}, expected {ref_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_plain_sql(actual: pa.Table, data_dir: str, name: str) -> None:
    expected = run_plain_sql(data_dir, name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so small tables exercise the hot-key, dense-cluster and non-broadcast code paths."""
    sizes = {
        "ROWS_PER_TASK": 20,
        "PAIRS_PER_TASK": 150,
        "BROADCAST_ROWS": 6,
        "INLINE_TERMS": 2,
        "POINTS_PER_CELL": 4,
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        with patch.multiple(limits, FILE_ROWS_PER_ROOT=2, **sizes):
            yield
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


@contextmanager
def stop_at_commit(number: int, folder: Path | str) -> Iterator[None]:
    """Simulate a crash just before the ``number``-th commit in ``folder`` and assert that the block fails."""
    _countdowns[f"{folder}/"] = count(number - 1, -1)
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _countdowns[f"{folder}/"]


def stoppable_commits() -> AbstractContextManager:
    """Patch commits to enable :func:`stop_at_commit`, which can then be used from multiple threads concurrently."""
    original_publish = Location.publish_text

    def publish_or_fail(location: Location, text: str) -> None:
        if any(
            folder in str(location._path) and next(counter) == 0
            for folder, counter in _countdowns.copy().items()
        ):
            raise OSError("stopped by the test")
        original_publish(location, text)

    return patch.object(Location, "publish_text", publish_or_fail)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files, so that any job that reads one fails."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)
