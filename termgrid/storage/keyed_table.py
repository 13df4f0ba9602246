"""A Parquet table with atomic, idempotent writes. Each write is a delivery, identified by a name or batch ID.

Each file holds one key range (:mod:`.key_ranges`). A delivery merges its rows with only the files whose ranges they
fall in, writes the result to a new folder under ``segments/``, and then publishes a commit file under ``commits/``
that lists the table's files and the deliveries committed so far. Readers use the latest commit, so a job that fails
midway leaves the previous snapshot intact, and a rerun completes the write. Concurrent writers are not supported.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64
from pyspark.sql.types import IntegralType, StructType

from termgrid.storage.files import Location, TemporaryFolder
from termgrid.storage.key_ranges import (
    RangeFile,
    text_sort_key,
    locate,
    write_range_files,
)
from termgrid.storage.scratch import materialize_counted

# The snapshot after the delivery with this name is retained as a baseline for comparing later snapshots.
BASE_DELIVERY = "base"

# Per table, the files written by this run, mapped to their segment folders. No other file is ever deleted.
_owned_folders: defaultdict[str, dict[str, TemporaryFolder]] = defaultdict(dict)


class Content(NamedTuple):
    """A delivery name together with a fingerprint of its rows."""

    name: str
    fingerprint: str

    @classmethod
    def of(cls, df: DataFrame, name: str | None = None) -> "Content":
        """Compute an order-independent fingerprint of ``df``. ``name`` defaults to the fingerprint."""
        row_hash = xxhash64(*df.columns, *(isnull(column) for column in df.columns))
        row_count, hash_sum = df.agg(
            count("*"), F.sum(row_hash.cast("decimal(38)"))
        ).first()
        fingerprint = f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
        return cls(name or fingerprint, fingerprint)


# A delivery is identified by a name or a micro-batch ID. Batch IDs increase, so only the latest is stored.
Delivery = Content | str | int


@dataclass
class _Commit:
    number: int = 0
    base_number: int = 0
    # Maps each named delivery to its fingerprint, or to None if it has none.
    named: dict[str, str | None] = field(default_factory=dict)
    last_batch: int = -1
    files: list[RangeFile] = field(default_factory=list)

    def has(self, delivery: Delivery) -> bool:
        if isinstance(delivery, Content):
            if (
                self.named.get(delivery.name, delivery.fingerprint)
                != delivery.fingerprint
            ):
                raise ValueError(
                    f"the table has taken other rows under the delivery name {delivery.name!r}"
                )
            return delivery.name in self.named
        return (
            delivery in self.named
            if isinstance(delivery, str)
            else delivery <= self.last_batch
        )

    def advance(self, delivery: Delivery) -> None:
        self.number += 1
        if isinstance(delivery, int):
            self.last_batch = delivery
            return
        name, fingerprint = (
            delivery if isinstance(delivery, Content) else (delivery, None)
        )
        self.named[name] = fingerprint
        if name == BASE_DELIVERY:
            self.base_number = self.number


class KeyedTable:
    """A table with a non-null key. The key need not be unique; rows that share a key are updated together.

    Rows are range-partitioned by ``order``, an expression over the key. It defaults to the first key column if that
    is an integer, and otherwise to a text sort key over the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names
        if order is None:
            order = (
                col(key[0])
                if isinstance(self._schema[key[0]].dataType, IntegralType)
                else text_sort_key(*key)
            )
        self._order = order
        self._known_commits = 0

    def has(self, delivery: Delivery) -> bool:
        """Return whether the delivery is committed. Raise ``ValueError`` if its name was used for other content."""
        return self._last_commit().has(delivery)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._last_commit().number == 0

    def fingerprints(self) -> list[str]:
        """Return the fingerprints of the deliveries committed as :class:`Content`."""
        return [
            fingerprint
            for fingerprint in self._last_commit().named.values()
            if fingerprint
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. The result stays readable until two more deliveries are committed."""
        return self._rows(self._last_commit().files)

    def read_base(self) -> DataFrame:
        """Read the snapshot as of the delivery named :data:`BASE_DELIVERY`; empty if there was none."""
        return self._rows(self._read_commit(self._last_commit().base_number).files)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the files whose key ranges cover any of ``keys``. All other files are pruned."""
        files = self._last_commit().files
        file_matches = locate(files, keys, self._order) if files else []
        return self._rows(
            [
                files[index]
                for index in {index for indices, _ in file_matches for index in indices}
            ]
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``keys``. Note that ``keys`` is evaluated twice."""
        return self.read_around(keys).join(
            keys.select(*self.key), self.key, "left_semi"
        )

    def append(self, df: DataFrame, delivery: Delivery) -> None:
        """Append rows to the table."""
        self._deliver(
            df.to(self._schema), delivery, DataFrame.unionByName, needs_all=False
        )

    def replace(
        self, df: DataFrame, delivery: Delivery, keys: DataFrame | None = None
    ) -> None:
        """Replace all rows matching ``keys`` with ``df``, or overwrite the whole table if ``keys`` is omitted."""
        keys = (self.read() if keys is None else keys).select(*self.key)

        def replace_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
            return incoming.unionByName(existing.join(keys, self.key, "left_anti"))

        self._deliver(df.to(self._schema), delivery, replace_rows, other_keys=keys)

    def upsert(
        self, df: DataFrame, delivery: Delivery, remove_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``remove_if`` delete their key instead."""

        def upsert_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
            upserts = (
                incoming
                if remove_if is None
                else incoming.filter(~remove_if.eqNullSafe(True))
            )
            return upserts.to(self._schema).unionByName(
                existing.join(incoming.select(*self.key), self.key, "left_anti")
            )

        self._deliver(df, delivery, upsert_rows)

    def merge(
        self, df: DataFrame, delivery: Delivery, aggregates: Sequence[Column]
    ) -> None:
        """Merge ``df`` into the existing rows using ``aggregates``. Both sides must have one row per key."""

        def merge_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
            return (
                incoming
                if self.is_new()
                else incoming.unionByName(existing).groupBy(*self.key).agg(*aggregates)
            )

        self._deliver(df.to(self._schema), delivery, merge_rows)

    def unused_files(self) -> list[str]:
        """List files not referenced by the last two snapshots or the base. Delete them only when no job is running.

        Each run cleans up the unreferenced files it wrote itself, so these are orphans from earlier or failed runs.
        """
        segments_path = f"{self.path}/segments"
        referenced_names = self._needed_names()
        if not Location(self.spark, segments_path).exists():
            return []
        files = (
            self.spark.read.schema(self._schema)
            .parquet(segments_path, recursiveFileLookup=True)
            .inputFiles()
        )
        return sorted(
            file
            for file in files
            if "/".join(file.split("/")[-3:]) not in referenced_names
        )

    def _deliver(
        self,
        df: DataFrame,
        delivery: Delivery,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        other_keys: DataFrame | None = None,
        needs_all: bool = True,
    ) -> None:
        """Rewrite the files affected by ``df`` and ``other_keys`` as ``merge_fn(df, existing rows)`` and commit.

        Each row goes to the last file that may contain its key, or else to the preceding file, so small deliveries do
        not accumulate small files. Other files that may contain the key are rewritten only if ``needs_all`` is set.
        """
        commit = self._last_commit()
        if commit.has(delivery):
            return
        df, row_count = materialize_counted(df)
        keys = df if other_keys is None else other_keys.union(df.select(*self.key))
        incoming_per_file = Counter()
        for file_indices, incoming_count in (
            locate(commit.files, keys, self._order) if commit.files else []
        ):
            incoming_per_file.update(
                dict.fromkeys(file_indices if needs_all else (), 0)
            )
            incoming_per_file[max(file_indices.stop - 1, 0)] += incoming_count

        unchanged_files = []
        affected_files = []
        rows_per_gap = Counter({} if commit.files else {0: row_count})
        for index, file in enumerate(commit.files):
            if index in incoming_per_file:
                rows_per_gap[len(unchanged_files)] += (
                    file.rows + incoming_per_file[index]
                )
                affected_files.append(file)
            else:
                unchanged_files.append(file)
        if rows_per_gap.total():
            segment = TemporaryFolder(self.spark, f"{self.path}/segments")
            df = merge_fn(df, self._rows(affected_files)).to(self._schema)
            new_files = write_range_files(
                unchanged_files, df, self._order, rows_per_gap, segment.path
            )
            commit.files = sorted(unchanged_files + new_files)
            _owned_folders[self.path].update((file.name, segment) for file in new_files)
        commit.advance(delivery)
        self._commit_file(commit.number).publish_text(json.dumps(asdict(commit)))
        self._remove_own_unused_files()

    def _remove_own_unused_files(self) -> None:
        owned_files = _owned_folders[self.path]
        referenced_names = self._needed_names()
        live_segments = {name.partition("/")[0] for name in referenced_names}
        for name in owned_files.keys() - referenced_names:
            segment = owned_files.pop(name)
            if segment.name in live_segments:
                segment.remove_child(name.partition("/")[2])
            else:
                segment.remove()

    def _needed_names(self) -> set[str]:
        """Return the file names in the latest, previous and base snapshots. A reader may still use the previous one."""
        latest_commit = self._last_commit()
        earlier_commits = map(
            self._read_commit,
            {max(latest_commit.number - 1, 0), latest_commit.base_number},
        )
        return {
            file.name
            for commit in (latest_commit, *earlier_commits)
            for file in commit.files
        }

    def _commit_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{number:012d}.json")

    def _read_commit(self, number: int) -> _Commit:
        commit = (
            _Commit(**json.loads(self._commit_file(number).read_text()))
            if number
            else _Commit()
        )
        commit.files = [RangeFile(*file) for file in commit.files]
        return commit

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        step = 1
        while step:
            if self._commit_file(self._known_commits + step).exists():
                self._known_commits += step
                step *= 2
            else:
                step //= 2
        return self._read_commit(self._known_commits)

    def _rows(self, files: Sequence[RangeFile]) -> DataFrame:
        paths = [f"{self.path}/segments/{file.name}" for file in files]
        df = self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)
