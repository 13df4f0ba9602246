"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor and cuts the lineage. Unlike a cached or
checkpointed DataFrame it also tells the planner its true size, so later joins broadcast it only
if it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from termgrid.session import overridden
from termgrid.storage.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_workspace_tables: ContextVar[list[TemporaryFolder]] = ContextVar("workspace_tables")

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data. It must be configured unless the session is local."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="termgrid-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/termgrid-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back in ``spark``, which defaults to the session of ``df``.

    The data is retained until the application or the enclosing :func:`scratch_scope` ends, or until the
    enclosing :class:`Workspace` deletes it.
    """
    spark = spark or df.sparkSession
    table_folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    _workspace_tables.get([]).append(table_folder)
    # Shuffle files are not needed once the table is written, but by default they remain until garbage collection.
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(table_folder.path)
    return spark.read.schema(df.schema).parquet(table_folder.path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so tables with equal ``num_buckets`` join without a shuffle.

    Spark reads bucketing metadata only from its catalog, so the table is briefly registered there.
    """
    spark = df.sparkSession
    table_folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    _workspace_tables.get([]).append(table_folder)
    table_name = f"termgrid_scratch_{uuid.uuid4().hex}"
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "parquet.enable.dictionary": "false",
    }
    with overridden(spark, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.bucketBy(num_buckets, key).options(
            path=table_folder.path, **options
        ).saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_observed(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the ``metrics`` observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized, metrics = materialize_observed(df, rows=count("*"))
    return materialized, metrics["rows"]


class Workspace:
    """Track the tables materialized inside a ``with`` block, so that iterative jobs can delete obsolete ones."""

    def __enter__(self) -> Self:
        self._tables: list[TemporaryFolder] = []
        self._token = _workspace_tables.set(self._tables)
        return self

    def __exit__(self, *_) -> None:
        _workspace_tables.reset(self._token)
        _workspace_tables.get([]).extend(self._tables)

    def keep_only(self, *results: DataFrame | None) -> None:
        """Delete the tables materialized in this block that none of the ``results`` depends on."""
        referenced_names = {
            file.split("/")[-2]
            for df in results
            if df is not None
            for file in df.inputFiles()
        }
        for table in self._tables:
            if table.name not in referenced_names:
                table.remove()
        self._tables[:] = [
            table for table in self._tables if table.name in referenced_names
        ]


def frees_intermediates(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete the tables it materializes, except those its result depends on."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        with Workspace() as workspace:
            result = function(*args, **kwargs)
            workspace.keep_only(result)
        return result

    return wrapper


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results created inside the block. Intended for long-running applications."""
    folder = _create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(
        spark, get_checkpoint_root(spark), prefix="termgrid-scratch-"
    )
    folder.remove_at_exit()
    return folder


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scope_folder.get():
        return scoped_folder
    root = get_checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = _create_scratch_folder(spark)
    return _application_folders[root]
