"""Materialization and caching of intermediate results that tolerate executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderflow.sources.location import Location

_FOLDERS_IN_SCOPE: ContextVar[list[Location]] = ContextVar("folders_in_scope")


def get_scratch_root(spark: SparkSession) -> Location:
    """The cluster's ``spark.checkpoint.dir``.

    Only in local mode may that be unset; a temporary folder then serves until the process ends.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_root()
    return Location(spark, root)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique folder path under ``get_scratch_root``."""
    return get_scratch_root(spark) / f"orderflow-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back, truncating their lineage.

    The folder is deleted when the innermost ``scratch_scope`` exits. Without a scope, it is kept.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    _FOLDERS_IN_SCOPE.get([]).append(folder)
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the folders that ``materialize`` creates in this context and delete them on exit."""
    folders: list[Location] = []
    token = _FOLDERS_IN_SCOPE.set(folders)
    try:
        yield
    finally:
        _FOLDERS_IN_SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return them with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@functools.cache
def _get_local_temp_root() -> str:
    root = tempfile.mkdtemp(prefix="orderflow-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
