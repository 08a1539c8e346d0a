"""SparkSession creation and related helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

#: Keep the last value of a duplicate JSON key instead of treating the object as malformed.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_DEFAULT_SETTINGS = {
    **JSON_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site per column expression doubles the time to build a batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run uses more generated classes than the default cache holds, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Orders compress well, so even a batch of a few megabytes benefits from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone, so other threads are unaffected."""
    # Unlike ``newSession``, cloning preserves config values set at runtime.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
