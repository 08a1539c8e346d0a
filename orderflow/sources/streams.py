"""Lazy file stream definitions that each flow can open in its own Spark session."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "100000d"


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame factory and the identity of its underlying table or folder.

    If ``fetch`` is set, the stream carries only references, and ``fetch`` loads each batch's rows.
    """

    open: Callable[[SparkSession], DataFrame]
    identity: str
    fetch: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of_files(
        cls, read: Callable[[DataStreamReader], DataFrame], identity: str
    ) -> StreamSource:
        """Create a source that reads every unprocessed file, regardless of age."""
        return cls(
            lambda spark: read(
                spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
            ),
            identity,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> StreamSource:
        """Return a copy of this source with ``func`` applied, per micro-batch if ``fetch`` is set."""
        if self.fetch:
            return replace(self, fetch=lambda batch_df: func(self.fetch(batch_df)))
        return replace(self, open=lambda spark: func(self.open(spark)))
