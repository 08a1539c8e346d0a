"""Reprocess quarantined records.

The quarantine is never rewritten. A recovered row stores its source record's payload hash in
``_recovered_from``, so a single write both stages the row and marks that record as recovered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, sha2, to_json, when

from orderflow.functions.corrections import Correction
from orderflow.operators.history import is_current
from orderflow.operators.ranking import select_first_per_key
from orderflow.operators.records import parse_records
from orderflow.operators.versions import DEDUP_ORDER
from orderflow.schemas import ORDER_FIELDS, VALUE_FIELDS

_RECOVERED_FROM_COLUMN = "_recovered_from"


def find_unrecovered_records(quarantine: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return the quarantined records that have no matching row in ``recovered``."""
    return quarantine.join(
        recovered.select(_RECOVERED_FROM_COLUMN),
        _payload_hash() == col(_RECOVERED_FROM_COLUMN),
        "anti",
    )


def reparse_quarantined(
    quarantine: DataFrame, corrections: Sequence[Correction] = ()
) -> DataFrame:
    """Reparse quarantined records for revalidation, preserving their provenance.

    A record without raw text is fully captured by its fields, so its line is rebuilt from them.
    """
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in ORDER_FIELDS.items()
    )
    rebuilt_line = to_json(from_json("raw_payload", schema_ddl))
    line_info = from_json("raw_payload", "line_no int, _raw_line string")
    lines = quarantine.select(
        col("_source_file").alias("file_path"),
        col("_ingest_ts").alias("landed_at"),
        line_info["line_no"].alias("line_no"),
        coalesce(line_info["_raw_line"], rebuilt_line).alias("line"),
        _payload_hash().alias(_RECOVERED_FROM_COLUMN),
    )
    return parse_records(lines, corrections, keep=[_RECOVERED_FROM_COLUMN])


def classify_released_versions(released: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each version in the future-dated ``released`` rows by its status in ``history``.

    The ``outcome`` is "duplicate" if the history has that version from a row that was valid at
    ingest time. Otherwise it is "current" or "superseded".
    """
    outcome = (
        when(col("order_date") <= col("_ingest_ts"), "duplicate")
        .when(is_current(), "current")
        .otherwise("superseded")
    )
    version_keys = ["order_id", "created_time"]
    outcomes = history.select("order_id", "start_at", outcome).toDF(
        *version_keys, "outcome"
    )
    deduplicated = select_first_per_key(released, version_keys, *DEDUP_ORDER)
    return deduplicated.join(outcomes, version_keys).select(
        *version_keys, *VALUE_FIELDS, "outcome"
    )


def _payload_hash() -> Column:
    return sha2("raw_payload", 256)
