"""Tests for SCD Type 2 history on schemas unrelated to orders."""

import pytest
from pyspark.sql.functions import col

from orderflow.operators.history import collapse_history
from orderflow.operators.versions import VersioningSpec
from orderflow.sources.tables import AppendTable
from orderflow.streaming.type2 import Type2History
from tests.support import delete_last_commit, values

#: Covers name collisions with internal history columns, a dotted name, and a non-comparable type.
COLUMNS = ["site", "batch", "record", "a.b", "end_at", "tags"]
STORED_SCHEMA = "site string, sensor int, step bigint, level int, note string, tags map<string, int>"


@pytest.mark.parametrize("sequence_type", ["bigint", "timestamp", "string"])
def test_handles_late_and_replayed_rows_with_composite_key(
    spark, folder, sequence_type
):
    def to_source_schema(df):
        return df.withColumn("step", col("step").cast(sequence_type)).toDF(*COLUMNS)

    source = AppendTable(folder / "source", STORED_SCHEMA)
    history = Type2History(
        folder / "history",
        to_source_schema(source.read()).schema,
        keys=["site", "batch"],
        sequence="record",
        excluded=["end_at"],
    )
    for rows in (
        [
            ("x", 1, 1, 5, "first", {}),
            ("x", 1, 3, 5, "resent", {}),
            ("x", 2, 1, 5, "other", None),
        ],
        [
            ("x", 1, 2, 5, "late", {"k": 1}),
            ("x", 1, 3, 9, "rival", {}),
            ("x", 1, 4, 5, "same", {}),
        ],
        [("x", None, 5, 5, "no key", {}), ("x", 1, None, 5, "no sequence", {})],
    ):
        source.write(spark.createDataFrame(rows, STORED_SCHEMA))
        for _ in range(2):
            stream = source.stream().transform(to_source_schema)
            history.maintain(stream, folder / "checkpoint").awaitTermination()
            delete_last_commit(folder / "checkpoint")

    validity_bounds = [col(name).cast("bigint") for name in ("start_at", "end_at")]
    assert values(
        history.read(), "batch", *validity_bounds, "is_change", "source_end_at", "`a.b`"
    ) == [
        (1, 1, 2, True, "first", 5),
        (1, 2, 3, True, "late", 5),
        (1, 3, 4, True, "resent", 5),
        (1, 4, None, False, "same", 5),
        (2, 1, None, True, "other", 5),
    ]


def test_rejects_unknown_tracked_column(spark, folder):
    schema = AppendTable(folder, STORED_SCHEMA).schema
    with pytest.raises(ValueError, match="colour"):
        Type2History(folder, schema, keys=["site"], sequence="step", tracked=["colour"])


def test_batch_operators_accept_arbitrary_key_and_sequence_columns(spark):
    rows = [("tea", 1, 3), ("tea", 2, 3), ("tea", 3, 4)]
    prices = spark.createDataFrame(rows, ["item", "week", "price"])
    versions = VersioningSpec(["item"], "week", "bigint", ["price"]).timeline(
        prices, "week"
    )
    assert values(collapse_history(versions, ["price"])) == [
        ("tea", 1, 3, 2, 2, 3),
        ("tea", 3, None, 3, 1, 4),
    ]
