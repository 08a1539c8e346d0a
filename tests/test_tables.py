"""Tests for idempotent, atomic batch writes and use of the configured scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from orderflow.functions.row_changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from orderflow.operators.timeline import Timeline
from orderflow.sources.change_table import ChangeTable
from orderflow.sources.scratch import materialize, create_scratch_folder
from orderflow.sources.tables import AppendTable, SnapshotTable, TotalsTable
from tests.support import make_df, values

SCHEMA = "key bigint, colour string"


def make_colours_df(spark, colour_by_key):
    return make_df(
        spark, [{"key": k, "colour": c} for k, c in colour_by_key.items()], SCHEMA
    )


def test_batch_write_is_idempotent(spark, folder):
    reports = []
    table = AppendTable(
        folder / "paint", SCHEMA, lambda *report: reports.append(report)
    )
    assert table.write(make_colours_df(spark, {1: "red", 2: "red"}), 0)
    assert not table.write(make_colours_df(spark, {3: "blue"}), 0)
    assert values(table.read()) == [(1, "red"), (2, "red")]
    assert reports == [(table, 0, 2)]


def test_failed_write_exposes_no_partial_data(spark, folder):
    table = AppendTable(folder, SCHEMA)
    colour = when(col("id") < 99, "red").otherwise(raise_error("made-up failure"))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.write(
            spark.range(100).select(col("id").alias("key"), colour.alias("colour")), 0
        )
    assert values(table.read()) == []

    table.write(make_colours_df(spark, {1: "blue"}), 0)
    assert values(spark.read.parquet(folder.uri)) == [(1, "blue", 0)]


def test_refresh_preserves_snapshot_isolation(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    first_snapshot = table.refresh(make_colours_df(spark, {1: "red"}))
    table.refresh(make_colours_df(spark, {2: "red", 3: "red"}))
    table.upsert(make_colours_df(spark, {3: None, 4: "blue"}), ["key"], 2)

    assert values(first_snapshot) == [(1, "red")]
    assert values(table.read()) == [(2, "red"), (3, None), (4, "blue")]
    assert table.superseded() == [table.batch_folder(0)]


def test_totals_table_reads_each_source_batch_once(spark, folder):
    source = AppendTable(folder / "source", SCHEMA)
    totals = TotalsTable(
        folder / "totals", "colour string, rows bigint", keys=["colour"]
    )
    keys_read = []

    def compute_increments(df):
        keys_read.extend(key for key, _ in values(df))
        return df.select("colour", lit(1).alias("rows"))

    assert values(totals.catch_up(source, compute_increments)) == []
    source.write(make_colours_df(spark, {1: "red"}))
    assert values(totals.catch_up(source, compute_increments)) == [("red", 1)]
    source.write(make_colours_df(spark, {2: "red"}))
    source.write(make_colours_df(spark, {3: "blue"}))
    for _ in range(2):
        assert values(totals.catch_up(source, compute_increments)) == [
            ("blue", 1),
            ("red", 2),
        ]
    assert keys_read == [1, 2, 3]


def test_change_table_matches_reference_dict_across_compactions(spark, folder):
    rng = random.Random(11)
    table = ChangeTable(folder, SCHEMA, keys=["key"], compact_after=3)
    states = [dict.fromkeys(range(5), "red")]
    table.seed(make_colours_df(spark, states[0]))
    for _ in range(10):
        state, changes = dict(states[-1]), []
        for key in rng.sample(range(10), 6):
            old = state.pop(key, None)
            new = rng.choice(["red", "blue", "green", None])
            if old:
                changes.append((PREIMAGE if new else DELETE, key, old))
            if new:
                changes.append((POSTIMAGE if old else INSERT, key, new))
                state[key] = new
        rows = [dict(zip(table.schema.names, change)) for change in changes]
        table.write(make_df(spark, rows, f"change_type string, {SCHEMA}"))
        states.append(state)

    for batch_id, state in enumerate(states):
        assert dict(values(table.read(before=batch_id))) == state
    red_df = table.read(only=lambda df: df.filter("colour = 'red'"))
    assert values(red_df) == sorted(
        row for row in states[-1].items() if row[1] == "red"
    )
    assert values(table.read()) == sorted(states[-1].items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(table.superseded()) == 1


def test_partial_compaction_preserves_rows_that_change_partition(spark, folder):
    rng = random.Random(5)
    table = ChangeTable(
        folder, SCHEMA, keys=["key"], part=col("colour"), compact_after=2
    )
    state = {rng.getrandbits(60): "red" for _ in range(20_000)}
    table.seed(make_colours_df(spark, state))
    for colour in ("green", "blue", "red", "green", "green", "red", "blue"):
        changes = []
        for key in list(state)[:2]:
            old, state[key] = state[key], colour
            changes += [(PREIMAGE, key, old), (POSTIMAGE, key, state[key])]
        rows = [dict(zip(table.schema.names, change)) for change in changes]
        table.write(make_df(spark, rows, f"change_type string, {SCHEMA}"))
        assert values(table.read()) == sorted(state.items())
    assert any(
        "/changes/batch=1/part=red/" in file for file in table.read().inputFiles()
    )


def test_control_files_are_fully_overwritten(folder):
    file = folder / "deep" / "note.txt"
    file.write_text("a much longer first text")
    file.write_text("größer")
    assert file.read_text() == "größer"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_even_without_hot_keys(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Timeline.split(SimpleNamespace(sparkSession=session), ["key"], ["time"])
