"""Tests for ingesting files into the bronze table. All malformed JSON here is synthetic."""

import gzip
import json
import random
from unittest import mock

import pytest
from pyspark.sql.functions import col, to_json

from orderflow import schemas
from orderflow.operators.records import parse_records
from orderflow.plans.ingest import bronze_ingest_stream
from orderflow.session import create_isolated_session
from orderflow.sources.bronze import BronzeTable, to_column_name
from orderflow.sources.landing import create_landing_folder_feed
from orderflow.sources.location import Location
from orderflow.sources.splits import repartition_if_few_splits
from orderflow.streaming.flow import StaleProgressError
from orderflow.streaming.ingest import ingest_files
from tests.support import (
    at,
    write_landing_file,
    delete_last_commit,
    make_df,
    make_json_line,
    make_lines_df,
    values,
    write_archive,
)

PYTHON_TYPES = {"string": (str,), "bigint": (int,), "double": (int, float)}


@pytest.fixture
def inbound(tmp_path):
    return tmp_path / "inbound"


@pytest.fixture
def land(spark, folder, inbound):
    """Return a function that resumes from disk, ingests new files and returns the bronze table."""

    def run_ingest(session=spark, **options):
        bronze = BronzeTable(Location(session, folder.uri) / "bronze")
        feed = create_landing_folder_feed(
            session, str(inbound), use_file_times=True, **options
        )
        ingest_files(feed, bronze).awaitTermination()
        return bronze

    return run_ingest


def parse_with_stdlib(line):
    """Parse a line with the standard library and return (is_malformed, *order_fields)."""
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return (True, *[None for _ in schemas.ORDER_FIELDS])
    fields = [
        record[name] if type(record.get(name)) in PYTHON_TYPES[data_type] else None
        for name, data_type in schemas.ORDER_FIELDS.items()
    ]
    return (False, *fields)


def test_parser_matches_stdlib_on_corrupted_lines(spark):
    rng = random.Random(1)
    tokens = [
        *"{}[],:\"\\' \t0-.e",
        "",
        "NaN",
        "null",
        "//",
        "\\u00e9",
        "é",
        "\x00",
        "\ufeff",
    ]
    lines = {
        make_json_line() + suffix
        for suffix in (
            "",
            ",",
            "]",
            ",1]",
            ",1",
            make_json_line(),
            f",{make_json_line()}",
            "] [",
        )
    }
    while len(lines) < 3_000:
        line, position = make_json_line(), rng.randrange(len(make_json_line()) + 1)
        lines.add(
            line[:position] + rng.choice(tokens) + line[position + rng.randrange(3) :]
        )

    records_df = parse_records(make_lines_df(spark, lines))
    parsed = values(records_df, "line", "is_malformed", *schemas.ORDER_FIELDS)
    assert parsed == [(line, *parse_with_stdlib(line)) for line in sorted(lines)]


def test_raw_line_is_retained_only_when_parsing_is_lossy(spark):
    lossless_lines = [make_json_line(), make_json_line(customer_id=None), "{}"]
    lossy_lines = [
        make_json_line(quantity="2"),
        make_json_line(note=None),
        make_json_line(tier="gold"),
        "[1]",
    ]
    records_df = parse_records(make_lines_df(spark, lossless_lines + lossy_lines))
    raw_lines = dict(values(records_df, "line", "_raw_line"))
    assert raw_lines == dict.fromkeys(lossless_lines) | {
        line: line for line in lossy_lines
    }


def test_duplicate_json_key_keeps_last_value(spark):
    records_df = parse_records(make_lines_df(spark, ['{"quantity": 1, "quantity": 3}']))
    assert values(records_df, "is_malformed", "quantity") == [(False, 3)]


def test_files_are_ingested_exactly_once_with_source_metadata(land, inbound):
    first_file = write_landing_file(
        inbound / "web" / "1.json",
        [make_json_line(order_id="A"), " \r", make_json_line(order_id="B")],
    )
    write_landing_file(inbound / "web" / "empty.json", [])
    delete_last_commit(land().checkpoint)
    land()
    # Simulate a file restored from backup, with an mtime much older than the ingested files.
    second_file = write_landing_file(
        inbound / "app" / "2.json",
        [make_json_line(order_id="C") + "\r"],
        at("2024-01-01"),
    )

    assert values(
        land().read(), "order_id", "line_no", "_source_file", "_ingest_ts"
    ) == [
        ("A", 1, f"file:{first_file}", at("2025-03-02")),
        ("B", 3, f"file:{first_file}", at("2025-03-02")),
        ("C", 1, f"file:{second_file}", at("2024-01-01")),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, land, inbound):
    lines = [
        "" if line_no % 7 == 0 else make_json_line(quantity=line_no)
        for line_no in range(1, 400)
    ]
    write_landing_file(inbound / "large.json", lines)
    (inbound / "packed.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    bronze = land(
        create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "4096"})
    )
    expected = [(line_no, line_no) for line_no in range(1, 400) if line_no % 7]
    assert values(bronze.read(), "line_no", "quantity") == sorted(expected * 2)


def test_schema_evolution_adds_columns_and_allows_type_changes(land, inbound):
    write_landing_file(inbound / "1.json", [make_json_line(order_id="A", tier=None)])
    assert land().added_fields() == []
    write_landing_file(
        inbound / "2.json", [make_json_line(order_id="B", tier=1, Tier="other")]
    )
    assert land().added_fields() == ["Tier", "tier"]
    write_landing_file(
        inbound / "3.json", [make_json_line(order_id="C", tier={"name": "gold"})]
    )

    assert values(
        land().read(), "order_id", to_json("tier"), to_json(to_column_name("Tier"))
    ) == [
        ("A", None, None),
        ("B", "1", '"other"'),
        ("C", '{"name":"gold"}', None),
    ]


def test_every_new_field_gets_a_stored_column(spark, land, inbound):
    write_landing_file(
        inbound / "1.json",
        [
            make_json_line(**{f"key{n}": n for n in range(600)}),
            make_json_line(key599="last"),
        ],
    )
    bronze = land()
    stored_df = spark.read.parquet(bronze.batch_folder(0).uri)
    assert {f"key{n}" for n in range(600)} <= set(stored_df.columns)
    assert values(stored_df, col("key599").cast("string")) == [("599",), ("last",)]


def test_backlog_is_ingested_in_bounded_batches_without_caching(spark, land, inbound):
    for i in range(3):
        write_landing_file(inbound / f"{i}.json", [make_json_line(tier=i)])
    with mock.patch.object(type(spark.range(1)), "persist", side_effect=AssertionError):
        bronze = land(max_bytes_per_batch=2 * len(make_json_line(tier=0)))
    assert (bronze.batch_ids(), bronze.read().count()) == ([0, 1], 3)


def test_ingestion_does_not_modify_caller_session_config(spark, land, inbound):
    session = create_isolated_session(
        spark, {"spark.sql.variant.allowDuplicateKeys": "false"}
    )
    original_conf = session.conf.getAll
    write_landing_file(inbound / "1.json", ['{"quantity": 1, "quantity": 3}'])
    assert values(land(session).read(), "quantity") == [(3,)]
    parse_records(make_lines_df(session, ["{}"])).collect()
    assert session.conf.getAll == original_conf


def test_added_column_names_do_not_collide():
    field_names = [
        "tier",
        "Tier",
        "a.b",
        "a b",
        "a_b",
        "",
        "`",
        "batch",
        "_raw_line",
        "Quantity",
    ]
    columns = {to_column_name(name).lower() for name in field_names}
    assert len(columns) == len(field_names)
    assert columns & set(map(str.lower, field_names)) == {"tier", "a_b"}


def test_ingests_files_appended_to_archive_table_directory(spark, tmp_path):
    def archive_and_ingest(path):
        file_row = {
            "file_path": path,
            "landed_at": at("2025-03-02"),
            "content": make_json_line(),
        }
        files_df = make_df(spark, [file_row], schemas.INBOUND_FILES)
        files_df.write.mode("append").parquet(f"{tmp_path}/inbound_files.parquet")
        return bronze_ingest_stream(spark, str(tmp_path), root=f"{tmp_path}/tables")

    archive_and_ingest("1.json")
    assert values(archive_and_ingest("2.json"), "_source_file") == [
        ("1.json",),
        ("2.json",),
    ]


def test_replaced_archive_file_raises_stale_progress_error(spark, tmp_path):
    def archive_and_ingest(content):
        file_row = {
            "file_path": "1.json",
            "landed_at": at("2025-03-02"),
            "content": content,
        }
        archive = write_archive(tmp_path, inbound_files=[file_row])
        bronze_ingest_stream(spark, archive, root=f"{tmp_path}/tables")

    archive_and_ingest(make_json_line())
    with pytest.raises(StaleProgressError, match="another source"):
        archive_and_ingest(make_json_line(order_id="a longer id"))


def test_equivalent_landing_paths_resolve_to_same_source(spark, tmp_path):
    inbound = write_landing_file(
        tmp_path / "in bound" / "1.json", [make_json_line()]
    ).parent
    bronze = BronzeTable(Location(spark, f"file://{tmp_path}/the bronze"))
    for landing_path in (str(inbound), f"file://{inbound}/"):
        ingest_files(
            create_landing_folder_feed(spark, landing_path, at("2025-04-01")), bronze
        ).awaitTermination()
    assert values(bronze.read(), "order_id", "_ingest_ts") == [("A", at("2025-04-01"))]


def test_repartitions_only_when_input_has_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    few_splits_df, many_splits_df = (
        spark.range(1_000, numPartitions=splits) for splits in (1, 3 * cores)
    )
    assert (
        repartition_if_few_splits(few_splits_df, "id").rdd.getNumPartitions() == cores
    )
    assert repartition_if_few_splits(many_splits_df, "id") is many_splits_df
