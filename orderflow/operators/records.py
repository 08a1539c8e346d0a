"""Parse raw JSON lines into typed bronze rows and report on the raw files."""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    get_json_object,
    is_variant_null,
    json_object_keys,
    lit,
    map_filter,
    octet_length,
    regexp_replace,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from orderflow.functions.corrections import Correction
from orderflow.functions.json_objects import JSON_KINDS, json_kind, with_json_object
from orderflow.functions.times import seconds_between
from orderflow.operators.timeline import Timeline, count_before, aggregate_over_key
from orderflow.schemas import ORDER_FIELDS
from orderflow.sources.scratch import materialize

#: The JSON value kinds accepted for each column type.
_ACCEPTED_KINDS = {
    "string": ["string"],
    "bigint": ["integer"],
    "double": ["integer", "decimal"],
}


def parse_records(
    lines: DataFrame, corrections: Sequence[Correction] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into an unvalidated bronze row, retaining ``line`` and the ``keep`` columns.

    Each value is typed independently, so one producer's ``2.0`` cannot widen other records'
    quantities to decimals. A field with the wrong JSON type is set to null and listed in
    ``_mistyped``. Non-null fields outside the order schema go in the ``_other_fields`` map.
    ``_raw_line`` preserves the text of every line that the order fields do not fully capture.
    ``corrections`` are applied, in order, to each object's members before they are cast.
    """
    parsed = with_json_object(lines, "line", "_members")
    for correction in corrections:
        parsed = parsed.withColumn("_members", correction(col("_members")))
    kinds, fields = _build_typed_columns()
    needs_raw_line = (
        col("is_malformed") | (size("_mistyped") > 0) | col("_has_other_members")
    )
    return (
        parsed.withColumns(kinds)
        .select(*fields, *keep)
        .withColumn("_raw_line", when(needs_raw_line, col("line")))
        .drop("_has_other_members")
    )


def find_new_field_names(lines: DataFrame, known_fields: Sequence[str]) -> list[str]:
    """Return the sorted names of fields outside the order schema and ``known_fields``.

    Fields that are always null are ignored. Lines are prefiltered on their JSON keys, so only
    those with an unknown key are fully parsed.
    """
    unknown_keys = array_except(
        json_object_keys("line"), lit([*ORDER_FIELDS, *known_fields])
    )
    parsed = with_json_object(lines.filter(size(unknown_keys) > 0), "line", "members")
    names = (
        parsed.select(explode("members").alias("name", "value"))
        .filter(
            ~col("name").isin(*ORDER_FIELDS, *known_fields) & ~is_variant_null("value")
        )
        .select("name")
        .distinct()
    )
    return sorted(row.name for row in names.collect())


@cache
def _build_typed_columns() -> tuple[dict[str, Column], list[Column]]:
    """Build each field's JSON kind expression and the derived columns. Cached across batches."""
    members = col("_members")
    kinds, values, mistyped = {}, [], []
    for name, data_type in ORDER_FIELDS.items():
        kinds[f"_{name}_kind"] = json_kind(members[name])
        kind = col(f"_{name}_kind")
        is_accepted_kind = kind.isin(_ACCEPTED_KINDS[data_type])
        is_empty = (kind == "null") | (members[name].cast("string") == "")
        value = members[name].cast(data_type)
        if data_type == "double":
            value = _clamp_positive_underflow(value, name)
        values.append(when(is_accepted_kind, value).alias(name))
        mistyped.append(when(~is_accepted_kind & ~is_empty, name))

    has_extra_fields = size(members) > sum(
        col(kind).isNotNull().cast("int") for kind in kinds
    )
    extra_fields = map_filter(
        members, lambda name, value: ~name.isin(*ORDER_FIELDS) & ~is_variant_null(value)
    )
    return kinds, [
        *values,
        col("file_path").alias("_source_file"),
        col("landed_at").alias("_ingest_ts"),
        col("line_no"),
        members.isNull().alias("is_malformed"),
        array_compact(array(*mistyped)).alias("_mistyped"),
        when(has_extra_fields, extra_fields)
        .otherwise(create_map())
        .alias("_other_fields"),
        has_extra_fields.alias("_has_other_members"),
        col("line"),
    ]


def _clamp_positive_underflow(value: Column, field_name: str) -> Column:
    """Clamp a positive value that underflows, like ``1e-999``, to the smallest positive double."""
    without_exponents = regexp_replace("line", r"(?<=\d)[eE]-\d+", "")
    mantissa = get_json_object(without_exponents, f"$.{field_name}").try_cast("double")
    is_underflow = (value == 0) & (mantissa > 0)
    return when(is_underflow, math.ulp(0.0)).otherwise(value)


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return each top-level field's inferred type, counts per JSON kind and first-seen time."""
    members = with_json_object(lines, "line", "members").select(
        "landed_at", explode("members").alias("field_name", "value")
    )
    profile = (
        members.groupBy("field_name", json_kind(col("value")).alias("kind"))
        .agg(F.count("*").alias("records"), F.min("landed_at").alias("first_seen"))
        .groupBy("field_name")
        .agg(
            *[
                F.sum(col("records") * (col("kind") == kind).cast("int")).alias(
                    f"{kind}_count"
                )
                for kind in JSON_KINDS
            ],
            F.min("first_seen").alias("first_seen"),
        )
    )
    counts = {kind: col(f"{kind}_count") for kind in JSON_KINDS}
    non_null_count = sum(counts.values()) - counts["null"]
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(counts["integer"] == non_null_count, "bigint")
        .when(counts["integer"] + counts["decimal"] == non_null_count, "double")
        .when(counts["boolean"] == non_null_count, "boolean")
        .when(counts["object"] == non_null_count, "struct")
        .when(counts["array"] == non_null_count, "array")
        .otherwise("string")
    )
    return profile.select(
        "field_name",
        inferred_type.alias("inferred_type"),
        *counts.values(),
        "first_seen",
    )


def summarize_added_field_usage(
    records: DataFrame, populated_fields: Column
) -> DataFrame:
    """Return each added field's first populated ``run_no`` and its non-null and null counts."""
    record_count = records.agg(F.count("*")).scalar()
    return (
        records.select("run_no", explode(populated_fields).alias("field_name"))
        .groupBy("field_name")
        .agg(F.min("run_no").alias("added_in_run"), F.count("*").alias("filled_rows"))
        .withColumn("null_rows", record_count - col("filled_rows"))
    )


def audit_files(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the size and record counts of every file, including files with no records."""
    is_valid = col("rejection_reason").isNull()
    counts = {
        "record_count": F.count("*"),
        "valid_count": count_if(is_valid),
        "rejected_count": count_if(~is_valid),
        "malformed_count": count_if("is_malformed"),
        "order_count": count_distinct(when(is_valid, col("order_id"))),
    }
    per_file = validated.groupBy(col("_source_file").alias("file_path")).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    sizes = files.select(
        "file_path", octet_length("content").cast("bigint").alias("size_bytes")
    )
    return sizes.join(per_file, "file_path", "left").fillna(0, subset=list(counts))


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, with the path of the original.

    Contents are read once and compared by SHA-256, so only digests are shuffled.
    """
    digests = materialize(
        files.filter(col("content") != "").select(
            unhex(sha2("content", 256)).alias("digest"), "landed_at", "file_path"
        )
    )
    arrival_order = ["landed_at", "file_path"]
    ranked_files = Timeline.split(digests, ["digest"], arrival_order).scan(
        copy_no=count_before(),
        original=aggregate_over_key(F.min, struct(*arrival_order)),
    )
    return ranked_files.rows.filter(col("copy_no") > 0).select(
        "file_path",
        col("original.file_path").alias("original_path"),
        col("copy_no").cast("int"),
        seconds_between("original.landed_at", "landed_at").alias("delay_seconds"),
    )
