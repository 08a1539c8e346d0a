"""Dashboard tiles, charts, freshness and consistency checks for published snapshots.

Documents that are not exactly one JSON object are skipped, because a browser would fail to load
them and keep showing the previous snapshot.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from orderflow.functions.json_objects import with_json_object
from orderflow.functions.times import (
    micros_between,
    timestamp_literal,
    parse_iso,
    seconds_between,
)
from orderflow.operators.timeline import Timeline, lead_value, lag_value

#: Freshness badges. Each is shown while the age of the data is below its limit.
LIVE, LIVE_LIMIT = "Live", timedelta(minutes=15)
STALE = "Stale"
STALE_LIMIT = timedelta(minutes=120)
UNKNOWN = "Unknown"
NO_DATA = "No data yet"

# Amounts and rates are read as strings so they are rounded only once, from the original digits.
_DOCUMENT_FIELD_TYPES = {
    "generated_at": "string",
    "summary": """struct<
        order_count_cumulative: bigint, order_count_rolling_24h: bigint,
        total_amount_cumulative: string, avg_order_value_cumulative: string,
        rejection_rate_cumulative: string>""",
    "top_items": "array<struct<item_name: string, order_count: bigint, total_quantity: bigint>>",
    "hourly_volume_24h": "array<struct<hour: string, count: bigint>>",
    "daily_volume_all_time": "array<struct<date: string, count: bigint>>",
    "scd2": "struct<active_rows: bigint, superseded_rows: bigint>",
}


def tiles(snapshots: DataFrame) -> DataFrame:
    """Return the six formatted tiles for each snapshot."""

    def get_metric(name: str) -> Column:
        return coalesce(col("doc.summary")[name], lit(0))

    def format_metric(name: str, scale: int) -> Column:
        return _format_decimals(col("doc.summary")[name], scale)

    def concat_text(*parts: Column | str) -> Column:
        return concat(*[lit(part).cast("string") for part in parts])

    top_item = get("doc.top_items", 0)
    top_item_name = coalesce(top_item["item_name"], lit("\N{EM DASH}"))
    tile_values = {
        "Total Orders": concat_text(get_metric("order_count_cumulative")),
        "Orders (24h)": concat_text(get_metric("order_count_rolling_24h")),
        "Total Amount": concat_text(
            "$", _format_thousands(format_metric("total_amount_cumulative", 3))
        ),
        "Avg Order Value": concat_text(
            "$", format_metric("avg_order_value_cumulative", 2)
        ),
        "Most Popular Item": concat_text(
            top_item_name, " (", coalesce(_leaderboard_score(top_item), lit(0)), ")"
        ),
        "Rejection Rate": concat_text(
            _times_100(format_metric("rejection_rate_cumulative", 3)), "%"
        ),
    }
    tile_structs = [
        _chart_point(lit(position), lit(label), value)
        for position, (label, value) in enumerate(tile_values.items(), start=1)
    ]
    documents = _documents(snapshots, "summary", "top_items")
    return documents.select("snapshot_id", inline(array(*tile_structs)))


def chart_points(snapshots: DataFrame) -> DataFrame:
    """Return one row per point in each snapshot's hourly, daily, leaderboard and scd2 charts."""
    charts = {
        "hourly": transform(
            "doc.hourly_volume_24h",
            lambda e, i: _chart_point(i + 1, e["hour"].substr(12, 2), e["count"]),
        ),
        "daily": transform(
            "doc.daily_volume_all_time",
            lambda e, i: _chart_point(i + 1, e["date"], e["count"]),
        ),
        "leaderboard": transform(
            "doc.top_items",
            lambda e, i: _chart_point(i + 1, e["item_name"], _leaderboard_score(e)),
        ),
        "scd2": array(
            _chart_point(lit(1), lit("Active"), col("doc.scd2.active_rows")),
            _chart_point(lit(2), lit("Superseded"), col("doc.scd2.superseded_rows")),
        ),
    }
    chart_structs = [
        struct(lit(n).alias("chart"), c.alias("points")) for n, c in charts.items()
    ]
    return (
        _documents(
            snapshots, "hourly_volume_24h", "daily_volume_all_time", "top_items", "scd2"
        )
        .select("snapshot_id", inline(array(*chart_structs)))
        .select("snapshot_id", "chart", inline("points"))
    )


def freshness(snapshots: DataFrame, now: datetime) -> DataFrame:
    """Return each deployment's freshness badge from its latest valid snapshot as of ``now``."""
    is_available = col("doc").isNotNull() & (
        col("published_at") <= timestamp_literal(now)
    )
    candidate = struct(
        "published_at",
        "snapshot_id",
        parse_iso("doc.generated_at").alias("generated_at"),
    )
    age = timestamp_literal(now) - col("generated_at")
    badge = (
        when(age.isNull(), NO_DATA)
        .when(age < lit(LIVE_LIMIT), LIVE)
        .when(age < lit(STALE_LIMIT), STALE)
        .otherwise(UNKNOWN)
    )
    return (
        _parse_document(snapshots, "generated_at")
        .groupBy("deployment")
        .agg(F.max(when(is_available, candidate)).alias("latest"))
        .select("deployment", "latest.snapshot_id", "latest.generated_at")
        .withColumn(
            "age_minutes", seconds_between("generated_at", timestamp_literal(now)) / 60
        )
        .withColumn("freshness", badge)
    )


def freshness_shares(snapshots: DataFrame, now: datetime) -> DataFrame:
    """Return the duration and share of time each deployment showed each badge, up to ``now``."""

    def with_generation_time(df: DataFrame) -> DataFrame:
        documents = _documents(df, "generated_at")
        return documents.withColumn("generated_at", parse_iso("doc.generated_at")).drop(
            "doc"
        )

    display_intervals = (
        _publication_timeline(
            snapshots.filter(col("published_at") < timestamp_literal(now))
        )
        .transform(with_generation_time)
        .scan(replaced_at=lead_value("published_at"))
    )
    display_micros = micros_between(
        "published_at", coalesce("replaced_at", timestamp_literal(now))
    )
    has_generated_at = col("generated_at").isNotNull()

    def micros_below_age(limit: timedelta) -> Column:
        micros_until_limit = micros_between(
            "published_at", col("generated_at") + lit(limit)
        )
        return least(display_micros, greatest(micros_until_limit, lit(0)))

    micros_by_badge = {
        LIVE: micros_below_age(LIVE_LIMIT),
        STALE: micros_below_age(STALE_LIMIT) - micros_below_age(LIVE_LIMIT),
        UNKNOWN: when(has_generated_at, display_micros - micros_below_age(STALE_LIMIT)),
        NO_DATA: when(~has_generated_at, display_micros),
    }
    return (
        display_intervals.rows.groupBy("deployment")
        .agg(
            F.sum(display_micros).alias("total"),
            *[F.sum(m).alias(n) for n, m in micros_by_badge.items()],
        )
        .unpivot(["deployment", "total"], list(micros_by_badge), "freshness", "micros")
        .filter(col("micros") > 0)
        .select(
            "deployment",
            "freshness",
            (col("micros") / 1e6).alias("seconds"),
            (col("micros") / col("total")).alias("share"),
        )
    )


def audit_consistency(snapshots: DataFrame) -> DataFrame:
    """Check each snapshot's event count against its daily totals, SCD2 rows and prior snapshot."""

    def zero_if_null(value: Column | str) -> Column:
        return coalesce(value, lit(0))

    def extract_metrics(df: DataFrame) -> DataFrame:
        order_count = zero_if_null("doc.summary.order_count_cumulative")
        daily_volume_total = aggregate(
            "doc.daily_volume_all_time",
            lit(0).cast("bigint"),
            lambda acc, day: acc + zero_if_null(day["count"]),
        )
        version_count = zero_if_null("doc.scd2.active_rows") + zero_if_null(
            "doc.scd2.superseded_rows"
        )
        return _documents(df, "summary", "daily_volume_all_time", "scd2").select(
            "snapshot_id",
            "deployment",
            "published_at",
            order_count.alias("order_count"),
            (order_count - zero_if_null(daily_volume_total)).alias("untrended_events"),
            (version_count - order_count).alias("silent_versions"),
        )

    diff_columns = ["untrended_events", "silent_versions", "order_count_change"]
    return (
        _publication_timeline(snapshots)
        .transform(extract_metrics)
        .scan(prior_count=lag_value("order_count"))
        .rows.withColumn("order_count_change", col("order_count") - col("prior_count"))
        .select(
            "snapshot_id",
            "deployment",
            "order_count",
            *diff_columns,
            (least(*diff_columns) < 0).alias("is_suspect"),
        )
    )


def _parse_document(snapshots: DataFrame, *fields: str) -> DataFrame:
    fields_ddl = ", ".join(f"{name}: {_DOCUMENT_FIELD_TYPES[name]}" for name in fields)
    return with_json_object(snapshots, "document", "doc", f"struct<{fields_ddl}>").drop(
        "document"
    )


def _documents(snapshots: DataFrame, *fields: str) -> DataFrame:
    return _parse_document(snapshots, *fields).filter(col("doc").isNotNull())


def _publication_timeline(snapshots: DataFrame) -> Timeline:
    return Timeline.split(snapshots, ["deployment"], ["published_at", "snapshot_id"])


def _chart_point(position: Column, label: Column, value: Column) -> Column:
    return struct(
        position.alias("position"), label.alias("label"), value.alias("value")
    )


def _leaderboard_score(item: Column) -> Column:
    """Return an item's order count, or its quantity for older documents that rank by units."""
    return coalesce(item["order_count"], item["total_quantity"])


def _format_decimals(raw_value: Column, scale: int) -> Column:
    """Format a numeric string of any magnitude to ``scale`` places. Other input is treated as 0."""
    zero_suffix = lit("." + "0" * scale)
    # A number that overflows the decimal type has fewer places than requested, so only pad it.
    padded_integer = concat(raw_value, zero_suffix)
    padded_decimal = regexp_extract(
        concat(raw_value, lit("00")), rf"^-?\d+\.\d{{{scale}}}", 0
    )
    as_double = raw_value.try_cast("double")
    return coalesce(
        raw_value.try_cast(f"decimal(38, {scale})").cast("string"),
        when(raw_value.rlike(r"^-?\d+$"), padded_integer).when(
            raw_value.rlike(r"^-?\d+\.\d+$"), padded_decimal
        ),
        when(as_double.isNotNull(), format_string(f"%.{scale}f", as_double)),
        concat(lit("0"), zero_suffix),
    )


def _format_thousands(number: Column) -> Column:
    """Add thousands separators and strip trailing zeros. The string must have a decimal point."""
    return regexp_replace(
        regexp_replace(number, r"\B(?=(\d{3})+\.)", ","), r"\.?0+$", ""
    )


def _times_100(number: Column) -> Column:
    return regexp_replace(
        regexp_replace(number, r"\.(\d\d)", "$1."), r"^(-?)0+(?=\d)", "$1"
    )
