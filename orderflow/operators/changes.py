"""Change detection between order versions, and analysis of late-arriving versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from orderflow.functions.measures import amount, order_values
from orderflow.functions.row_changes import changes_between
from orderflow.functions.times import format_iso, seconds_between
from orderflow.operators.timeline import (
    Timeline,
    count_before,
    min_after,
    aggregate_over_key,
    lag_value,
)
from orderflow.operators.versions import (
    DEDUP_ORDER,
    mark_events,
    build_order_timeline,
    get_valid_submissions,
)
from orderflow.schemas import ORDER_FIELDS, VALUE_FIELDS


def derive_change_events(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history rows in ``versions`` whose values differ from their predecessor's.

    A row's predecessor is the row whose ``end_at`` equals its ``start_at``. A row without one,
    including a row that follows a gap, is also an event. ``versions`` may be a streaming DataFrame.
    """
    predecessors = (
        history.filter(col("end_at") != col("start_at"))
        .select(
            "order_id",
            col("end_at").alias("start_at"),
            struct("start_at", order_values().alias("values")).alias("prior"),
        )
        .groupBy("order_id", "start_at")
        .agg(F.max("prior").alias("prior"))
    )
    return (
        versions.join(predecessors, ["order_id", "start_at"], "left")
        .filter(~order_values().eqNullSafe(col("prior.values")))
        .select(
            "order_id",
            "start_at",
            col("prior.start_at").alias("prior_start_at"),
            *VALUE_FIELDS,
        )
    )


def field_changes(versions: Timeline) -> DataFrame:
    """Return one row per changed field in each version, with its old and new values."""

    def build_field_change(field_name: str) -> Column:
        values = {"old": col("prior_values")[field_name], "new": col(field_name)}
        is_changed = values["old"] != values["new"]
        if field_name == "order_date":
            values = {side: format_iso(value) for side, value in values.items()}
        nulls = dict.fromkeys(values, lit(None))
        texts, numbers = (
            (values, nulls) if ORDER_FIELDS[field_name] == "string" else (nulls, values)
        )
        change_struct = struct(
            lit(field_name).alias("field_name"),
            "prior_created_time",
            *[
                value.cast("string").alias(f"{side}_text")
                for side, value in texts.items()
            ],
            *[
                value.cast("double").alias(f"{side}_number")
                for side, value in numbers.items()
            ],
        )
        return when(is_changed, change_struct)

    amendments = mark_events(
        versions, prior_created_time=lag_value("created_time")
    ).rows.filter(col("is_event") & col("prior_values").isNotNull())
    changes = array_compact(array(*map(build_field_change, VALUE_FIELDS)))
    return amendments.select("order_id", "created_time", inline(changes))


def reverts(versions: Timeline) -> DataFrame:
    """Return versions that restore an earlier version's values, excluding consecutive repeats."""
    with_prior_match = versions.scan(earlier=count_before()).scan(
        *VALUE_FIELDS, twin=lag_value(struct("created_time", "earlier"))
    )
    return with_prior_match.rows.select(
        "order_id",
        "created_time",
        col("twin.created_time").alias("restored_created_time"),
        (col("earlier") - col("twin.earlier") - 1).alias("versions_between"),
        amount().alias("amount"),
    ).filter(col("versions_between") > 0)


def resends_by_customer(versions: Timeline) -> DataFrame:
    """Return the resend count, resend share and number of affected orders per customer.

    A resend is a version that changes no values. Customers without resends are omitted.
    """

    def count_per_order(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id", "customer_id").agg(
            count("*").alias("versions"), count_if(~col("is_event")).alias("resends")
        )

    return (
        mark_events(versions)
        .transform(count_per_order)
        .rows.groupBy("customer_id")
        .agg(
            F.sum("versions").alias("version_count"),
            F.sum("resends").alias("resend_count"),
            (F.sum("resends") / F.sum("versions")).alias("resend_share"),
            count_if(col("resends") > 0).alias("resent_orders"),
        )
        .filter(col("resend_count") > 0)
    )


def overtaken_versions(versions: Timeline) -> DataFrame:
    """Return versions ingested after a newer version of the same order, with the delay."""
    return (
        versions.scan(overtaken_at=min_after("_ingest_ts"))
        .rows.filter(col("overtaken_at") < col("_ingest_ts"))
        .select(
            "order_id",
            "created_time",
            "_ingest_ts",
            "overtaken_at",
            seconds_between("overtaken_at", "_ingest_ts").alias("late_seconds"),
        )
    )


def contested_versions(bronze: DataFrame) -> DataFrame:
    """Return versions with conflicting valid records, with the retained, min and max amounts."""
    versions = get_valid_submissions(bronze).collapse(
        count("*").alias("record_count"),
        count_distinct(*VALUE_FIELDS).alias("rival_count"),
        min_by(amount(), struct(*DEDUP_ORDER)).alias("kept_amount"),
        F.min(amount()).alias("min_amount"),
        F.max(amount()).alias("max_amount"),
    )
    return versions.rows.filter(col("rival_count") > 1)


def feed_drift(history: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile a streamed event feed with the history to find drift caused by late versions.

    ``drift`` is "missing" for a change that is absent from the feed, and "surplus" for a published
    event that turned out to be a resend.
    """
    join_keys = ["order_id", "created_time"]
    published = events.select(*join_keys, lit(True).alias("is_published"))
    versions = build_order_timeline(
        history.withColumnRenamed("start_at", "created_time"), "created_time"
    )
    drift = when(col("is_event"), "missing").otherwise("surplus")
    return (
        mark_events(versions)
        .rows.join(published, join_keys, "left")
        .filter(col("is_event") != col("is_published").isNotNull())
        .select(*join_keys, drift.alias("drift"), amount().alias("amount"))
    )


def changes_since(latest: DataFrame, staged: DataFrame) -> DataFrame:
    """Return "new" and "changed" versions in ``staged``, using only each order's ``latest`` row.

    Versions that are not newer than that row are stale and are ignored.
    """
    existing = latest.select(
        "order_id", "created_time", *VALUE_FIELDS, lit(False).alias("is_new")
    )
    incoming = staged.select(
        "order_id", "created_time", *DEDUP_ORDER, lit(True).alias("is_new")
    )
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    marked = mark_events(
        build_order_timeline(combined, "created_time", probe=staged).keep_first(
            "is_new", *DEDUP_ORDER
        ),
        known_until=aggregate_over_key(
            F.max, when(~col("is_new"), col("created_time"))
        ),
    )
    is_newer = col("known_until").isNull() | (col("created_time") > col("known_until"))
    change_kind = when(col("prior_values").isNull(), "new").otherwise("changed")
    return marked.rows.filter(is_newer & col("is_event")).select(
        "order_id", "created_time", change_kind.alias("change_kind"), *VALUE_FIELDS
    )


def upsert_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the row-level changes needed to upsert ``incoming`` into ``existing``.

    Both inputs must have the same columns and one row per order. An existing row is replaced only
    by a row with a strictly newer ``created_time``.
    """
    non_key_columns = [name for name in existing.columns if name != "order_id"]

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("order_id", struct(*non_key_columns).alias(alias))

    return (
        pack_as_struct(incoming, "new")
        .join(pack_as_struct(existing, "old"), "order_id", "left")
        .filter(
            col("old").isNull() | (col("new.created_time") > col("old.created_time"))
        )
        .select("order_id", changes_between(col("old"), col("new")))
    )
