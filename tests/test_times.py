"""Tests that timestamp arithmetic is exact and unaffected by DST in the session time zone."""

import itertools
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import unix_micros

from orderflow.functions import times
from tests.support import at, make_df

# In America/New_York, the first timestamp falls in a DST gap and the second in a DST overlap.
TIMESTAMPS = [
    at("2025-03-09 02:30:00.999999"),
    at("2025-11-02 01:30"),
    at("0001-01-01"),
    at("1582-10-10 12:00"),
    at("1969-12-31 23:59:59.5"),
]


def test_column_functions_match_python_datetime(strained_spark):
    df = make_df(
        strained_spark, [{"time": ts} for ts in TIMESTAMPS], "time timestamp_ntz"
    )
    start = at("2025-03-09")
    result_df = df.withColumn("text", times.format_iso("time")).select(
        "time",
        "text",
        times.parse_iso("text").alias("second"),
        times.hour_start("time").alias("hour"),
        times.micros_between(times.timestamp_literal(start), "time").alias("micros"),
        times.from_event_time(times.to_event_time("time")).alias("restored"),
        (unix_micros(times.to_event_time("time")) > 0).alias(
            "is_after_first_watermark"
        ),
    )
    assert result_df.toArrow().to_pylist() == [
        {
            "time": ts,
            "text": times.to_iso_string(ts),
            "second": ts.replace(microsecond=0),
            "hour": ts.replace(minute=0, second=0, microsecond=0),
            "micros": (ts - start) // timedelta(microseconds=1),
            "restored": ts,
            "is_after_first_watermark": True,
        }
        for ts in TIMESTAMPS
    ]


def parse_with_stdlib(text):
    try:
        ts = datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return ts if times.to_iso_string(ts) == text else None


def test_parse_iso_accepts_only_valid_timestamps_in_exact_format(spark):
    """Fuzz the parser by overwriting up to three adjacent characters of a valid timestamp."""
    base = "2024-02-29T23:59:09Z"
    alphabet = ["", *"0169 \t\n\x00+-:.TZz٢"]
    patches = {"".join(chars) for chars in itertools.product(alphabet, repeat=3)}
    inputs = {
        base[:n] + patch + base[n + len(patch) :]
        for n in range(21)
        for patch in patches
    }
    inputs |= {base[:n] + base[n + 1 :] for n in range(20)} | {
        "0000" + base[4:],
        base[:10],
        "",
    }

    df = make_df(spark, [{"text": text} for text in inputs], "text string")
    parsed = df.select("text", times.parse_iso("text").alias("time")).dropna().toArrow()
    expected = {
        text: parse_with_stdlib(text) for text in inputs if parse_with_stdlib(text)
    }
    assert dict(zip(*parsed.to_pydict().values())) == expected


def test_timezone_aware_datetime_is_converted_to_utc():
    ts = datetime(2025, 3, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert times.to_iso_string(ts) == "2025-03-01T10:00:00Z"
