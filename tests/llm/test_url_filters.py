"""Test URL filter verdicts on synthetic URLs against brute-force and SQL references."""

import itertools
import random

import duckdb
import pytest

from orderflow.llm import queries
from orderflow.llm.url_filters import apply_url_rules
from tests.llm.corpus import table
from tests.support import assert_same_table, values

RULES_SCHEMA = "host string, path string, verdict string"
EXPECTED_RULE_BY_URL = {
    "https://Shop.EXAMPLE.com/en/1?x=/fr/#y": "example.com/en/",
    "https://a.www.example.com/en/": "www.example.com/en/",
    "https://notexample.com/en/": "com/",
    "https://example.com/EN/": "com/",
    "https://example.com/en": "com/",
    "https://example.com?/en/": None,
    "https://example.com:80/en/": None,
    "x://net/fr//?u=http://example.com/en/": "net/fr/",
    f"http://{'a.' * 50_000}net/es/{'b/' * 50_000}": "net/es/",
    "example.com/en/": None,
    "": None,
    None: None,
}


def test_longest_matching_rule_takes_precedence(spark):
    urls_df = table(spark, zip(EXPECTED_RULE_BY_URL), "url string")
    verdicts_df = apply_url_rules(
        urls_df, table(spark, queries.URL_RULES, RULES_SCHEMA)
    )
    assert dict(values(verdicts_df, "url", "rule")) == EXPECTED_RULE_BY_URL
    assert values(verdicts_df.filter("url IS NULL"), "host", "path", "verdict") == [
        ("", "", "allow")
    ]


@pytest.mark.parametrize("rule_count", [0, 300])
def test_full_digest_resolves_hash_prefix_collisions(strained_spark, rule_count):
    rng = random.Random(4)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    relative_paths = [
        "".join(chars) for n in range(4) for chars in itertools.product("x/y", repeat=n)
    ]
    paths = ["", *[f"/{relative_path}" for relative_path in relative_paths]]
    host_path_pairs = list(itertools.product(hosts, paths))
    rules = [
        (*rng.choice(host_path_pairs), rng.choice(["allow", "block"]))
        for _ in range(rule_count)
    ]

    def get_expected_verdict(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return (host, path, *max(matching_rules, default=(0, 0, "block", None))[2:])

    urls_df = table(
        strained_spark,
        [(f"http://{host}{path}",) for host, path in host_path_pairs],
        "url string",
    )
    rules_df = table(
        strained_spark, [*rules, (None, "/", "allow"), ("a", "/", None)], RULES_SCHEMA
    )
    verdicts_df = apply_url_rules(urls_df, rules_df, default="block", prefix_bytes=1)
    expected = sorted(itertools.starmap(get_expected_verdict, host_path_pairs))
    assert values(verdicts_df, "host", "path", "verdict", "rule") == expected


def test_sample_page_verdicts_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, data_dir).toArrow(), expected)
