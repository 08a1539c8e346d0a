"""URL allowlist and blocklist filtering using hash prefixes.

Each URL is expanded into lookup expressions, one per host suffix and path prefix. These are
equi-joined with the rules on a SHA-256 prefix, and candidate matches are verified against the full
digest. Only built-in Spark functions are used, and the rule list may be of any size.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from orderflow.llm.frames import quoted_columns, to_valid_utf8
from orderflow.sources.scratch import materialize, materialize_with_metric

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict`` to ``df``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule takes precedence, then the longer host,
    then "block". If no rule matches, ``rule`` is null and the verdict is ``default``. Rules
    without a host or with an unknown verdict are ignored, and a null path matches every path.

    The host follows the first ``://`` and has A-Z lower-cased. A URL that is null or lacks ``://``
    has an empty host and path. Long URLs are expanded only to the depth of the rules, which misses
    no matches. Duplicate rows are kept. Existing columns with the four added names are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        regexp_extract(to_valid_utf8(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = df.withColumns({"host": _ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )

    valid_rules, rule_sizes = _prepare_rules(rules)
    expressions = _lookup_expressions(
        parsed.select("host", "path").distinct(), *rule_sizes
    )
    candidates = expressions.withColumn(
        "prefix", substring("digest", 1, prefix_bytes)
    ).join(
        valid_rules.withColumn("prefix", substring("rule_digest", 1, prefix_bytes)),
        "prefix",
    )
    precedence = struct(F.length("rule"), F.length("rule_host"), "verdict", "rule")
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(when(col("digest") == col("rule_digest"), precedence)).alias("winner")
    )
    # Spark splits a hot URL's skewed partition only if the join doesn't reuse the aggregate's shuffle.
    verdicts = materialize(
        best_matches.filter("winner IS NOT NULL").select(
            "host", "path", "winner.rule", "winner.verdict"
        )
    )
    return parsed.join(verdicts, ["host", "path"], "left").select(
        *quoted_columns(parsed),
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, tuple[list[int], ...]]:
    """Return the valid rules with their digests, and the sizes an expression must have to match.

    The sizes are the distinct host label counts, path lengths, and lengths of the paths without a
    trailing slash. Each list is bounded by the length of the longest rule.
    """
    host = col("rule_host")
    path = col("rule_path")
    valid_rules = (
        rules.select(
            _ascii_lower(to_valid_utf8("host")).alias("rule_host"),
            to_valid_utf8("path").alias("rule_path"),
            "verdict",
        )
        .filter((host != "") & col("verdict").isin(*VERDICTS))
        .groupBy(host, path)
        .agg(F.max("verdict").alias("verdict"))
        .withColumns({"rule": concat(host, path), "rule_digest": _digest(host, path)})
    )
    rule_sizes = struct(
        collect_set(size(split(host, r"\."))),
        collect_set(F.length(path)),
        collect_set(when(~path.endswith("/"), F.length(path))),
    )
    return materialize_with_metric(valid_rules, rule_sizes)


def _lookup_expressions(
    urls: DataFrame,
    label_counts: list[int],
    path_lengths: list[int],
    no_slash_lengths: list[int],
) -> DataFrame:
    """Return one row of ``host``, ``path`` and ``digest`` per lookup expression of each URL."""
    host, path = col("host"), col("path")
    suffixes = transform(
        lit(label_counts).cast("array<int>"),
        lambda label_count: call_function(
            "substring_index", host, lit("."), -label_count
        ),
    )
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"),
        lambda length: (substring(path, length, 1) == "/")
        | length.isin(no_slash_lengths),
    )
    prefixes = transform(prefix_lengths, lambda length: left(path, length))
    return (
        urls.withColumn("path_prefix", explode(array_distinct(prefixes)))
        .withColumn("host_suffix", explode(array_distinct(suffixes)))
        .select(
            host, path, _digest(col("host_suffix"), col("path_prefix")).alias("digest")
        )
    )


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
