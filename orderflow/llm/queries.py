"""Corpus operators with their production settings, each as a function of ``(spark, data_dir)``.

``data_dir`` contains the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    isnull,
    length,
    lit,
    lower,
    lpad,
    size,
)

from orderflow.llm.decontamination import MATCHES_COLUMN, find_benchmark_items
from orderflow.llm.frames import limit_arrow_batches
from orderflow.llm.html_extraction import extract_main_text
from orderflow.llm.licenses import scan_licenses
from orderflow.llm.mixing import MixResult, mix_sources
from orderflow.llm.neighbours import VectorIndex, select_valid_vectors
from orderflow.llm.quality_classifier import score_quality, train_quality
from orderflow.llm.simhash import near_duplicate_groups
from orderflow.llm.substring_dedup import remove_repeated_spans
from orderflow.llm.toxicity import score_toxicity, train_toxicity
from orderflow.llm.url_filters import apply_url_rules
from orderflow.operators.timeline import Timeline, count_before

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

#: Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_PASSES = 2

NUM_NEIGHBOURS = 20
#: Vectors whose id is a multiple of this value are used as queries.
QUERY_SAMPLE_INTERVAL = 20

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_URL_RULES_TABLE = (
    f"(VALUES {', '.join(map(repr, URL_RULES))}) AS rules(host, path, verdict)"
)

#: DuckDB SQL equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = f"""
WITH places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, places.host, places.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN {_URL_RULES_TABLE}
  ON ends_with('.' || places.host, '.' || rules.host) AND starts_with(places.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, limiting the session's Arrow batch size to accommodate long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, data_dir, "documents")).allocation()


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license statements, with ``license`` taken from the first, if any."""
    docs = scan_licenses(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", get("licenses", 0)["license"].alias("license"), "licenses"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence of each."""
    docs = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.withColumn("has_repeats", col("removed_words") > 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a third of the labels."""
    docs = with_toxicity(spark, read_table(spark, data_dir, "documents"), data_dir)
    return docs.select(
        *_prediction_columns(_toxicity_held_out(), "toxicity", TOXICITY_THRESHOLD),
        "toxic_passages",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark items that it holds."""
    docs = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id", (size(MATCHES_COLUMN) > 0).alias("contaminated"), MATCHES_COLUMN
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's approximate top ``NUM_NEIGHBOURS`` by inner product, excluding itself."""
    vectors = select_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    queries = vectors.filter(col("id") % QUERY_SAMPLE_INTERVAL == 0)
    index = VectorIndex.build(vectors)
    neighbours = index.search(
        queries, NUM_NEIGHBOURS, index.calibrate(queries, NUM_NEIGHBOURS)
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold(5) == 0
    model = train_quality(
        docs, _training_labels(spark, data_dir, "quality", is_held_out)
    )
    return score_quality(docs, model).select(
        *_prediction_columns(is_held_out, "quality", QUALITY_THRESHOLD)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules = spark.sql(f"SELECT * FROM {_URL_RULES_TABLE}")
    pages = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def with_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a toxicity model fitted on the training split of ``documents``.

    Labels refer to the ``documents`` table, so ``docs`` may contain unrelated rows and ids.
    """
    labels = _training_labels(spark, data_dir, "toxic", _toxicity_held_out())
    return score_toxicity(
        docs, train_toxicity(read_table(spark, data_dir, "documents"), labels)
    )


def training_mix(docs: DataFrame) -> MixResult:
    """Build the training mix from ``docs`` using the production weights and budget."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    ranked_sources = (
        Timeline.single(sources, ["is_null", "source"]).scan(turn=count_before()).rows
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("turn") % len(SOURCE_WEIGHTS)]
    return mix_sources(
        docs,
        ranked_sources.withColumn("weight", weight),
        MIX_BUDGET_SHARE,
        MIX_MAX_PASSES,
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _toxicity_held_out() -> Column:
    return _fold(3) == 1


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str, is_held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return labels.select("doc_id", col(label_column).alias("label"))


def _prediction_columns(
    is_held_out: Column, score_column: str, threshold: float
) -> list[Column]:
    predicted = (col(score_column) >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        is_held_out.alias("held_out"),
        col(score_column).alias("score"),
        predicted,
    ]
