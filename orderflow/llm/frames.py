"""Shared DataFrame utilities for the corpus operators."""

import pickle
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderflow.functions.evaluation import with_pushdown_barrier
from orderflow.llm.words import chunk_slices

#: Maximum bytes per Arrow batch sent to a Python worker, unless set in the session config.
ARROW_BATCH_BYTES = 8 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID = (1 << 63) - 1


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets it. Results are unaffected.

    Each task holds several copies of a batch (64 MB by default) outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def to_valid_utf8(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build the key that identifies and sorts documents: id (nulls last), then text hash.

    The type is nullable to match stored keys. Otherwise a join would add a cast and a shuffle.
    """
    return F.struct(
        coalesce(col(id_column).cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(col(text_column).cast("string")).alias("digest"),
    ).cast("struct<id: bigint, digest: bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def deduplicate_by_key(df: DataFrame, key_column: str, text_column: str) -> DataFrame:
    """Keep one row per document key, breaking ties by a hash of the non-text columns."""
    tiebreaker = xxhash64(
        F.struct(*quoted_columns(df.drop(text_column))).cast("string")
    )
    rank_column = unique_column_name(df, "_place")
    ranked_df = df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
    )
    return ranked_df.where(col(rank_column) == 1).drop(rank_column)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model using cloudpickle to include class definitions, which pickle omits."""
    payload = cloudpickle.dumps(model)

    class SerializedModel:
        def __reduce__(self) -> tuple:
            return pickle.loads, (payload,)

    return spark.sparkContext.broadcast(SerializedModel())


def map_texts(
    func: Callable[[pa.Array], Iterable], return_type: str, text_column: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF with the given ``return_type``.

    ``func`` receives a chunk of complete texts and must return one value per text.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        chunk_results = (
            func(texts[chunk_slice]) for chunk_slice in chunk_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(values), arrow_type) for values in chunk_results]
        )

    return map_texts_udf(to_valid_utf8(text_column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting any with the same name."""
    temp_column = unique_column_name(df, "_fields")
    df = df.withColumn(temp_column, with_pushdown_barrier(struct))
    fields = df.schema[temp_column].dataType.fieldNames()
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def bounded_sample(df: DataFrame, limit: int, key_column: str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows by hashing ``key_column``."""
    sample_hash = xxhash64(lit("sample"), key_column)
    # Prefilter so the total rows that tasks send to the final merge stay close to the limit.
    prefiltered_df = df.where(pmod(sample_hash, lit(max(df.count(), 1))) < 2 * limit)
    return prefiltered_df.orderBy(sample_hash, key_column).limit(limit)


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    limit: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``limit`` labelled ids and return their ``id``, ``text`` and ``label`` rows.

    ``labels_df`` has ``id_column`` and ``label``. Rows with a null id or a label other than 0 or 1
    are ignored, and an id with both labels counts as 1. The corpus is not shuffled.
    """
    valid_labels_df = (
        labels_df.select(col(id_column).alias("id"), col("label").cast("int"))
        .where(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts_df = docs_df.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    sample_df = texts_df.join(
        broadcast(bounded_sample(valid_labels_df, limit, "id")), "id"
    )
    return sample_df.withColumn("text", to_valid_utf8("text"))
