"""Helpers for building small test corpora. All words, insults and addresses are synthetic."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = "ba ke li mo nu pa re si to vu dé gä".split()


def words(seed, count):
    """Generate ``count`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, sentences, length=8):
    """Generate text with the given number of sentences, each ``length`` words long."""
    return " ".join(
        " ".join(words(f"{seed} {n}", length)) + "." for n in range(sentences)
    )


def table(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return make_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def make_documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def collect_column(df, column, order_by="doc_id"):
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [
        row[1]
        for row in sorted(df.select(order_by, column).collect(), key=lambda row: row[0])
    ]
