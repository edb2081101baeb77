"""Helpers for building small test corpora. All text, names and numbers are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pacelake.llm.corpus import BROADCAST_BYTES_SETTING
from pacelake.operators.joins import HOT_KEY_ROWS_SETTING
from tests.support import frame

# Force small inputs through the large-corpus code paths: broadcasting is disabled and keys are salted.
LARGE_CORPUS_SETTINGS = {
    BROADCAST_BYTES_SETTING: 0,
    HOT_KEY_ROWS_SETTING: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "hash",
    "count",
    "kept",
    "score",
    "spans",
    "shard",
    "node",
    "found",
    "_salt",
    "a.b `c",
]


def random_text(seed, num_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate seeded random text. Different seeds are very unlikely to share words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs or from plain texts, which get IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return frame(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and filters must preserve."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


LONG_TEXT = "\n".join(random_text(f"line {line}", 20) for line in range(8000))
SHORT_TEXT = random_text("short", 12)

# Covers null, empty, whitespace-only and very long text, a duplicate row, and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, SHORT_TEXT),
    (5, SHORT_TEXT),
    (None, SHORT_TEXT),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a documents DataFrame from EDGE_CASE_ROWS, with conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows as dictionaries, keyed by the ID column."""
    return {row[id_column]: row for row in df.toArrow().to_pylist()}
