"""Corpus pipeline: language ID, deduplication, decontamination and tokenization for training.

Each stage consumes the full output of the previous stage. All stages except the last preserve the
`documents` schema and any extra columns, regardless of column names or null values. Every stage
processes texts without truncation and returns empty output for empty input. Intermediate results
are written to shared storage, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from pacelake.llm.decontamination import drop_contaminated
from pacelake.llm.exact_duplicates import drop_exact_duplicates
from pacelake.llm.language import filter_by_language_score, train_language_model
from pacelake.llm.near_duplicates import drop_near_duplicates
from pacelake.llm.sentence_pieces import encode, load_vocabulary
from pacelake.sources.tables import read_table
from pacelake.workspace import stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the documents' labels and keep those mostly in one known language.

    Texts that are null, empty or contain no letters are dropped. Unlabelled rows are scored like any
    other, and duplicates are kept or dropped together. If no row has a label, all texts containing
    a letter are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% overlap of 5-word shingles.

    Documents with no words or a null id are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of an item in the `benchmark` table.

    Null or empty texts and items never match. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's best SentencePiece segmentations, verified by decoding. Null or empty text has no tokens."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
