"""Ready-to-run jobs that apply each corpus operator to the tables in a data directory.

The tables are `documents` (doc_id, text, lang), `benchmark` (item_id, text) and `pages` (page_id,
url, html). Where a job can be expressed in plain DuckDB SQL, the equivalent query is defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from pacelake.llm.corpus import doc_id, text_or_empty
from pacelake.llm.decontamination import mark_leaks
from pacelake.llm.exact_duplicates import find_exact_duplicates
from pacelake.llm.identifiers import KINDS
from pacelake.llm.language import identify_languages, train_language_model
from pacelake.llm.licences import scan_licences
from pacelake.llm.main_text import extract_main_text
from pacelake.llm.minhash import SimilarityConfig
from pacelake.llm.near_duplicates import find_near_duplicates
from pacelake.llm.personal_data import sanitise
from pacelake.llm.repeated_lines import delete_repeated_lines
from pacelake.llm.sentence_pieces import encode, load_vocabulary
from pacelake.llm.sharding import assign_shards, build_duplicate_edges
from pacelake.operators.joins import join_salted
from pacelake.sources.tables import read_table

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY a, b
    )
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 80% over 4-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span digest, redacted spans and sanitised text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that each document matches or contains, and their most restrictive category."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Build a manifest of shards balanced by row count, co-locating duplicate texts where capacity allows.

    `size` is the record size in bytes, including a 16-byte header. `law` names the balancing metric.
    `grown_shard` is null because adding a shard may reassign any document.
    """
    docs = read_table(spark, data_dir, "documents")
    size = octet_length(text_or_empty()).cast("long") + 16
    checksum = crc32(text_or_empty())
    records = docs.select(
        doc_id(),
        size.alias("size"),
        checksum.alias("text_crc32"),
        lit("rows").alias("law"),
    )
    manifest = join_salted(
        records, assign_shards(docs, build_duplicate_edges(docs), shards), ["doc_id"]
    )
    return manifest.withColumn("grown_shard", lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, using a model trained without the 25% marked `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, along with its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items, their positions and match quality."""
    return mark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and report the deleted lines."""
    cleaned = delete_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_deleted", F.size("deleted_lines").cast("long"))


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, and whether the best decodes back to its text."""
    return encode(read_table(spark, data_dir, "documents"), load_vocabulary(model_path))
