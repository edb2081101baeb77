"""Find documents that are exact duplicates after whitespace normalisation.

Rows are grouped by a 128-bit hash with partial aggregation, so a heavily duplicated text shuffles one
row per task. Only texts that share a hash are read again for a byte-for-byte comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    regexp_replace,
    sha2,
    substring,
    to_json,
    unhex,
)

from pacelake.llm.corpus import (
    DOC_KEY_COLUMNS,
    attach,
    select_keyed_texts,
    pack_row,
    exclude_documents,
)
from pacelake.operators.joins import join_salted
from pacelake.workspace import stage

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, _IRREGULAR_SPACE, " ")


def find_exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Return each row's DOC_KEY_COLUMNS, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256`.

    The lowest id in each duplicate group is kept. The hash is the first `hash_bytes` of the SHA-256;
    a shorter hash causes more comparisons but never changes the result.

    Null texts are treated as empty. Repeated rows are all counted and get the same result. A row with
    a null id is kept only if none of its duplicates has an id. Empty input gives empty output. Texts
    are never truncated, and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    digests = stage(_with_content_hash(texts, hash_bytes).drop("text"), "digests")
    duplicate_hashes = _groups(digests, "hash").filter(col("group_size") > 1)
    grouped = stage(
        join_salted(digests, duplicate_hashes, ["hash"], "left"), "hash-groups"
    )

    candidate_keys = (
        grouped.filter(col("group_size").isNotNull())
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    candidates = _with_content_hash(
        attach(texts, candidate_keys, DOC_KEY_COLUMNS, "left_semi"), hash_bytes
    )
    text_groups = _groups(candidates, "hash", "text")
    collisions = stage(
        text_groups.groupBy("hash").count().filter(col("count") > 1).select("hash"),
        "collisions",
    )
    if not collisions.isEmpty():
        regrouped = join_salted(
            attach(candidates, collisions, ["hash"], "left_semi"),
            text_groups,
            ["hash", "text"],
        )
        grouped = attach(grouped, collisions, ["hash"], "left_anti").unionByName(
            regrouped.drop("text")
        )

    keep_id = coalesce("keep_id", "doc_id")
    return grouped.select(
        *DOC_KEY_COLUMNS,
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one row per normalised text, even if document keys repeat, preserving all columns."""
    duplicates = find_exact_duplicates(docs).filter(col("group_size") > 1)
    excluded_keys = (
        duplicates.groupBy(*DOC_KEY_COLUMNS, "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    excluded_keys = stage(excluded_keys, "surplus")
    unique_docs = exclude_documents(docs, excluded_keys)
    if (
        repeated_keys := excluded_keys.filter("kept").select(*DOC_KEY_COLUMNS)
    ).isEmpty():
        return unique_docs
    repeated_rows = attach(
        select_keyed_texts(docs, pack_row()),
        repeated_keys,
        DOC_KEY_COLUMNS,
        "left_semi",
    )
    return unique_docs.union(
        repeated_rows.groupBy(*DOC_KEY_COLUMNS)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _with_content_hash(texts: DataFrame, hash_bytes: int) -> DataFrame:
    normalised = texts.withColumn("text", normalise_whitespace(col("text")))
    hashed = normalised.withColumn("sha256", unhex(sha2("text", 256)))
    return hashed.withColumn("hash", substring("sha256", 1, hash_bytes))


def _groups(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
