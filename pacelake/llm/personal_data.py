"""Redact protected entities and the terms from which they could be inferred.

An entity c has information content IC(c) = -log P(c), of which a term t reveals PMI(c; t) =
log P(c | t) / P(c). The ratio PMI / IC is the term's *disclosure*: 0 if it is independent of the
entity, 1 if it occurs nowhere else (Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization", 2016). Probabilities are estimated from corpus-wide document frequencies.

A term and an entity co-occur if they appear in the same document, at any distance. Pairs are generated
once per set of duplicates, and are pruned only if their marginal counts prove they are below the threshold.
All counts use partial aggregation over hashes, so very frequent entities or terms do not cause skew.
Texts that mention no entity are never shuffled.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    least,
    log,
    size,
    sort_array,
    struct,
)

from pacelake.llm.chunks import Columns, map_chunks
from pacelake.llm.corpus import DOC_KEY_COLUMNS, attach, select_keyed_texts
from pacelake.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalise_entity,
    find_identifiers,
)
from pacelake.llm.ragged import parent_indices
from pacelake.llm.words import split_terms
from pacelake.operators.joins import join_salted
from pacelake.workspace import empty_frame, stage

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

_COUNTING_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the disclosure thresholds for redacting related terms.

    Entities are direct identifiers plus any `protected` phrases, matched case-insensitively. A term whose
    disclosure reaches `generalise_at` is replaced with its entry in `broader_terms` (lowercase keys),
    falling back to its word class; at `remove_at` it is removed. To exclude chance co-occurrences, the
    term must appear with the entity in at least `min_contexts` distinct documents. Documents with the
    same word sequence, ignoring entities, are duplicates and count as one context.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    min_contexts: int = 2
    protected: tuple[str, ...] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's `doc_id`, sanitised `text`, and the `spans` of the original text that changed.

    Each span has a `kind`, and `start` and `end` offsets in code points. Entities are replaced with their
    kind, such as `[email]`. Every occurrence of a risky term is redacted in documents that mention the
    associated entity; documents without entities are returned unchanged.

    Null text is treated as empty. Null or duplicate ids get no special handling, and duplicate rows
    add no contexts. Empty input gives empty output. Texts are never truncated, and other columns
    are ignored.
    """
    texts = select_keyed_texts(docs)
    schema = "doc_id long, text_hash long, text string, context long, terms array<long>, entities array<long>"
    entity_docs = stage(
        map_chunks(texts, lambda chunk: _extract_mentions(chunk, policy), schema),
        "mentions",
    )

    risky_pairs = _find_disclosure_risks(texts, entity_docs, policy)
    term_matches = attach(
        entity_docs.select(*DOC_KEY_COLUMNS, explode("terms").alias("term")),
        risky_pairs,
        ["term"],
    )
    mentions = entity_docs.select(
        *DOC_KEY_COLUMNS, explode("entities").alias("entity")
    ).distinct()
    risks = join_salted(
        term_matches.distinct(), mentions, [*DOC_KEY_COLUMNS, "entity"], "left_semi"
    )
    risks = risks.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(struct("disclosure", "term"))).alias("risks")
    )

    with_risks = attach(
        entity_docs.select(*texts.columns),
        risks,
        DOC_KEY_COLUMNS,
        "left",
        payload_bytes=32 * size("risks"),
    )
    schema = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"
    sanitised = map_chunks(
        with_risks, lambda chunk: _sanitise_chunk(chunk, policy), schema
    )
    return sanitised.union(
        map_chunks(
            texts, lambda chunk: _filter_rows_without_entities(chunk, policy), schema
        )
    )


def _find_disclosure_risks(
    texts: DataFrame, entity_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return `entity`, `term` and `disclosure` for pairs that meet the policy's context and disclosure thresholds."""

    def count_with_min_contexts(
        df: DataFrame, keys: list[str], count_column: str
    ) -> DataFrame:
        totals = df.groupBy(*keys).agg(
            F.sum("copies").alias(count_column), count("*").alias("contexts")
        )
        return totals.filter(col("contexts") >= policy.min_contexts).drop("contexts")

    mentions = entity_docs.select("context", explode("entities").alias("entity"))
    mentions = mentions.groupBy("entity", "context").agg(count("*").alias("copies"))
    mentions = stage(
        attach(
            mentions,
            count_with_min_contexts(mentions, ["entity"], "with_entity"),
            ["entity"],
        ),
        "attested",
    )
    if mentions.isEmpty():
        return empty_frame(
            texts.sparkSession, "entity long, term long, disclosure double"
        )

    # Add one to the document count so that an entity found in every document has nonzero information content.
    prior = col("with_entity") / (texts.count() + 1)

    def compute_disclosure(joint_count: Column) -> Column:
        return log(joint_count / col("with_term") / prior) / -log(prior)

    term_counts = map_chunks(
        texts.select("text"),
        _count_terms,
        "term long, documents long",
        _COUNTING_CHUNK_BYTES,
    )
    term_counts = term_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))
    contexts = attach(
        entity_docs.select("context", "terms"),
        mentions.select("context").distinct(),
        ["context"],
    )
    terms = stage(contexts.dropDuplicates(["context"]), "contexts").select(
        "context", explode("terms").alias("term")
    )
    terms = join_salted(
        terms, term_counts.filter(col("with_term") >= policy.min_contexts), ["term"]
    )

    pairs = attach(stage(terms, "counted-terms"), mentions, ["context"])
    pairs = pairs.filter(
        compute_disclosure(least("with_entity", "with_term")) >= policy.generalise_at
    )
    pairs = count_with_min_contexts(
        pairs, ["entity", "with_entity", "term", "with_term"], "with_both"
    )
    scored = pairs.select(
        "entity", "term", compute_disclosure(col("with_both")).alias("disclosure")
    )
    return scored.filter(col("disclosure") >= policy.generalise_at)


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    """Return the document frequency of each term in a chunk."""
    words = split_terms(chunk["text"])
    hashes = words.hashes().view(np.int64)
    for doc_hashes in np.split(hashes, words.offsets[1:-1]):
        doc_hashes.sort()
    is_first_in_doc = (hashes != np.roll(hashes, 1)) | (
        np.diff(parent_indices(words.offsets), prepend=-1) > 0
    )
    counts = pc.value_counts(hashes[is_first_in_doc])
    return {"term": counts.field("values"), "documents": counts.field("counts")}


def _find_entity_spans(
    texts: pa.Array, policy: SanitisationPolicy
) -> dict[int, tuple[str, list[Span]]]:
    """Map the index of each row that mentions an entity to its text and sorted entity spans."""
    phrase_pattern = "|".join(
        map(re.escape, sorted(policy.protected, key=len, reverse=True))
    )
    is_candidate = pc.match_substring_regex(
        texts, "." if phrase_pattern else PREFILTER_PATTERN
    )
    mentions_by_row = {}
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        text = texts[row].as_py()
        spans = find_identifiers(text)
        if phrase_pattern:
            spans += [
                Span(PROTECTED, *match.span())
                for match in re.finditer(
                    rf"(?i)(?<!\w)(?:{phrase_pattern})(?!\w)", text
                )
            ]
        if spans:
            mentions_by_row[row] = text, sorted(spans, key=lambda span: span.start)
    return mentions_by_row


def _extract_context_terms(
    mentions_by_row: Mapping[int, tuple[str, list[Span]]],
) -> list[np.ndarray]:
    """Return one matrix per text, whose rows are the hashes, starts and ends of the terms outside its entity spans."""
    masked_texts = [
        _replace_spans(text, [(span, None) for span in spans])
        for text, spans in mentions_by_row.values()
    ]
    words = split_terms(pa.array(masked_texts, pa.large_string()))
    char_offsets = [
        words.code_points(parent_indices(words.offsets), positions)
        for positions in (words.starts, words.ends)
    ]
    return np.split(
        np.stack([words.hashes().view(np.int64), *char_offsets]),
        words.offsets[1:-1],
        axis=1,
    )


def _extract_mentions(chunk: pa.RecordBatch, policy: SanitisationPolicy) -> Columns:
    """Return rows that mention an entity, with their `terms`, `entities` and a `context` hash shared by duplicates."""

    def digest(value: bytes) -> int:
        return xxhash.xxh3_64_intdigest(value) - 2**63

    mentions_by_row = _find_entity_spans(chunk["text"], policy)
    row_indices = pa.array(mentions_by_row, pa.int64())
    term_sequences = (
        [terms for terms, _, _ in _extract_context_terms(mentions_by_row)]
        if mentions_by_row
        else []
    )
    entities = [
        {digest(normalise_entity(text, span).encode()) for span in spans}
        for text, spans in mentions_by_row.values()
    ]
    return {name: chunk[name].take(row_indices) for name in chunk.column_names} | {
        "context": [digest(terms.tobytes()) for terms in term_sequences],
        "terms": list(map(np.unique, term_sequences)),
        "entities": list(map(sorted, entities)),
    }


def _filter_rows_without_entities(
    chunk: pa.RecordBatch, policy: SanitisationPolicy
) -> Columns:
    """Return rows that mention no entity, with their text unchanged."""
    rows = chunk.take(
        np.delete(
            np.arange(len(chunk)), list(_find_entity_spans(chunk["text"], policy))
        )
    )
    return {"doc_id": rows["doc_id"], "text": rows["text"], "spans": [[]] * len(rows)}


def _sanitise_chunk(chunk: pa.RecordBatch, policy: SanitisationPolicy) -> Columns:
    """Redact entities and the terms listed in `risks`. Every row must mention an entity."""
    mentions_by_row = _find_entity_spans(chunk["text"], policy)
    edits = {
        row: [(span, f"[{span.kind}]") for span in spans]
        for row, (_, spans) in mentions_by_row.items()
    }
    risky_rows = {
        row: mentions
        for row, mentions in mentions_by_row.items()
        if chunk["risks"][row].is_valid
    }
    for (row, (text, _)), terms in zip(
        risky_rows.items(), _extract_context_terms(risky_rows)
    ):
        # Risks are sorted in ascending order, so each term keeps its highest disclosure.
        disclosures = {
            risk["term"]: risk["disclosure"] for risk in chunk["risks"][row].as_py()
        }
        for term, start, end in terms.T[np.isin(terms[0], list(disclosures))].tolist():
            if disclosures[term] >= policy.remove_at:
                edits[row].append((Span(REMOVED, start, end), ""))
            else:
                edits[row].append(
                    (
                        Span(GENERALISED, start, end),
                        _generalise_term(text[start:end], policy),
                    )
                )
        edits[row].sort(key=lambda edit: edit[0].start)

    return {
        "doc_id": chunk["doc_id"],
        "text": [
            _replace_spans(text, edits[row])
            for row, (text, _) in mentions_by_row.items()
        ],
        "spans": [[tuple(span) for span, _ in edits[row]] for row in mentions_by_row],
    }


def _generalise_term(term: str, policy: SanitisationPolicy) -> str:
    word_class = (
        "[number]"
        if any(map(str.isdigit, term))
        else "[name]" if term[0].isupper() else "[word]"
    )
    return policy.broader_terms.get(term.lower(), word_class)


def _replace_spans(text: str, edits: list[tuple[Span, str | None]]) -> str:
    """Replace sorted, possibly overlapping spans in `text`. A None replacement fills the span with spaces."""
    parts, cursor = [], 0
    for span, replacement in edits:
        if span.end > cursor:
            start = max(span.start, cursor)
            parts += [
                text[cursor:start],
                " " * (span.end - start) if replacement is None else replacement,
            ]
            cursor = span.end
    return "".join(parts) + text[cursor:]
