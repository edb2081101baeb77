"""Detect the dominant language of a text and label each span with its language.

A word's scripts determine its candidate languages, which are scored by naive Bayes over hashed
character n-grams. Viterbi decoding then assigns a language to each word, with a penalty for each
language switch so that a loanword or a name doesn't start a new span.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from pacelake.llm.chunks import Columns, map_partition_chunks, map_values
from pacelake.llm.corpus import doc_id, text_or_empty
from pacelake.llm.ragged import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    parent_indices,
    range_sums,
)
from pacelake.llm.words import to_code_points, split_terms, wrap_texts

UNDETERMINED = "und"

# The model uses about 1 MB per language and is sent to every task.
MAX_LANGUAGES = 256

# Unicode ranges for each script. All other letters are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_OTHER_SCRIPT = len(SCRIPT_RANGES)
_NO_LETTER = len(SCRIPT_RANGES) + 1
_MIN_SCRIPT_SHARE = 0.01

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 18
_NO_NGRAM = 2**_NGRAM_HASH_BITS
_UNSEEN_SHARE = 0.01

# In nats: the maximum evidence one word can contribute against a language, and the cost of a language switch.
_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 10.0

# Scoring memory grows with the number of languages, so this is divided by that number to get the chunk size.
_SCORING_BYTES = 2**23

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, start: long, end: long>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log `priors`, hashed n-gram log probabilities (`grams`) and a script mask (`writes`), one column per language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    grams: np.ndarray
    writes: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, sample_per_language: int = 5000
) -> LanguageModel:
    """Train a model on `text` and `lang`, sampling up to roughly `sample_per_language` rows per language.

    Unlabelled rows are ignored. `doc_id` is used only for hash-based sampling.
    """
    rows = labelled_docs.select(
        doc_id(), text_or_empty(), col("lang").cast("string")
    ).filter(col("lang").isNotNull())
    doc_counts = dict(sorted(rows.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    feature_counts = np.zeros((_NO_NGRAM + 1 + _NO_LETTER + 1, len(doc_counts)))
    if doc_counts:
        rows = rows.withColumn(
            "label",
            (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int"),
        )
        bucket = pmod(
            xxhash64("doc_id", "text"), lit(list(doc_counts.values()))[col("label")]
        )
        sample = rows.filter(bucket < sample_per_language).select("label", "text")
        shape = feature_counts.shape
        partial_counts = map_partition_chunks(
            sample,
            lambda chunks: _count_features(chunks, shape),
            "cell long, count double",
        )
        totals = partial_counts.groupBy("cell").sum("count").toArrow()
        feature_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    ngram_counts = feature_counts[:_NO_NGRAM]
    script_counts = feature_counts[_NO_NGRAM + 1 : -1]
    ngram_probs = (1 - _UNSEEN_SHARE) * ngram_counts / np.maximum(
        ngram_counts.sum(axis=0), 1
    ) + _UNSEEN_SHARE / _NO_NGRAM
    return LanguageModel(
        languages=tuple(doc_counts),
        priors=np.log(
            [count / sum(doc_counts.values()) for count in doc_counts.values()]
        ).astype(np.float32),
        grams=np.pad(np.log(ngram_probs), [(0, 1), (0, 0)]).astype(np.float32),
        writes=np.pad(
            script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
            [(0, 1), (0, 0)],
        ),
    )


def detect_language(
    text: Column, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct of the dominant `lang`, its `score` and the `spans` (`lang`, plus `start` and `end` in code points).

    The score is the expected fraction of letters in the dominant language. Text in a script that no
    trained language uses gets the most frequent language and a score of 0. Null text or text without
    letters gets `und`, a score of 0 and no spans, as does all text if the model had no training data.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
    valid_text = make_valid_utf8(coalesce(text.cast("string"), lit("")))
    chunk_bytes = _SCORING_BYTES // max(len(model.languages), 4)
    return map_values(
        valid_text,
        lambda texts: _detect_languages_in_chunk(texts, model, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return `doc_id` and the `detect_language` fields for every row, including rows with null or duplicate ids.

    Ties go to the language whose name sorts first. Empty input produces empty output. Texts are never
    truncated, and other columns are ignored.
    """
    detection = detect_language(col("text"), model, switch_penalty)
    return docs.select(doc_id(), detection.alias("found")).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose dominant language scores at least `min_score`, preserving all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    detection = detect_language(col("text"), model)
    return docs.filter(
        (detection["lang"] != UNDETERMINED) & (detection["score"] >= min_score)
    )


def decode_language_spans(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode `scores[word, language]` for a batch of texts; return each span's first word and language, in order."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    sorted_starts = offsets[longest_first]
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    # Forward pass, vectorised across texts. `path_scores` is each language's best path score relative to the overall best.
    path_scores = np.empty_like(scores)
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, count in enumerate(active_counts.tolist()):
        word_indices = sorted_starts[:count] + step
        totals = scores.take(word_indices, axis=0) + prev_scores[:count]
        totals -= np.maximum.reduce(totals, axis=1, keepdims=True)
        path_scores[word_indices] = totals
        prev_scores = np.maximum(totals, -switch_penalty)

    # Backtrack: a span starts after the last word where switching into its language scored better than staying in it.
    switches = np.concatenate([[-1], np.flatnonzero((path_scores < -switch_penalty).T)])
    labels = np.full(len(scores), -1)
    text_starts, ends = offsets[:-1], offsets[1:]
    while (is_active := text_starts < ends).any():
        text_starts = text_starts[is_active]
        ends = ends[is_active]
        language = path_scores[ends - 1].argmax(axis=1)
        row_offsets = language * len(scores)
        ends = np.maximum(
            switches[np.searchsorted(switches, row_offsets + ends) - 1]
            - row_offsets
            + 1,
            text_starts,
        )
        labels[ends] = language
    starts = np.flatnonzero(labels >= 0)
    return starts, labels[starts]


def _extract_features(
    words: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the n-gram hashes and script index at each character of the space-padded words, plus the word offsets."""
    code_points, offsets = to_code_points(wrap_texts(words, " ", " "))
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code_points))
    ngrams = []
    rolling_hash = np.zeros(len(code_points), np.uint64)
    for shift in range(_MAX_NGRAM_LENGTH):
        rolling_hash = (rolling_hash + np.roll(code_points, -shift)) * np.uint64(
            GOLDEN_RATIO_64
        )
        ngrams.append(
            np.where(
                remaining > shift,
                (rolling_hash >> np.uint64(64 - _NGRAM_HASH_BITS)).view(np.int64),
                _NO_NGRAM,
            )
        )

    script_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(script_lookup)
    script_lookup[distinct_code_points] = [
        _get_script(code_point) for code_point in distinct_code_points.tolist()
    ]
    return ngrams, script_lookup[code_points], offsets


def _get_script(code_point: int) -> int:
    if not chr(code_point).isalpha():
        return _NO_LETTER
    matches = (
        i
        for i, ranges in enumerate(SCRIPT_RANGES.values())
        for first, last in ranges
        if first <= code_point <= last
    )
    return next(matches, _OTHER_SCRIPT)


def _count_features(
    chunks: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[Columns]:
    """Yield one partition's counts for the feature matrix, whose rows are n-gram hashes followed by scripts."""
    counts = {}
    for chunk in chunks:
        labels = chunk["label"].to_numpy()
        for label in np.unique(labels).tolist():
            vocabulary, word_ids = split_terms(
                chunk["text"].filter(labels == label), "LM"
            ).distinct()
            ngrams, scripts, offsets = _extract_features(vocabulary)
            frequency = np.bincount(word_ids)[parent_indices(offsets)]
            for feature_ids in (*ngrams, _NO_NGRAM + 1 + scripts):
                counts[label] = counts.get(label, 0.0) + np.bincount(
                    feature_ids, frequency, shape[0]
                )
    for label, label_counts in counts.items():
        feature_ids = np.flatnonzero(label_counts)
        yield {
            "cell": feature_ids * shape[1] + label,
            "count": label_counts[feature_ids],
        }


def _score_words(
    words: pa.Array, model: LanguageModel, excluded_score: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's language scores (0 is best), its letter count, and the most letters one language's scripts cover."""
    ngrams, scripts, offsets = _extract_features(words)
    script_coverage = np.add.reduceat(
        model.writes.astype(np.int32).take(scripts, axis=0), offsets[:-1]
    )
    max_coverage = script_coverage.max(axis=1)
    is_candidate = script_coverage == max_coverage[:, None]
    # Each character appears in n-grams of every length, so average over the lengths to avoid overcounting.
    log_likelihood = (
        np.add.reduceat(
            sum(model.grams.take(hashes, axis=0) for hashes in ngrams), offsets[:-1]
        )
        / _MAX_NGRAM_LENGTH
    )
    log_likelihood = np.where(
        is_candidate, log_likelihood * (max_coverage[:, None] > 0), -np.inf
    )
    evidence = np.maximum(
        log_likelihood - log_likelihood.max(axis=1, keepdims=True), -_WORD_EVIDENCE
    )
    letter_counts = range_sums(scripts != _NO_LETTER, offsets[:-1], offsets[1:])
    return (
        np.where(is_candidate, evidence, excluded_score).astype(np.float32),
        letter_counts,
        max_coverage,
    )


def _detect_languages_in_chunk(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    words = split_terms(texts, "LM")
    vocabulary, word_ids = words.distinct()
    # A script mismatch must cost more than switching to another language and back.
    scores, letter_counts, max_coverage = _score_words(
        vocabulary, model, -2 * (switch_penalty + _WORD_EVIDENCE)
    )
    scores = scores.take(word_ids, axis=0)
    scores[words.offsets[:-1][np.diff(words.offsets) > 0]] += model.priors
    starts, labels = decode_language_spans(scores, words.offsets, switch_penalty)
    ends = np.append(starts, len(word_ids))[1:]
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1

    span_scores = np.add.reduceat(scores, starts).astype(np.float64)
    weights = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    expected_letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        expected_letters,
        text_indices,
        weights
        * (np.add.reduceat(max_coverage[word_ids], starts) / weights.sum(axis=1))[
            :, None
        ],
    )
    total_letters = np.bincount(
        text_indices, np.add.reduceat(letter_counts[word_ids], starts), len(texts)
    )
    dominant_labels = np.where(
        expected_letters.any(axis=1),
        expected_letters.argmax(axis=1),
        model.priors.argmax(),
    )

    language_names = pa.array([*model.languages, UNDETERMINED])
    spans = to_struct_array(
        lang=language_names.take(labels),
        start=words.code_points(text_indices, words.starts[starts]),
        end=words.code_points(text_indices, words.ends[ends - 1]),
    )
    return to_struct_array(
        lang=language_names.take(
            np.where(total_letters > 0, dominant_labels, len(model.languages))
        ),
        score=np.minimum(
            expected_letters.max(axis=1) / np.maximum(total_letters, 1), 1.0
        ),
        spans=to_list_array(
            spans, lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        ),
    )
