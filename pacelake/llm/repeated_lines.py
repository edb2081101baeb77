"""Remove blocks of lines that already appear in an earlier document.

A *run* is the shortest window of adjacent lines that starts or ends at a given line and meets the minimum
block length: one long line or several short ones. Every common block is the union of the runs it contains.

Documents that share a rare run are overlap candidates. Each is paired only with the first document
containing that run, so there are fewer pairs than runs regardless of the number of copies. Each pair is
aligned with patience diff, and matching blocks are removed from the later document. Lines are shuffled
only as 64-bit hashes.

A frequent run (boilerplate such as a footer or menu) is no evidence of overlap and generates no candidate
pairs. It is removed directly from every document but the first. The same applies to multi-line runs, which
an alignment could split. The lines removed therefore do not depend on document frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from pacelake.functions.columns import record
from pacelake.llm.chunks import Columns, map_chunks
from pacelake.llm.corpus import DOC_KEY_COLUMNS, attach, select_keyed_texts
from pacelake.llm.patience import find_common_blocks
from pacelake.llm.ragged import (
    to_list_array,
    to_struct_array,
    hash_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from pacelake.operators.joins import HotKeys, join_salted
from pacelake.workspace import stage

_WHITESPACE = " \t\r\f\v"

_FINGERPRINTS_SCHEMA = (
    "doc_id long, text_hash long, lines array<struct<number: int, hash: long, length: int>>, "
    "runs array<struct<hash: long, numbers: array<int>>>"
)


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for overlap detection.

    A run is rare if it occurs in at most `rare_holders` documents. Common blocks shorter than
    `min_characters` are treated as coincidental and kept.
    """

    rare_holders: int = 32
    min_characters: int = 20


def delete_repeated_lines(
    docs: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Deduplicate blocks of lines across documents.

    Returns each row's `doc_id`, remaining `text`, zero-based `deleted_lines` and their `source_ids`.

    The document with the smaller id is considered earlier. Lines are compared after trimming whitespace.
    Every occurrence of a duplicate block is removed, regardless of position. Blank lines are ignored
    and kept, as are repeats that appear in no earlier document.

    Null text is treated as empty. Rows with a null id are left unchanged. Rows that share an id are not
    compared with each other, and duplicate rows get the same result. Empty input produces empty output.
    Texts are never truncated, and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    fingerprints = texts.filter(col("doc_id").isNotNull()).select(
        *DOC_KEY_COLUMNS, _fingerprint_lines(col("text")).alias("lines")
    )
    fingerprints = map_chunks(
        fingerprints.dropDuplicates(DOC_KEY_COLUMNS),
        lambda chunk: _with_runs(chunk, rule),
        _FINGERPRINTS_SCHEMA,
    )
    fingerprints = stage(fingerprints, "outlines")

    run_hashes = fingerprints.select(
        "doc_id", explode(array_distinct("runs.hash")).alias("hash")
    )
    run_stats = run_hashes.groupBy("hash").agg(
        count("*").alias("holders"), F.min("doc_id").alias("source")
    )
    runs = fingerprints.select(*DOC_KEY_COLUMNS, inline("runs"))
    duplicate_runs = join_salted(
        runs, run_stats.filter(col("holders") > 1), ["hash"]
    ).filter(col("source") < col("doc_id"))
    duplicate_runs = stage(duplicate_runs, "copied-runs")

    is_rare = col("holders") <= rule.rare_holders
    pairs = duplicate_runs.filter(is_rare).select(*DOC_KEY_COLUMNS, "source")
    sources = fingerprints.select(
        col("doc_id").alias("source"), col("lines.hash").alias("source_lines")
    )
    candidates = HotKeys(pairs, ["source"]).join(
        pairs.distinct().join(fingerprints.drop("runs"), DOC_KEY_COLUMNS), sources
    )
    schema = "doc_id long, text_hash long, source long, numbers array<int>"
    aligned_matches = map_chunks(
        candidates, lambda chunk: _find_repeated_lines(chunk, rule), schema
    )

    direct_matches = duplicate_runs.filter(~is_rare | (size("numbers") > 1)).select(
        *aligned_matches.columns
    )
    deletions = (
        direct_matches.union(aligned_matches)
        .withColumn("number", explode("numbers"))
        .groupBy(*DOC_KEY_COLUMNS)
    )
    deletions = deletions.agg(
        sort_array(collect_set("number")).alias("deleted_lines"),
        sort_array(collect_set("source")).alias("source_ids"),
    )
    annotated = attach(
        texts,
        deletions,
        DOC_KEY_COLUMNS,
        "left",
        4 * size("deleted_lines") + 8 * size("source_ids"),
    )
    return map_chunks(
        annotated,
        _delete_lines,
        "doc_id long, text string, deleted_lines array<int>, source_ids array<long>",
    )


def _fingerprint_lines(text: Column) -> Column:
    """Return the `number`, `hash` and `length` of each non-blank line."""

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        return record(number=line_number, hash=xxhash64(line), length=length(line))

    lines = transform(
        transform(split(text, "\n"), lambda line: btrim(line, lit(_WHITESPACE))),
        fingerprint_line,
    )
    return F.filter(lines, lambda line: line["length"] > 0)


def _with_runs(fingerprints: pa.RecordBatch, rule: OverlapRule) -> Columns:
    """Add a `runs` column with the `hash` and line `numbers` of each run in the document."""
    line_numbers, hashes, lengths = (
        field.to_numpy() for field in fingerprints["lines"].flatten().flatten()
    )
    offsets = lengths_to_offsets(fingerprints["lines"].value_lengths().to_numpy())
    char_offsets = lengths_to_offsets(lengths)
    line_idx = np.arange(len(line_numbers))
    row_idx = parent_indices(offsets)
    min_chars = max(rule.min_characters, 1)
    forward_ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    backward_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, side="right") - 1
    )
    # Emit a run only once if both the forward and backward searches find it.
    mask = np.column_stack(
        [
            forward_ends <= offsets[row_idx + 1],
            (backward_starts >= offsets[row_idx])
            & (forward_ends[backward_starts] != line_idx + 1),
        ]
    )
    starts = np.column_stack([line_idx, backward_starts])[mask]
    ends = np.column_stack([forward_ends, line_idx + 1])[mask]
    runs = to_struct_array(
        hash=hash_windows(hashes.view(np.uint64), starts, ends).view(np.int64),
        numbers=to_list_array(
            line_numbers[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        ),
    )
    columns = {name: fingerprints[name] for name in fingerprints.column_names}
    return columns | {
        "runs": to_list_array(runs, lengths_to_offsets(mask.sum(axis=1))[offsets])
    }


def _find_repeated_lines(pairs: pa.RecordBatch, rule: OverlapRule) -> Columns:
    """Return the later document's line numbers for blocks that match the source and meet the minimum length."""
    repeated_lines = []
    for doc_lines, source_lines in zip(pairs["lines"], pairs["source_lines"]):
        line_numbers, hashes, lengths = (
            field.to_numpy().tolist() for field in doc_lines.values.flatten()
        )
        blocks = find_common_blocks(source_lines.values.to_numpy().tolist(), hashes)
        long_blocks = [
            block
            for block in blocks
            if sum(lengths[block.start : block.stop]) >= rule.min_characters
        ]
        repeated_lines.append([line_numbers[i] for block in long_blocks for i in block])
    return {name: pairs[name] for name in (*DOC_KEY_COLUMNS, "source")} | {
        "numbers": repeated_lines
    }


def _delete_lines(chunk: pa.RecordBatch) -> Columns:
    columns = {
        name: [values or [] for values in chunk[name].to_pylist()]
        for name in ("deleted_lines", "source_ids")
    }
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    for row_idx, deleted_lines in enumerate(map(set, columns["deleted_lines"])):
        if deleted_lines:
            lines = texts[row_idx].split(b"\n")
            texts[row_idx] = b"\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in deleted_lines
            )
    return {"doc_id": chunk["doc_id"], "text": texts} | columns
