import os
import random
import struct

import pytest
import sentencepiece
from pyspark.sql.functions import col, transform

from pacelake.llm import queries
from pacelake.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SCORE_UNIT,
    encode,
    load_vocabulary,
    expand_alternative,
    decode_ids,
)
from pacelake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def enumerate_segmentations(text, vocabulary):
    """Yield (score, token IDs) for every possible segmentation of the text."""
    if not text:
        yield 0, ()
    for end in range(1, len(text) + 1):
        if (piece_id := vocabulary.ids.get(text[:end])) is not None:
            score, ids = vocabulary.scores[piece_id], (piece_id,)
        elif end == 1:
            score, ids = vocabulary.unknown_score, tuple(
                vocabulary.byte_ids[byte] for byte in text[0].encode()
            )
        else:
            continue
        yield from (
            (score + suffix_score, ids + suffix_ids)
            for suffix_score, suffix_ids in enumerate_segmentations(
                text[end:], vocabulary
            )
        )


def build_unigram_model(vocabulary):
    """Serialise the vocabulary's pieces and scores as a unigram model protobuf with byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *[encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)],
    ]
    for text, piece_id in vocabulary.ids.items():
        pieces.append(
            encode_piece(
                text.replace(" ", "▁"),
                vocabulary.scores[piece_id] / SCORE_UNIT,
                normal_type,
            )
        )
    byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


def with_all_ids(encoded_df):
    return encoded_df.withColumn(
        "others",
        transform(
            "alternatives",
            lambda alternative: expand_alternative(col("ids"), alternative),
        ),
    )


def test_n_best_segmentations_match_brute_force(spark, vocabulary):
    rng = random.Random(0)
    fragments = ["the", "re", "in", "g", " ", "  ", "é", "\n", "1", "𓀀", "▁", "да"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(300)]
    for doc_id, row in collect_by_id(
        with_all_ids(encode(documents(spark, texts), vocabulary, n_best=6))
    ).items():
        reference_scores = {
            ids: score / SCORE_UNIT
            for score, ids in enumerate_segmentations(" " + texts[doc_id], vocabulary)
        }
        paths = list(map(tuple, [row["ids"], *row["others"]]))
        actual_scores = [
            row["score"],
            *[alternative["score"] for alternative in row["alternatives"]],
        ]
        assert (
            actual_scores
            == [reference_scores[path] for path in paths]
            == sorted(reference_scores.values(), reverse=True)[:6]
        )
        assert len(set(paths)) == len(paths)


def test_all_job_segmentations_round_trip_through_sentencepiece_library(spark):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    results = collect_by_id(
        with_all_ids(queries.piece_encodings(spark, sample_dir("sf0.001")))
    )
    for doc_id, doc in collect_by_id(
        read_table(spark, sample_dir("sf0.001"), "documents")
    ).items():
        assert results[doc_id]["round_trip"]
        assert set(
            processor.decode([results[doc_id]["ids"], *results[doc_id]["others"]])
        ) == {doc["text"]}


def test_unigram_n_best_scores_match_sentencepiece_library(spark, vocabulary, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(build_unigram_model(vocabulary))
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    docs = read_table(spark, sample_dir("sf0.001"), "documents").collect()
    # SentencePiece accumulates scores in single precision, which is only exact for short texts.
    lines = [
        line for doc in docs for line in doc.text.split("\n") if 0 < len(line) < 200
    ]
    lines += ["there" * 60, " " * 500 + "and" + "-" * 300]
    for doc_id, row in collect_by_id(
        encode(documents(spark, lines), load_vocabulary(str(model_path)))
    ).items():
        expected = processor.nbest_encode(lines[doc_id], nbest_size=4)
        scores = [
            row["score"],
            *[alternative["score"] for alternative in row["alternatives"]],
        ]
        assert scores == [sum(processor.get_score(ids)) for ids in expected]
        assert row["ids"] == expected[0] or scores[0] == scores[1]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (6, " <s>▁\x00\r\n🏃 "), (7, "a" * 200_000)]
    encoded_df = encode(with_conflicting_columns(documents(spark, rows)), vocabulary)
    decoded_df = encoded_df.filter("round_trip").select(
        "doc_id", decode_ids(col("ids"), vocabulary)
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        documents(spark, [(doc_id, text or "") for doc_id, text in rows])
    )
    assert collect_sorted_rows(encode(documents(spark, [None]), vocabulary)) == [
        (0, 0, [], 0.0, [], True)
    ]


def test_decode_skips_null_control_and_out_of_range_ids_and_replaces_invalid_utf8(
    spark, vocabulary
):
    id_lists = [
        None,
        [],
        [1, None, -1, 10**6, vocabulary.ids[" the"], 2],
        [vocabulary.byte_ids[0xFF]],
    ]
    decoded_df = frame(spark, enumerate(id_lists), "n int, ids array<bigint>").select(
        "n", decode_ids(col("ids"), vocabulary)
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == ["", "", "the", "�"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).isEmpty()
