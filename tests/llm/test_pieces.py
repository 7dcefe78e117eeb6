import random
import re
import struct

import pytest
from pyspark.sql.functions import concat, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    create_df_with_extra_columns,
    generate_text,
    read_rows,
)
from tillstream.llm.piece_lattice import segment_words
from tillstream.llm.piece_model import PieceModel
from tillstream.llm.pieces import decode_pieces, encode_pieces

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces\tand a tab\r\n",
    "<s> <0x41> </s> <unk>",
    "ﬁ 123 😀𠀀\x00\ufeff\ufffe\U0010ffff",
    "日本語には空白がありません。" * 50,
    "a" * 700,
    "ab" * 40_000,
    *[" " * count + "x" for count in range(2, 50)],
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


def build_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a unigram model without byte fallback by hand-encoding the SentencePiece protobuf."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_field = bytes([10, len(piece.encode())]) + piece.encode()
        body = (
            piece_field + b"\x15" + struct.pack("<f", score) + bytes([24, piece_type])
        )
        return bytes([10, len(body)]) + body

    model_proto = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*item, 1) for item in scores.items()
    )
    return PieceModel(SentencePieceProcessor(model_proto=model_proto))


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, data_root):
    rng, pieces = random.Random(1), list(model.scores)
    random_piece_texts = [
        "".join(rng.choices(pieces, k=40)).replace("▁", " ") for _ in range(150)
    ]
    random_char_texts = ["".join(rng.choices("ae -=.s", k=60)) for _ in range(150)]
    sample_texts = [
        row["text"] for row in read_rows(data_root / "sf0.001", "documents")[:60]
    ]
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + random_piece_texts + random_char_texts + sample_texts
        ),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]

    encoded_df = encode_pieces(
        create_df_with_extra_columns(spark, rows),
        model,
        common_bytes=20_000,
        decoded_as="at_once",
    )
    actual = encoded_df.withColumn("back", decode_pieces("token_ids", model)).collect()

    assert sorted(repr((row.doc_id, row.text)) for row in actual) == sorted(
        map(repr, rows)
    )
    assert_extra_columns_unchanged(actual)
    for row in actual:
        assert row.token_ids == model.processor.encode(row.text or ""), row.text
        assert row.back == row.at_once == (row.text or "")


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(2)
    pieces = {
        *"▁kalomirentus",
        *generate_text(3, 60).split(),
        *("▁" + word for word in generate_text(4, 60).split()),
    }
    model = build_unigram_model(
        {piece: -rng.randint(16, 200) / 16 for piece in sorted(pieces)}
    )
    texts = [generate_text(seed, 30) for seed in range(30)] + [
        "  spaces   collapse ",
        "ÿÿÿ kaÿ",
        "",
    ]
    for row in encode_pieces(
        create_df_with_extra_columns(spark, list(enumerate(texts))), model
    ).collect():
        assert row.token_ids == model.processor.encode(row.text), row.text


def test_decoding_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = model.processor.encode("Hello")
    truncated_utf8_id = model.byte_ids[0xE2]
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "Hello"),
        ([truncated_utf8_id], "\ufffd"),
    ]
    cases += [
        ([invalid_id], model.processor.decode([0])) for invalid_id in (None, -1, 10**6)
    ]
    decoded_df = create_df_with_extra_columns(
        spark, cases, "ids array<int>, text string"
    ).select(decode_pieces("ids", model), "text")
    assert all(actual == expected for actual, expected in decoded_df.collect())


def test_empty_input_returns_no_rows(spark, model):
    assert encode_pieces(create_df_with_extra_columns(spark, []), model).collect() == []


def test_segmentation_avoids_python_udfs_and_shuffles_only_words(spark, model):
    words_df = spark.range(50).select(concat(lit("word"), "id").alias("word"))
    plan = (
        segment_words(words_df, model)._jdf.queryExecution().executedPlan().toString()
    )
    assert "Python" not in plan and not re.search(
        r"hashpartitioning\(word.*ENSURE", plan
    )
