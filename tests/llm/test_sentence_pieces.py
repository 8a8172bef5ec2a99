import random
import re
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
    sorted_tuples,
    generate_text,
    read_sample_rows,
)
from tests.support import require_data_folder
from wickline.llm import queries
from wickline.llm.piece_model import PieceModel
from wickline.llm.sentence_pieces import decode_pieces, encode_pieces
from wickline.llm.texts import flatten_list_array
from wickline.llm.varints import decode_varints, encode_varints


@pytest.fixture(scope="module")
def model(spark):
    return queries.load_piece_model(spark)


def reference_rows(model, rows):
    processor = SentencePieceProcessor(model_proto=model.definition)
    return sorted_tuples(
        (doc_id, processor.encode(text or "")) for doc_id, text in rows
    )


def build_unigram_proto(scores):
    """Serialize a unigram model, encoding each piece's text, score and type as a protobuf message."""
    model_proto = b""
    for piece, score, piece_type in [
        ("<unk>", 0.0, 2),
        *((*item, 1) for item in scores.items()),
    ]:
        text = piece.encode()
        message = struct.pack(
            f"<BB{len(text)}sBfBB", 0x0A, len(text), text, 0x15, score, 0x18, piece_type
        )
        model_proto += bytes([0x0A, len(message)]) + message
    return model_proto


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500, 0])
def test_bpe_ids_match_sentencepiece(spark, model, broadcast_bytes):
    rng = random.Random(1)
    pieces = model.pieces["piece"].to_pylist()
    texts = [
        *("".join(rng.choices(pieces, k=8)) for _ in range(700)),
        *("".join(rng.choices(pieces[:600], k=12)) for _ in range(700)),
        *(character * size + "x" for character in " -=a*0" for size in range(70)),
        generate_text(1, 20_000, "de"),
        "\U0001f9ec༒ unknowncharacters",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded = encode_pieces(
        create_df(spark, rows), model, broadcast_bytes=broadcast_bytes
    )
    actual = decode_pieces(encoded, model).collect()
    assert sorted_tuples((row.doc_id, row.ids) for row in actual) == reference_rows(
        model, rows
    )
    assert all(
        row.decoded == (row.text or "") and row.word == "extra" for row in actual
    )


def test_unigram_ids_match_sentencepiece(spark):
    rng = random.Random(2)
    pieces = {
        *"▁abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=i % 4 + 1))
            for i in range(60)
        ),
    }
    model = PieceModel.of(
        build_unigram_proto({piece: -rng.uniform(1, 9) for piece in sorted(pieces)})
    )
    texts = [
        " ".join("".join(rng.sample("abcabＡxy", 5)) for _ in range(4))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), (900, "  a   b "), (901, None)]
    assert not model.is_bpe
    actual = encode_pieces(create_df(spark, rows), model).select("doc_id", "ids")
    assert sorted_tuples(actual.collect()) == reference_rows(model, rows)


def test_very_long_words_round_trip(spark, model):
    docs = create_df(
        spark, [(1, "-" * 300_000), (2, "x" + "ре" * 50_000), (3, " " * 5000)]
    )
    assert [
        row.round_trip for row in queries.encode_with_round_trip(docs, model).collect()
    ] == [True] * 3


def test_long_texts_without_split_points_match_sentencepiece(spark, model):
    unigram = PieceModel.of(
        build_unigram_proto({"▁": -1.5, "a": -4.5, "aa": -5.25, "aaa": -5.5})
    )
    bpe_texts = [
        "-" * 5001,
        " " * 3000,
        "x" + "ре" * 2000,
        "the" * 1500,
        "é" * 900 + "\u07ff",
    ]
    for piece_model, texts in [
        (model, bpe_texts),
        (unigram, ["a" * 3000, "a" * 3075 + "b"]),
    ]:
        rows = [*enumerate(texts)]
        actual = encode_pieces(create_df(spark, rows), piece_model).select(
            "doc_id", "ids"
        )
        assert sorted_tuples(actual.collect()) == reference_rows(piece_model, rows)


def test_round_trip_check_detects_mismatch_without_text_in_final_shuffle(
    spark, model, capsys
):
    docs = spark.createDataFrame(
        [(1, "plain words"), (2, "a▁space mark"), (3, None)], DOCS_SCHEMA
    )
    encoded = queries.encode_with_round_trip(docs, model)
    encoded.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
    assert {row.doc_id: row.round_trip for row in encoded.collect()} == {
        1: True,
        2: False,
        3: True,
    }


def test_varints_round_trip_at_every_width():
    values = [
        0,
        *((1 << bits) + delta for bits in range(1, 63) for delta in (-1, 0)),
        2**63 - 1,
    ]
    data, offsets = flatten_list_array(encode_varints(np.array(values)))
    assert np.diff(offsets).tolist() == [
        max(-(-n.bit_length() // 7), 1) for n in values
    ]
    segments = [0, 0, 3, 50, 50, len(values)]
    decoded, decoded_segments = decode_varints(data, offsets[segments])
    assert (decoded.tolist(), decoded_segments.tolist()) == (values, segments)


def test_decodes_null_special_and_invalid_ids(spark, model):
    token_id = SentencePieceProcessor(model_proto=model.definition).piece_to_id("▁the")
    rows = [
        (0, None),
        (1, []),
        (2, [1, token_id, token_id, 2]),
        (3, [token_id, -1, None, 10**6]),
        (4, [3 + 0xC3]),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "n int, ids array<int>"), model
    ).collect()
    assert [row.decoded for row in decoded] == [
        "",
        "",
        "the the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_query_on_sample_data(spark, model):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    actual = queries.sentence_pieces(spark, require_data_folder("sf0.01")).collect()
    assert sorted_tuples(row[:2] for row in actual) == reference_rows(model, rows)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)
