"""Test encoding against the SentencePiece library and decoding against the original text."""

import random
import struct

import pytest
import sentencepiece

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    read_table_rows,
)
from tests.support import frame
from vitalstream.llm.jobs import ENCODING_TOKENIZER, encoded_documents
from vitalstream.llm.piece_encoding import decode_documents, encode_documents
from vitalstream.llm.piece_model import PieceModel
from vitalstream.llm.tokenizer_files import tokenizer_path


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_path(ENCODING_TOKENIZER))


def assert_encoding_matches_sentencepiece(spark, model, rows, **options):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = encode_documents(documents(spark, rows), model, **options)
    actual_df = decode_documents(encoded_df, model).select(
        "doc_id", "token_ids", "text"
    )
    expected = [
        (doc_id, processor.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]
    assert in_order(actual_df) == in_order(expected)


def build_unigram_model_file(
    scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Serialize a synthetic unigram model by encoding its protobuf fields directly."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    normal_pieces = [encode_piece(text, score, 1) for text, score in scores.items()]
    return b"".join(
        [
            *special_pieces,
            *normal_pieces,
            encode_field(2, bytes([0x18, 1, 0x98, 2, byte_fallback])),
            encode_field(3, b"\x20\x00"),
        ]
    )


def test_sample_documents_match_sentencepiece(spark, tiny_tables, model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    rows = read_table_rows(tiny_tables, "documents", "doc_id", "text")
    encoded = [(doc_id, processor.encode(text)) for doc_id, text in rows]
    expected = [
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encoded
    ]
    assert in_order(encoded_documents(spark, tiny_tables)) == in_order(expected)


def test_edge_cases_and_adversarial_merges_match_sentencepiece(spark, model):
    rng, pieces = random.Random(1), list(model.ids)
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, 31000])], k=60))
        for _ in range(400)
    ]
    repetitive_texts = [
        f"x{unit * length}y"
        for unit in (*" a-=.*\r", "ab", " \n")
        for length in range(1, 70)
    ]
    texts = [
        *random_texts,
        *repetitive_texts,
        "a▁b",
        "s" * 100_000,
        " " * 5000,
        "梦" * 300,
    ]
    assert_encoding_matches_sentencepiece(
        spark, model, [*EDGE_CASE_ROWS, *enumerate(texts, 10)], max_head_words=100
    )


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(2)
    text = "▁" + generate_text("pieces", 80).replace(" ", "▁")
    ngrams = sorted(
        {
            text[start : start + size]
            for start in range(len(text))
            for size in (1, 2, 3, 5)
        }
    )
    scores = {
        ngram: -rng.randrange(2**10, 2**14) / 2**10
        for ngram in ngrams
        if "▁" not in ngram[1:]
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model_file(scores))
    rows = [(seed, generate_text(seed, 30) + " Z?") for seed in range(40)]
    assert_encoding_matches_sentencepiece(
        spark, PieceModel.load(tmp_path / "unigram.model"), rows, max_head_words=0
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        build_unigram_model_file({"a": -1}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(tmp_path / "lossy.model")


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    word_id = model.ids[" the"]
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, 2, -1, 10**6, word_id]),
        (4, [model.first_byte_id + 0xFF]),
    ]
    decoded_df = decode_documents(
        frame(spark, "row int, token_ids array<int>", rows), model
    )
    assert dict(decoded_df.select("row", "text").collect()) == {
        1: None,
        2: "",
        3: "the the",
        4: "\ufffd",
    }


def test_empty_input_returns_no_rows(spark, model):
    assert encode_documents(documents(spark, []), model).collect() == []
