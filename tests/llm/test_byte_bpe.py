"""Test the BPE transducer against tiktoken and verify lossless encode/decode round trips."""

import codecs
import random

import numpy as np
import pytest

from registrum.llm import byte_bpe
from registrum.llm.byte_bpe import Vocabulary, decode, encode, round_trip
from registrum.llm.support import transducer
from registrum.llm.support.arrays import Ragged
from registrum.llm.support.transducer import BpeTransducer, Utf8Stream
from tests.crosscheck import assert_same_rows
from tests.llm.conftest import INTERNAL_COLUMN_NAMES
from tests.llm.corpora import numbered, random_words


def texts(vocabulary):
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    characters = "aab  \n\t\r'sSt1²é日本😀\x00\x1c\x85\xa0\u2028\u0301.-"
    return [
        *("".join(rng.choices(tokens, k=40)).replace(" ", "", 30) for _ in range(400)),
        *("".join(rng.choices(characters, k=size)) for size in range(300)),
        *(
            unit * repeats
            for unit in ("a", "ha", " ", ".", "0", "哈")
            for repeats in (7, 64, 20_001)
        ),
        *[" ".join(random_words(1, 40_000)), "<|endoftext|>", "", None],
    ]


def test_token_ids_match_tiktoken_and_round_trip(documents_of, vocabulary, library):
    rows = numbered(texts(vocabulary))
    rows += [rows[0], (None, "no id")]
    expected = [
        (doc_id, library.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(round_trip(documents_of(rows), vocabulary).drop("text"), expected)


def test_encode_then_decode_with_low_memory_limits(
    documents_of, vocabulary, with_clutter, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_STATES", 50)
    monkeypatch.setattr(byte_bpe, "BYTES_AT_ONCE", 2_000)
    monkeypatch.setattr(byte_bpe, "TOKENS_AT_ONCE", 1)
    docs_df = with_clutter(
        documents_of(numbered(texts(vocabulary)[350:450])).coalesce(1)
    )
    for row in decode(encode(docs_df, vocabulary), vocabulary).collect():
        assert row.decoded == row.text and all(
            row[name] == f"own {name}" for name in INTERNAL_COLUMN_NAMES
        )


@pytest.mark.parametrize("unit", [b"a", b"ha", b"the", b"."])
def test_lookahead_does_not_grow_with_the_input(vocabulary, unit):
    encoder = BpeTransducer(vocabulary.ranks)
    input_bytes = np.frombuffer(unit * 10_000, np.uint8)
    encoder.encode(Ragged.of_sizes(input_bytes, [len(input_bytes)]))
    assert encoder.lookahead < 50


def test_incremental_utf8_decoding_matches_one_shot_decoding():
    rng = random.Random(2)
    for _ in range(2_000):
        # Some of these byte sequences are deliberately invalid UTF-8.
        parts = rng.choices(
            [*map(str.encode, "aé日😀"), b"\x80", b"\xe6\x97", b"\xff"], k=6
        )
        data, stream = b"".join(parts), Utf8Stream()
        decoded = "".join(stream.feed(data[i : i + 1]) for i in range(len(data)))
        assert decoded + stream.finish() == codecs.decode(data, errors="replace")


def test_handles_invalid_token_ids_and_empty_tables(spark, documents_of, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    tokens_df = spark.createDataFrame(
        [(None,), ([-1, None, 10**6, lead_byte_id],)], "token_ids array<int>"
    )
    assert_same_rows(
        decode(tokens_df, vocabulary).select("decoded"), [("",), ("\ufffd" * 4,)]
    )
    assert round_trip(documents_of([]), vocabulary).count() == 0


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
