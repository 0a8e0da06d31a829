"""Encode texts as byte-level BPE token ids, and decode ids back to text.

Each task pre-tokenizes its texts and runs the pieces through a finite-state transducer built
lazily from the merges. No shuffle is required.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from registrum.llm.support.arrays import Ragged, sizes_to_offsets
from registrum.llm.support.tables import text_or_empty, with_struct_fields
from registrum.llm.support.texts import as_strings, iter_text_chunks
from registrum.llm.support.transducer import BpeTransducer, Utf8Stream

# Pre-tokenization pattern of the public 50k vocabularies; each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

BYTES_AT_ONCE = 1 << 18
TOKENS_AT_ONCE = 1 << 16

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary, where each token's rank is both its id and its merge order."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if regex.match(self.pattern, "") or regex.compile(self.pattern).groups:
            raise ValueError(
                "A split pattern must neither capture groups nor match nothing."
            )

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load base64 tokens and ranks from a local file, by default in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text. Special tokens are treated as plain text.

    Rows are encoded independently, so null or duplicate ids and duplicate rows pass through
    unchanged. Null or empty text has no tokens. Ties between merges are resolved leftmost first.
    """
    vocab_broadcast = _broadcast_vocabulary(documents, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _get_cached_codec(vocab_broadcast).encode,
            iter_text_chunks(batches, BYTES_AT_ONCE),
        )

    return with_struct_fields(
        documents, struct(encode_udf(text_or_empty()).alias("token_ids"))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``token_ids``.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    vocab_broadcast = _broadcast_vocabulary(df, vocabulary)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_cached_codec(vocab_broadcast).decode, batches)

    return with_struct_fields(df, struct(decode_udf("token_ids").alias("decoded")))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF to avoid serializing the ids back to Python."""
    vocab_broadcast = _broadcast_vocabulary(documents, vocabulary)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_cached_codec(vocab_broadcast)
        for ids in map(codec.encode, iter_text_chunks(batches, BYTES_AT_ONCE)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    return with_struct_fields(documents, round_trip_udf(text_or_empty()))


class _Codec:
    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.split = regex.compile(pattern).findall
        self.transducer = BpeTransducer(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(rank, _REPLACEMENT) for rank in range(self.unknown + 1)
        ]
        self.tokens = np.array(tokens, object)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces_per_text = list(map(self.split, as_strings(texts)))
        pieces = pa.array(list(chain.from_iterable(pieces_per_text)), pa.large_string())
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(pieces) + 1)
        ids = self.transducer.encode(
            Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)
        )
        return Ragged(
            ids.values, ids.offsets[sizes_to_offsets(list(map(len, pieces_per_text)))]
        ).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        safe_ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        rows = np.split(
            safe_ids, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )[:-1]
        return pa.array(["".join(self._stream(row)) for row in rows], pa.string())

    def _stream(self, ids: np.ndarray) -> Iterator[str]:
        stream = Utf8Stream()
        for start in range(0, len(ids), TOKENS_AT_ONCE):
            yield stream.feed(
                b"".join(self.tokens[ids[start : start + TOKENS_AT_ONCE]].tolist())
            )
        yield stream.finish()


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    codec_config = {"ranks": vocabulary.ranks, "pattern": vocabulary.pattern}
    return df.sparkSession.sparkContext.broadcast(codec_config)


def _get_cached_codec(vocab_broadcast: Broadcast) -> _Codec:
    """Return the codec cached in the broadcast value, creating it on first use.

    Workers keep broadcast values between tasks, so transducer states already built are reused.
    """
    cache = vocab_broadcast.value
    if "codec" not in cache:
        cache["codec"] = _Codec(cache["ranks"], cache["pattern"])
    return cache["codec"]
