"""Convert Arrow batches of texts into hashed words, characters and windows."""

import hashlib
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registrum.llm.support.arrays import Ragged, mix64, sizes_to_offsets, run_start_mask

# Bytes of text a task processes at a time, to keep its arrays small. A text is never split.
CHUNK_BYTES = 1 << 19

_SPACE = ord(" ")
_RADIX = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str, *, lower: bool) -> bytes:
    """Build a byte translation table mapping ``separators`` to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


WHITESPACE_TRANSLATION = build_translation_table(string.whitespace, lower=False)
LOWERCASE_WHITESPACE_TRANSLATION = build_translation_table(
    string.whitespace, lower=True
)


@dataclass(frozen=True)
class Words:
    """Word hashes grouped by text, with word and text offsets into the concatenated bytes."""

    hashes: Ragged
    joined: bytes
    starts: np.ndarray
    text_starts: np.ndarray


def chunk_bounds(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that each cover about ``chunk_bytes`` bytes of text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(lengths)[:-1] // chunk_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from (
            batch[bounds] for bounds in chunk_bounds(batch["text"], chunk_bytes)
        )


def iter_text_chunks(
    arrays: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into chunks, as ``iter_batch_chunks`` does for record batches."""
    for texts in arrays:
        yield from (texts[bounds] for bounds in chunk_bounds(texts, chunk_bytes))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into hashed words using a table from ``build_translation_table``."""
    raw_texts = as_bytes(texts)
    joined = b" ".join([b"", *raw_texts, b" " * 8])
    normalized = joined.translate(translation_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    text_starts = sizes_to_offsets([len(text) + 1 for text in raw_texts]) + 1
    hashes = _hash_words(normalized, starts, ends - starts)
    return Words(
        Ragged(hashes, np.searchsorted(starts, text_starts)),
        joined,
        starts,
        text_starts,
    )


def characters(texts: pa.Array) -> Ragged:
    """Return the code points of each text, incremented by one so that none is zero."""
    strings = as_strings(texts)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return Ragged.of_sizes(
        np.add(code_points, 1, dtype=np.uint64), list(map(len, strings))
    )


def hash_windows(
    symbols: np.ndarray, starts: np.ndarray, width: int, radix: int = _RADIX
) -> np.ndarray:
    """Hash ``width`` symbols from each start offset. Each odd ``radix`` gives different hashes."""
    hashes = symbols[starts]
    for offset in range(1, width):
        hashes *= radix
        hashes += symbols[offset:][starts]
    return mix64(hashes)


def hash_shingles(symbols: Ragged, width: int) -> Ragged:
    """Hash each row's shingles of ``width`` consecutive symbols. A shorter row is one shingle."""
    values, sizes = symbols.values, symbols.sizes
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    if padding.any():
        values = np.insert(values, np.repeat(symbols.offsets[1:], padding), 0)
        sizes = sizes + padding
    count = max(len(values) - width + 1, 0)
    hashes = values[:count].copy()
    for offset in range(1, width):
        hashes *= _RADIX
        hashes += values[offset : offset + count]

    within_row = np.ones(len(values), bool)
    within_row[np.cumsum(sizes)[sizes > 0, None] - np.arange(1, width)] = False
    return Ragged.of_sizes(
        mix64(hashes[within_row[:count]]), np.maximum(sizes - width + 1, 0)
    )


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte steps. The rare long words are hashed individually."""
    blocks = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    first_block = blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.view(np.uint64) * _RADIX)
    active, offset = np.flatnonzero(lengths > 8), 8
    while len(active) and offset < _LONG_WORD_BYTES:
        remaining = lengths[active] - offset
        next_block = (
            blocks[starts[active] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ next_block)
        active, offset = active[remaining > 8], offset + 8
    for i in active:
        digest = hashlib.blake2b(
            text[starts[i] : starts[i] + lengths[i]], digest_size=8
        )
        hashes[i] = int.from_bytes(digest.digest())
    return hashes
