"""Deduplicate long substrings across a corpus using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every
remainder. Two copies of a passage therefore align on a cover position within one period, whatever
their relative offset. Hashing short anchors at only those positions finds every long match, and
the bulk of the text, which shares no anchor, is excluded from further comparison.

Each shared anchor is then extended left and right to all full windows it could represent. The
windows of all copies are compared as a group, so a passage with a million copies produces a million
entries and needs no pairwise comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from registrum.llm.support.arrays import Ragged, covered, run_start_mask
from registrum.llm.support.shared_hashes import (
    Entries,
    Shards,
    SharedEntries,
    find_shared_hashes,
)
from registrum.llm.support.tables import (
    document_key,
    detect_hot_keys,
    id_sort_key,
    hint_sort_merge_join,
    materialize_stage,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from registrum.llm.support.texts import (
    WHITESPACE_TRANSLATION,
    chunk_bounds,
    hash_windows,
    split_words,
)
from registrum.operators.joins import lookup_join

# Used only to size the shards. The actual word count is at most three times the estimate.
_BYTES_PER_WORD = 6

_CHECK_RADIX = 0xD6E8FEB86659FD93
_POSITION_FIELDS = {"key": np.int64, "start": np.int32}
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start int, end int>>"


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose differences cover every remainder. The default samples 4 of every 13 words."""

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        pairs = product(self.residues, repeat=2)
        if len({(a - b) % self.period for a, b in pairs}) < self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        is_residue = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        return is_residue[positions % self.period]


def dedup_substrings(
    documents_df: DataFrame,
    *,
    window: int = 20,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Deduplicate passages in ``text`` and add ``n_words``, ``n_removed`` and ``removed_spans``.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if it falls within ``window`` consecutive words that also start earlier,
    either in a document with a smaller id or in the same document. Windows are matched against the
    original input. Spans are word offsets with an exclusive end. Texts are searched in full,
    regardless of length.

    All rows are returned, with null text replaced by an empty string. Null ids sort last. Rows with
    the same id and text count as one document and get the same result. Rows that share only an id
    are ordered by a fingerprint of their text.
    """
    if window < cover.period:
        raise ValueError(
            f"A window of {window} words is shorter than the cover's period."
        )
    texts_df = documents_df.select(
        id_sort_key().alias("order"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    sizes_df = texts_df.select("key", octet_length("text").alias("bytes"))
    sizes = materialize_stage(sizes_df, "text-sizes", bytes=F.sum("bytes"))
    hot_keys = detect_hot_keys(sizes, "key")
    sizes.discard()

    word_count = (sizes.metrics["bytes"] or 0) // _BYTES_PER_WORD
    anchor_count = word_count * len(cover.residues) // cover.period
    candidate_spans_df = _find_candidate_spans(
        texts_df, window - cover.period + 1, cover, anchor_count
    )
    candidate_spans = materialize_stage(
        candidate_spans_df, "shared-anchors", windows=F.sum("covered")
    )
    candidates_df = lookup_join(
        texts_df, hint_sort_merge_join(candidate_spans), ["key"], skew_of=hot_keys
    )
    duplicate_spans = materialize_stage(
        _find_duplicate_spans(
            candidates_df, window, candidate_spans.metrics["windows"] or 0
        ),
        "repeats",
    )
    candidate_spans.discard()

    spans_col = unique_column_name(documents_df, "repeats")
    joined_df = with_lookup(
        documents_df,
        spans_col,
        document_key(),
        hint_sort_merge_join(duplicate_spans),
        hot_keys,
    )
    result = arrow_udf(_cut, _RESULT_SCHEMA)(
        text_or_empty(), col(spans_col).starts, col(spans_col).ends
    )
    return with_struct_fields(joined_df, result).drop(spans_col)


def _window_starts(
    words: Ragged, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index, its position, and whether a ``width``-word window fits there."""
    rows, positions = words.rows(), words.places()
    return rows, positions, positions + width <= words.sizes[rows]


def _find_candidate_spans(
    texts_df: DataFrame, width: int, cover: DifferenceCover, anchor_count: int
) -> DataFrame:
    """Return each document's spans of window starts within one period before a shared anchor."""

    def hash_anchors(batch: pa.RecordBatch) -> Entries:
        words = split_words(batch["text"], WHITESPACE_TRANSLATION).hashes
        rows, positions, in_bounds = _window_starts(words, width)
        anchor_starts = np.flatnonzero(in_bounds & cover.holds(positions))
        return {
            "hash": hash_windows(words.values, anchor_starts, width),
            "key": batch["key"].to_numpy()[rows[anchor_starts]],
            "start": positions[anchor_starts].astype(np.int32),
        }

    document_shards = Shards(_POSITION_FIELDS, anchor_count)
    packed_df = find_shared_hashes(
        texts_df.select("key", "text"),
        hash_anchors,
        lambda shared: document_shards.pack(shared.fields["key"], shared.fields),
        fields=_POSITION_FIELDS,
        expected=anchor_count,
        schema=document_shards.schema,
    )
    return _build_merged_spans(
        document_shards, packed_df, before=cover.period - 1, after=1
    )


def _find_duplicate_spans(
    candidates_df: DataFrame, window: int, window_count: int
) -> DataFrame:
    """Return each document's word spans covered by candidate windows that also occur earlier."""

    def hash_candidate_windows(batch: pa.RecordBatch) -> Entries:
        words = split_words(batch["text"], WHITESPACE_TRANSLATION).hashes
        rows, positions, in_bounds = _window_starts(words, window)
        starts, ends = (
            _to_global_positions(words, batch[name]) for name in ("starts", "ends")
        )
        window_starts = np.flatnonzero(
            in_bounds & covered(starts, ends, len(words.values))
        )
        return {
            "hash": hash_windows(words.values, window_starts, window),
            "check": hash_windows(
                words.values, window_starts, window, _CHECK_RADIX
            ).astype(np.uint32),
            **{
                name: batch[name].to_numpy()[rows[window_starts]]
                for name in ("order", "key")
            },
            "start": positions[window_starts].astype(np.int32),
        }

    def pack_duplicates(shared: SharedEntries) -> pa.RecordBatch:
        duplicates = {
            name: shared.fields[name][~shared.is_first] for name in _POSITION_FIELDS
        }
        return document_shards.pack(duplicates["key"], duplicates)

    document_shards = Shards(_POSITION_FIELDS, window_count)
    packed_df = find_shared_hashes(
        candidates_df,
        hash_candidate_windows,
        pack_duplicates,
        fields={"check": np.uint32, "order": np.int64, **_POSITION_FIELDS},
        expected=window_count,
        schema=document_shards.schema,
    )
    return _build_merged_spans(document_shards, packed_df, before=0, after=window)


def _build_merged_spans(
    document_shards: Shards, packed_df: DataFrame, *, before: int, after: int
) -> DataFrame:
    """Expand packed positions into spans and merge overlapping or adjacent spans per document."""

    def merge_spans(_: int, entries: Entries) -> pa.RecordBatch:
        order = np.lexsort([entries["start"], entries["key"]])
        keys = entries["key"][order]
        positions = entries["start"][order]
        is_span_start = run_start_mask(keys)
        is_span_start[1:] |= np.diff(positions) > before + after
        starts = np.maximum(positions[is_span_start] - before, 0)
        ends = positions[np.append(is_span_start[1:], True)] + after
        document_starts = np.flatnonzero(run_start_mask(keys[is_span_start]))
        offsets = np.append(document_starts, len(starts))
        return pa.record_batch(
            {
                "key": keys[is_span_start][document_starts],
                "starts": Ragged(starts, offsets).to_lists(),
                "ends": Ragged(ends, offsets).to_lists(),
                "covered": np.add.reduceat(
                    ends - starts, document_starts, dtype=np.int64
                ),
            }
        )

    schema = "key long, starts array<int>, ends array<int>, covered long"
    return document_shards.apply(packed_df, merge_spans, schema)


def _to_global_positions(words: Ragged, positions: pa.Array) -> np.ndarray:
    """Convert per-text lists of word positions to indices into the flattened word array."""
    local_positions = Ragged.of_lists(positions)
    rows = local_positions.rows()
    return words.offsets[rows] + np.minimum(local_positions.values, words.sizes[rows])


def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in batches:
        for bounds in chunk_bounds(batch[0]):
            yield _remove_spans_from_chunk(*(column[bounds] for column in batch))


def _remove_spans_from_chunk(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.StructArray:
    words = split_words(texts, WHITESPACE_TRANSLATION)
    spans = Ragged.of_lists(starts)
    global_starts = _to_global_positions(words.hashes, starts)
    global_ends = _to_global_positions(words.hashes, ends)
    byte_offsets = np.append(words.starts, len(words.joined))
    text_ends = words.text_starts[1:] - 1
    byte_spans = np.minimum(
        byte_offsets[[global_starts, global_ends]], text_ends[spans.rows()]
    ).T

    deduped_texts = []
    for start, text_spans, stop in zip(
        words.text_starts, np.split(byte_spans, spans.offsets[1:-1]), text_ends
    ):
        boundaries = [start, *text_spans.ravel(), stop]
        deduped_texts.append(
            b"".join(
                words.joined[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
            )
        )

    span_structs = pa.StructArray.from_arrays(
        [starts.flatten(), ends.flatten()], ["start", "end"]
    )
    fields = {
        "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
        "n_words": words.hashes.sizes,
        "n_removed": np.bincount(
            spans.rows(), global_ends - global_starts, len(texts)
        ).astype(np.int64),
        "removed_spans": pa.ListArray.from_arrays(
            spans.offsets.astype(np.int32), span_structs
        ),
    }
    return pa.record_batch(fields).to_struct_array()
