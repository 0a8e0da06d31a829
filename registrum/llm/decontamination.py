"""Find benchmark passages in training documents with suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every benchmark suffix. This finds the longest verbatim matches and their
positions without shuffling the corpus. The benchmark is broadcast in blocks of bounded size, with
one pass over the corpus per block.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    arrow_udf,
    col,
    flatten,
    greatest,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from registrum.llm.support.arrays import (
    Ragged,
    covered,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from registrum.llm.support.suffix_array import SENTINEL, SuffixArray
from registrum.llm.support.tables import (
    id_sort_key,
    materialize_stage,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from registrum.llm.support.texts import (
    iter_batch_chunks,
    split_words,
    iter_text_chunks,
    build_translation_table,
)

SHARD_BYTES = 1 << 20
BENCHMARK_BLOCK_BYTES = 1 << 23

_ALPHANUMERIC = string.ascii_letters + string.digits
_WORD_TRANSLATION = build_translation_table(
    "".join(set(map(chr, range(128))) - set(_ALPHANUMERIC)), lower=True
)
_CONTAMINATION_SCHEMA = (
    "n_words long, hit_spans array<struct<start int, end int>>, item_ids array<string>, "
    "longest_match struct<length int, start int>"
)
_MATCH_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, doc_start long"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``longest_match`` to each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is split into words on
    non-alphanumeric ASCII characters, with A-Z lower-cased. A hit is a span that matches at least
    ``window`` consecutive words of an item, or all of a shorter item. Positions are zero-based word
    offsets with exclusive ends. ``longest_match`` is the earliest match on ties, or null if there
    are no hits.

    Each row is searched in full and independently, so null ids, duplicate ids and duplicate rows
    are preserved. Null text is treated as empty. ``item_ids`` holds distinct ids as sorted strings;
    an item with a null id still produces hits but is not listed.
    """
    temp_name = unique_column_name(documents, "found")
    annotated = documents
    for block_index, block in enumerate(_broadcast_benchmark_blocks(benchmark)):
        search_result = _search_column(block, window)
        if block_index:
            annotated = materialize_stage(annotated, "contamination").frame
            search_result = _merge_search_results(col(temp_name), search_result)
        annotated = with_struct_fields(
            annotated, struct(search_result.alias(temp_name))
        )

    matches = col(temp_name)
    hit_positions = transform(
        matches["hit_spans"], lambda span: sequence(span["start"], span["end"] - 1)
    )
    result = struct(
        matches["n_words"].alias("n_words"),
        size(array_distinct(flatten(hit_positions))).cast("long").alias("n_hit"),
        sort_array(matches["hit_spans"]).alias("hit_spans"),
        sort_array(array_distinct(array_compact(matches["item_ids"]))).alias(
            "item_ids"
        ),
        matches["longest_match"].alias("longest_match"),
    )
    return with_struct_fields(annotated, result).drop(temp_name)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Return the rows with no benchmark hits, preserving the input columns."""
    nested = documents.select("text", struct("*").alias("document"))
    annotated = find_contamination(nested, benchmark, window=window)
    return annotated.where("n_hit = 0").select("document.*")


def find_longest_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the ``length`` and position of the longest corpus match for each item suffix.

    The suffix starts at word ``item_start``, and the match at word ``doc_start`` of ``doc_id``.
    Ties are broken by smallest id, then start. Suffixes whose first word is not in the corpus are
    omitted.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.sortWithinPartitions(id_sort_key())
    block_matches = (
        sorted_texts.mapInArrow(partial(_find_best_matches, block), _MATCH_SCHEMA)
        for block in _broadcast_benchmark_blocks(benchmark)
    )
    best_match = F.min(
        struct(-col("length"), id_sort_key(), "doc_start", "length", "doc_id")
    )
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .select("item_id", "item_start", "best.length", "best.doc_id", "best.doc_start")
    )


@dataclass(frozen=True)
class _Items:
    """A benchmark block encoded as integer word codes, with a sentinel after each item."""

    ids: pa.Array
    vocabulary: pd.Index
    codes: Ragged

    @classmethod
    def of(cls, block: Broadcast) -> "_Items":
        ids, texts = (column.combine_chunks() for column in block.value.columns)
        words = split_words(texts, _WORD_TRANSLATION).hashes
        vocabulary = pd.Index(words.values).unique()
        return cls(ids, vocabulary, _encode_words(words, vocabulary))

    def shard(self, texts: pa.Array) -> Ragged:
        """Encode texts with this vocabulary. Unknown words end a match, as a sentinel does."""
        return _encode_words(
            split_words(texts, _WORD_TRANSLATION).hashes, self.vocabulary
        )


def _encode_words(words: Ragged, vocabulary: pd.Index) -> Ragged:
    codes = vocabulary.get_indexer(words.values).astype(np.int32) + 1
    return Ragged.of_sizes(
        np.insert(codes, words.offsets[1:], SENTINEL), words.sizes + 1
    )


def _broadcast_benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Yield the deduplicated benchmark as one or more broadcasts of ~``BENCHMARK_BLOCK_BYTES``."""
    distinct_items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    items = materialize_stage(distinct_items, "benchmark")
    n_blocks = items.uncompressed_bytes // BENCHMARK_BLOCK_BYTES + 1
    for block_index in range(n_blocks):
        block = items.frame.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_index
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block.toArrow())
    items.discard()


def _search_column(block: Broadcast, window: int) -> Column:
    @arrow_udf(_CONTAMINATION_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _Items.of(block)
        for texts in iter_text_chunks(batches, SHARD_BYTES):
            yield _search_shard(items.shard(texts), items, window)

    return search(text_or_empty())


def _merge_search_results(left: Column, right: Column) -> Column:
    return struct(
        left["n_words"].alias("n_words"),
        *(
            array_union(left[name], right[name]).alias(name)
            for name in ("hit_spans", "item_ids")
        ),
        greatest(left["longest_match"], right["longest_match"]).alias("longest_match"),
    )


def _search_shard(shard: Ragged, items: _Items, window: int) -> pa.StructArray:
    suffix_array = SuffixArray(shard.values)
    position_to_doc = shard.rows()
    position_to_item = items.codes.rows()
    min_lengths = np.minimum(items.codes.sizes - 1, window)[position_to_item]
    match_lengths = np.zeros(len(shard.values), np.int32)
    doc_item_pairs = [np.zeros(0, np.int64)]
    for matches in suffix_array.search(items.codes.values):
        matches = matches.only(min_lengths[matches.suffixes] <= matches.length)
        positions, counts, phrase_ids = suffix_array.occurrences(matches)
        match_lengths[positions] = matches.length
        # Matches at the minimum length already identify all of an item's matching documents.
        if (at_min_length := min_lengths[matches.suffixes] == matches.length).any():
            docs_by_phrase = Ragged.of_sizes(
                position_to_doc[positions], counts
            ).as_sets()
            sizes = docs_by_phrase.sizes[phrase_ids[at_min_length]]
            doc_indices = docs_by_phrase.values[
                concat_ranges(docs_by_phrase.offsets[phrase_ids[at_min_length]], sizes)
            ]
            doc_item_pairs.append(
                doc_indices << 32
                | position_to_item[matches.suffixes[at_min_length]].repeat(sizes)
            )

    doc_item_pairs = np.unique(np.concatenate(doc_item_pairs))
    item_ids = Ragged.of_rows(
        items.ids.take(doc_item_pairs.astype(np.uint32)),
        doc_item_pairs >> 32,
        len(shard.sizes),
    )
    fields = {
        "n_words": shard.sizes - 1,
        "hit_spans": _compute_hit_spans(shard, position_to_doc, match_lengths),
        "item_ids": item_ids.to_lists(),
        "longest_match": _longest_match_per_document(
            shard, position_to_doc, match_lengths
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_hit_spans(
    shard: Ragged, position_to_doc: np.ndarray, match_lengths: np.ndarray
) -> pa.ListArray:
    starts = np.flatnonzero(match_lengths)
    hit_mask = covered(starts, starts + match_lengths[starts], len(match_lengths))
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False))
    doc_indices = position_to_doc[boundaries]
    word_offsets = (boundaries - shard.offsets[doc_indices]).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [word_offsets[0::2], word_offsets[1::2]], ["start", "end"]
    )
    return Ragged.of_rows(spans, doc_indices[0::2], len(shard.sizes)).to_lists()


def _longest_match_per_document(
    shard: Ragged, position_to_doc: np.ndarray, match_lengths: np.ndarray
) -> pa.Array:
    starts = np.flatnonzero(match_lengths)
    starts = starts[np.lexsort([-match_lengths[starts], position_to_doc[starts]])]
    best_starts = starts[run_start_mask(position_to_doc[starts])]
    doc_indices = position_to_doc[best_starts]
    longest = np.zeros((2, len(shard.sizes)), np.int32)
    longest[:, doc_indices] = (
        match_lengths[best_starts],
        best_starts - shard.offsets[doc_indices],
    )
    return pa.StructArray.from_arrays(
        longest, ["length", "start"], mask=pa.array(longest[0] == 0)
    )


def _find_best_matches(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each suffix's best match across a partition's shards. Input must be sorted by id."""
    items = _Items.of(block)
    length, doc_id, doc_start, is_null_id = np.zeros(
        (4, len(items.codes.values)), np.int64
    )
    for batch in iter_batch_chunks(batches, SHARD_BYTES):
        shard = items.shard(batch["text"])
        suffix_array = SuffixArray(shard.values)
        position_to_doc = shard.rows()
        for matches in suffix_array.search(items.codes.values):
            matches = matches.only(length[matches.suffixes] < matches.length)
            positions, counts, phrase_ids = suffix_array.occurrences(matches)
            first_positions = np.minimum.reduceat(
                positions, sizes_to_offsets(counts)[:-1]
            )[phrase_ids]
            ids = batch["doc_id"].take(position_to_doc[first_positions])
            length[matches.suffixes] = matches.length
            doc_id[matches.suffixes], is_null_id[matches.suffixes] = (
                ids.fill_null(0),
                ids.is_null(),
            )
            doc_start[matches.suffixes] = (
                first_positions - shard.offsets[position_to_doc[first_positions]]
            )
    columns = {
        "item_id": items.ids.take(items.codes.rows()),
        "item_start": items.codes.places(),
        "length": length,
        "doc_id": pa.array(doc_id, mask=is_null_id > 0),
        "doc_start": doc_start,
    }
    yield pa.record_batch(columns).filter(length > 0)
