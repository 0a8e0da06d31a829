"""Remove exact and near-duplicate lines across a corpus.

MinHash signatures are computed over the character shingles of each distinct line. Lines that share
an LSH band are verified by exact Jaccard similarity, matches are grouped into connected components
by distributed union-find, and only the first occurrence in each component is kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    nvl,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from registrum.llm.support.arrays import Ragged, mix64, scale_hashes
from registrum.llm.support.linking import Jaccard, as_threshold, cluster_texts
from registrum.llm.support.shared_hashes import (
    Entries,
    SharedEntries,
    find_shared_hashes,
)
from registrum.llm.support.tables import (
    document_key,
    detect_hot_keys,
    id_sort_key,
    let,
    hint_sort_merge_join,
    materialize_stage,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from registrum.llm.support.texts import characters, hash_shingles, iter_text_chunks
from registrum.operators.joins import HotKeys, lookup_join
from registrum.workspace import Stored

# Each character needs several 8-byte values, so chunks are smaller than for word-level processing.
_CHUNK_BYTES = 1 << 16
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Banded one-permutation MinHash with optimal densification (Shrivastava, ICML 2017).

    Lines with similarity s collide with probability 1 - (1 - s^rows)^bands. With the defaults,
    that is 99.8% at s = 0.8 and 99.9999% at s = 0.9.
    """

    shingle_chars: int = 7
    bands: int = 16
    rows: int = 5

    def sets_of(self, lines: pa.Array) -> Ragged:
        chunks = map(characters, iter_text_chunks([lines], _CHUNK_BYTES))
        return Ragged.stacked(
            [hash_shingles(chunk, self.shingle_chars).as_sets() for chunk in chunks]
        )

    def band_hashes(self, lines: pa.Array, probe_order: np.ndarray) -> np.ndarray:
        """Compute one hash per line and band. Lines must be non-empty."""
        hashes = hash_shingles(characters(lines), self.shingle_chars)
        n_bins = self.bands * self.rows
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN, np.uint64)
        bin_offsets = np.repeat(np.arange(len(lines)) * n_bins, hashes.sizes)
        np.minimum.at(
            min_hashes, bin_offsets + scale_hashes(hashes.values, n_bins), hashes.values
        )
        signatures = _densify_bins(min_hashes, probe_order).reshape(
            len(lines), self.bands, self.rows
        )
        weights = (
            mix64(np.arange(1, n_bins + 1, dtype=np.uint64)).reshape(
                self.bands, self.rows
            )
            | 1
        )
        return mix64((signatures * weights).sum(axis=2))

    def donors(self) -> np.ndarray:
        """Return a fixed random probe order per bin; an empty bin copies the first non-empty one."""
        n_bins = self.bands * self.rows
        return (
            mix64(np.arange(n_bins * n_bins, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .argsort(axis=1)
        )


def dedup_lines(
    documents: DataFrame, *, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n`` and numbered from zero. Two lines are linked if their character
    shingle sets have a Jaccard similarity of at least ``threshold``; a line shorter than a shingle
    only matches exact duplicates. Each component keeps the line with the smallest ``doc_id`` and
    line number. Blank lines are always kept, and lines are never truncated for comparison.

    All rows are preserved; ``text`` is empty if it was null or all its lines were removed. Null ids
    sort last. Rows with the same id and text are treated as one document and get the same result;
    rows that share only an id are ordered by a hash of their text.
    """
    keyed_documents = documents.select(
        id_sort_key().alias("order"), document_key().alias("document"), "text"
    )
    # Fast path: the first byte identifies most non-blank lines without running the regex.
    lines = (
        keyed_documents.select(
            "order", "document", posexplode(_split_lines()).alias("line", "text")
        )
        .where((col("text") >= "!") | col("text").rlike(r"\S"))
        .withColumn("key", xxhash64("text"))
    )
    occurrences = materialize_stage(lines.drop("text"), "lines")
    texts = lines.select("key", "text")
    hot_keys = detect_hot_keys(occurrences, "key")
    similarity = Jaccard(minhash.sets_of, as_threshold(threshold))
    candidates = _generate_candidates(texts, occurrences.row_count, minhash)
    clusters = cluster_texts(candidates, texts, hot_keys, similarity, count_links=False)
    removals = _find_lines_to_remove(occurrences, clusters, hot_keys)
    hot_document_keys = detect_hot_keys(occurrences, "document")
    occurrences.discard()
    clusters.discard()

    temp_name = unique_column_name(documents, "removals")
    annotated = with_lookup(
        documents,
        temp_name,
        document_key(),
        hint_sort_merge_join(removals),
        hot_document_keys,
    )
    removed_indices = coalesce(col(temp_name).lines, array().cast("array<int>"))
    return with_struct_fields(
        annotated,
        let(
            _split_lines(), lambda doc_lines: _remove_lines(doc_lines, removed_indices)
        ),
    ).drop(temp_name)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return struct(
        array_join(transform(retained_indices, lambda index: lines[index]), "\n").alias(
            "text"
        ),
        when(text_or_empty() == "", 0)
        .otherwise(size(lines))
        .cast("long")
        .alias("n_lines"),
        removed_indices.alias("removed_lines"),
    )


def _densify_bins(min_hashes: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe order, in growing batches."""
    densified = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
    probe_start, n_bins = 0, len(probe_order)
    while len(empty_indices) and probe_start < n_bins:
        bin_indices = empty_indices % n_bins
        probe_end = 3 * probe_start + 2
        probed_hashes = min_hashes[
            (empty_indices - bin_indices)[:, None]
            + probe_order[bin_indices, probe_start:probe_end]
        ]
        densified[empty_indices] = probed_hashes[
            np.arange(len(empty_indices)), (probed_hashes != _EMPTY_BIN).argmax(axis=1)
        ]
        empty_indices = empty_indices[densified[empty_indices] == _EMPTY_BIN]
        probe_start = probe_end
    return densified


def _generate_candidates(
    texts: DataFrame, line_count: int, minhash: MinHash
) -> DataFrame:
    probe_order = minhash.donors()

    def build_entries(batch: pa.RecordBatch) -> Entries:
        keys = batch["key"].to_numpy().repeat(minhash.bands)
        return {
            "hash": minhash.band_hashes(batch["text"], probe_order).reshape(-1),
            "key": keys,
        }

    def to_record_batch(entries: SharedEntries) -> pa.RecordBatch:
        return pa.record_batch({"leader": entries.leaders("key"), **entries.fields})

    return find_shared_hashes(
        texts,
        build_entries,
        to_record_batch,
        fields={"key": np.int64},
        expected=line_count * minhash.bands,
        schema="leader long, key long",
        chunk_bytes=_CHUNK_BYTES,
    )


def _find_lines_to_remove(
    occurrences: Stored, clusters: Stored, hot_keys: HotKeys
) -> Stored:
    """Return, per ``document``, the ``lines`` that are not their component's first occurrence."""
    position = struct("order", "document", "line")
    line_stats = occurrences.frame.groupBy("key").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    duplicate_lines = materialize_stage(
        line_stats.join(clusters.frame, "key", "left")
        .where("n > 1 OR component IS NOT NULL")
        .select("key", "first", nvl("component", "key").alias("component")),
        "contested-lines",
    )
    representatives = duplicate_lines.frame.groupBy("component").agg(
        F.min("first").alias("winner")
    )
    hot_component_keys = detect_hot_keys(duplicate_lines, "component")
    representatives_by_key = lookup_join(
        duplicate_lines, representatives, ["component"], skew_of=hot_component_keys
    )
    annotated = lookup_join(
        occurrences,
        representatives_by_key.select("key", "winner"),
        ["key"],
        skew_of=hot_keys,
    )
    duplicates_by_document = annotated.where(position != col("winner")).groupBy(
        "document"
    )
    removals = materialize_stage(
        duplicates_by_document.agg(sort_array(collect_set("line")).alias("lines")),
        "removals",
    )
    duplicate_lines.discard()
    return removals
