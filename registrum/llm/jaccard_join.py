"""An exact Jaccard self-join on word shingles with PartEnum signatures.

PartEnum (Arasu, Ganti and Kaushik, VLDB 2006) relies on similar sets of similar size differing in
few elements. For each size band, the shingle domain is hashed into partitions of three parts, and
a set emits a signature for each pair of parts. It takes two differences to change all signatures
of a partition, and each band has enough partitions to guarantee that two similar sets share a
signature.

Similar sets are in fact guaranteed to share many. Each set can therefore prune its most frequent
signatures, up to that surplus, which stops common boilerplate from generating candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    inline,
    lit,
    nvl,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from registrum.llm.support.arrays import (
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    scale_hashes,
)
from registrum.llm.support.linking import Jaccard, as_threshold, cluster_texts
from registrum.llm.support.shared_hashes import (
    Entries,
    SharedEntries,
    find_shared_hashes,
)
from registrum.llm.support.tables import (
    detect_hot_keys,
    id_sort_key,
    materialize_stage,
    text_or_empty,
    unique_column_name,
    with_lookup,
)
from registrum.llm.support.texts import (
    LOWERCASE_WHITESPACE_TRANSLATION,
    iter_batch_chunks,
    hash_shingles,
    split_words,
)
from registrum.operators.joins import lookup_join
from registrum.workspace import Stored

# Maximum set size in the first band. The limit doubles with each subsequent band.
FIRST_BAND_MAX_SIZE = 32

# Partitions per difference allowed in a band. Must exceed 0.5; the surplus allows pruning.
PARTITIONS_PER_DIFFERENCE = 0.75
EXTRA_PARTITIONS = 12

_PARTS_PER_PARTITION = 3
_PROFILE_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("doc_id", "key", "n_shingles", "n_signatures")
    ]
    + [StructField(name, ArrayType(LongType())) for name in ("bands", "spares")]
)


def find_jaccard_components(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two rows are linked if their shingle
    sets have a Jaccard similarity of at least ``threshold``, and ``component_id`` is the smallest
    id in the connected component. A text shorter than a shingle counts as one shingle; a null or
    blank text has no shingles and no links. Texts are never truncated.

    Rows are not deduplicated: duplicate rows are linked like any other copies, and rows that share
    an id are each compared by their own text. Null ids are ignored when choosing ``component_id``.
    Other columns are ignored.
    """
    scheme = PartEnum(shingle_words, as_threshold(threshold))
    components = _assign_components(documents, scheme, count_links=True)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each Jaccard component, preserving all columns.

    Exactly one row is kept on ties, and null ids sort last. Rows without words have no links and
    are always kept.
    """
    scheme = PartEnum(shingle_words, as_threshold(threshold))
    components = _assign_components(documents, scheme, count_links=False)
    document_key = xxhash64(id_sort_key(), "key").alias("document")
    near_duplicates = materialize_stage(
        components.where("n_links > 0").select(document_key, "stays"), "near-duplicates"
    )
    dedup_flags = near_duplicates.frame.groupBy("document", "stays").agg(
        (count("*") > 1).alias("repeated")
    )

    temp_name = unique_column_name(documents, "verdict")
    join_key = xxhash64(id_sort_key(), xxhash64(text_or_empty()))
    annotated = with_lookup(
        documents,
        temp_name,
        join_key,
        dedup_flags,
        detect_hot_keys(near_duplicates, "document"),
    )
    flags = col(temp_name)
    deduplicated = annotated.where(flags.isNull() | flags.stays & ~flags.repeated)
    if not dedup_flags.where("stays AND repeated").isEmpty():
        tied_rows = annotated.where(flags.stays & flags.repeated)
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["doc_id", "text"]))
    return deduplicated.drop(temp_name)


@dataclass(frozen=True)
class Signatures:
    """Signature hashes per (set, band) pair, and the number that can safely be pruned."""

    hashes: Ragged
    set_number: np.ndarray
    band: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a given shingle length and similarity threshold."""

    shingle_words: int
    threshold: Fraction

    def sets_of(self, texts: pa.Array) -> Ragged:
        return hash_shingles(
            split_words(texts, LOWERCASE_WHITESPACE_TRANSLATION).hashes,
            self.shingle_words,
        ).as_sets()

    def sign(self, sets: Ragged) -> Signatures:
        """Compute each set's signatures in every band that could hold a match of its size or more.

        A similar pair therefore collides in the band of its larger set. Empty subsets get no
        signature, since unrelated sets share them. In the rare case that the allowed differences
        could change all of a set's signatures, it also emits a band-level fallback signature; any
        similar set that shares none of its other signatures emits the same fallback.
        """
        nonempty_indices = np.flatnonzero(sets.sizes)
        max_match_sizes = (
            sets.sizes * self.threshold.denominator // self.threshold.numerator
        )
        first_bands = _get_size_band(sets.sizes[nonempty_indices])
        band_counts = (
            _get_size_band(max_match_sizes[nonempty_indices]) - first_bands + 1
        )
        set_indices = np.repeat(nonempty_indices, band_counts)
        bands = concat_ranges(first_bands, band_counts)

        sizes = sets.sizes[set_indices]
        band_max_sizes = FIRST_BAND_MAX_SIZE << bands
        max_differences = self._differences(
            sizes + np.minimum(max_match_sizes[set_indices], band_max_sizes)
        )
        base_partitions = (
            self._differences(2 * band_max_sizes) * PARTITIONS_PER_DIFFERENCE
        )
        partition_counts = base_partitions.astype(np.int64) + EXTRA_PARTITIONS

        salt = mix64(bands.view(np.uint64) + 1)
        elements = mix64(
            sets.values[concat_ranges(sets.offsets[set_indices], sizes)]
            ^ np.repeat(salt, sizes)
        )
        partition_offsets = sizes_to_offsets(partition_counts + 1)
        part_indices = scale_hashes(
            elements, np.repeat(partition_counts * _PARTS_PER_PARTITION, sizes)
        )
        part_hashes = np.zeros((partition_offsets[-1], _PARTS_PER_PARTITION), np.uint64)
        np.add.at(
            part_hashes.reshape(-1),
            part_indices
            + np.repeat(partition_offsets[:-1] * _PARTS_PER_PARTITION, sizes),
            elements,
        )

        subsets, min_differences = _enumerate_subsets(part_hashes)
        min_overlap = (
            np.diff(sizes_to_offsets(min_differences)[partition_offsets])
            - max_differences
        )
        # Each set has one extra partition reserved for the band-level fallback signature.
        subsets[partition_offsets[1:] - 1, 0] = np.where(min_overlap < 1, salt, 0)
        all_subsets = Ragged(
            subsets.reshape(-1), partition_offsets * _PARTS_PER_PARTITION
        )
        has_signature = all_subsets.values != 0
        hashes = Ragged.of_sizes(
            mix64(all_subsets.values[has_signature]), all_subsets.count(has_signature)
        )
        return Signatures(hashes, set_indices, bands, np.maximum(min_overlap - 1, 0))

    def _differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of this combined size."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return total_size * (denominator - numerator) // (denominator + numerator)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(FIRST_BAND_MAX_SIZE << np.arange(48), sizes)


def _enumerate_subsets(part_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each partition's part-pair hashes and the fewest differences that change them all."""
    subsets = np.stack(
        [left + right for left, right in combinations(part_hashes.T, 2)], axis=1
    )
    n_nonempty_parts = sum((part != 0).view(np.uint8) for part in part_hashes.T)
    # With only one non-empty part, two subsets are identical and the third is empty.
    single_part_indices = np.flatnonzero(n_nonempty_parts == 1)
    subsets[single_part_indices, 0] |= subsets[single_part_indices, 1]
    subsets[single_part_indices, 1:] = 0
    return subsets, np.minimum(n_nonempty_parts, 2)


def _assign_components(
    documents: DataFrame, scheme: PartEnum, *, count_links: bool
) -> DataFrame:
    """Compute the ``find_jaccard_components`` columns, text hash ``key`` and ``stays`` flag."""
    texts = documents.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("key"),
        text_or_empty().alias("text"),
    )
    profile = materialize_stage(
        _build_signature_profile(texts, scheme),
        "shingle-sets",
        signatures=F.sum("n_signatures"),
    )
    hot_keys = detect_hot_keys(profile, "key")
    texts = texts.drop("doc_id")
    similarity = Jaccard(scheme.sets_of, scheme.threshold)
    candidates = _generate_candidates(texts, profile, scheme)
    clusters = cluster_texts(
        candidates, texts, hot_keys, similarity, count_links=count_links
    )

    shingle_counts = profile.frame.select("doc_id", "key", "n_shingles")
    joined = lookup_join(
        shingle_counts, clusters.frame, ["key"], "left", skew_of=hot_keys
    )
    components = materialize_stage(
        joined.withColumn("component", nvl("component", "key")), "components"
    )
    profile.discard()
    clusters.discard()

    sort_key = struct(id_sort_key().alias("order"), "key", "doc_id")
    representatives = components.frame.groupBy("component").agg(
        F.min(sort_key).alias("first")
    )
    copy_counts = components.frame.groupBy("key").agg(count("*").alias("copies"))
    with_counts = lookup_join(components, copy_counts, ["key"], skew_of=hot_keys)
    has_words = col("n_shingles") > 0
    n_links = nvl("n_links", lit(0)) + col("copies") - 1
    return lookup_join(
        with_counts,
        representatives,
        ["component"],
        skew_of=detect_hot_keys(components, "component"),
    ).select(
        "doc_id",
        "key",
        "n_shingles",
        when(has_words, col("first.doc_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, n_links).otherwise(0).alias("n_links"),
        (sort_key == col("first")).alias("stays"),
    )


def _build_signature_profile(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Compute each row's shingle and signature counts, size bands and per-band pruning budget."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches):
            sets = scheme.sets_of(batch["text"])
            signatures = scheme.sign(sets)
            bands = Ragged.of_rows(signatures.band, signatures.set_number, len(batch))
            signature_counts = np.diff(signatures.hashes.offsets[bands.offsets])
            pruning_budgets = Ragged(signatures.spare, bands.offsets)
            metrics = [
                sets.sizes,
                signature_counts,
                bands.to_lists(),
                pruning_budgets.to_lists(),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["key"], *metrics], names=_PROFILE_SCHEMA.names
            )

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _generate_candidates(
    texts: DataFrame, profile: Stored, scheme: PartEnum
) -> DataFrame:
    """Bucket texts by shared signature, pruning each text's most frequent ones within its budget.

    All texts use the same signature ordering, so a similar pair always retains its rarest shared
    signature.
    """

    def build_entries(batch: pa.RecordBatch) -> Entries:
        signatures = scheme.sign(scheme.sets_of(batch["text"]))
        keys = batch["key"].to_numpy()[signatures.set_number]
        counts = signatures.hashes.sizes
        fields = {
            "key": keys.repeat(counts),
            "band": signatures.band.astype(np.int8).repeat(counts),
        }
        return {"hash": signatures.hashes.values, **fields}

    def to_record_batch(entries: SharedEntries) -> pa.RecordBatch:
        bucket_fields = {"size": entries.bucket_size, "bucket": entries.bucket}
        return pa.record_batch(
            {**entries.fields, **bucket_fields, "leader": entries.leaders("key")}
        )

    shared_signatures = find_shared_hashes(
        texts,
        build_entries,
        to_record_batch,
        fields={"key": np.int64, "band": np.int8},
        expected=profile.metrics["signatures"] or 0,
        schema="key long, band byte, size long, bucket long, leader long",
    )
    by_band = inline(arrays_zip(col("bands").cast("array<byte>"), "spares"))
    pruning_budgets = profile.frame.select(
        "key", by_band.alias("band", "spare")
    ).distinct()
    frequency_window = Window.partitionBy("key", "band").orderBy(desc("size"), "bucket")
    ranked = shared_signatures.withColumn("rank", row_number().over(frequency_window))
    return (
        ranked.join(pruning_budgets, ["key", "band"])
        .where("rank > spare")
        .select("leader", "key")
    )
