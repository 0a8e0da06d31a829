"""Find entries with duplicate hashes in very large datasets.

Signatures, bands and anchors outnumber documents by a factor of hundreds, and most are unique.
Shuffling them as Spark rows would cost several times their own size, so each task packs its
entries into one binary row per shard. The shard count scales with the input, which keeps the shard
size constant. The upper 32 bits of a hash select the shard, so only the lower 32 bits are shuffled.

Frequent hashes are salted to prevent skew. A task that detects one sends only its first entry to
the hash's own shard and distributes the rest evenly, flagged as known duplicates.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from registrum.llm.support.arrays import (
    mix64,
    run_start_mask,
    scale_hashes,
    stable_argsort,
)
from registrum.llm.support.texts import CHUNK_BYTES, iter_batch_chunks

Entries = dict[str, np.ndarray]

# Both limits keep arrays under 4 MB, the size at which NumPy requests new huge pages from the OS.
SHARD_ENTRIES = 300_000
PACKED_AT_ONCE = 380_000

# A hash is frequent if it occurs more than this many times in one packed batch. Its bucket size is
# then reported as FREQUENT_BUCKET_SIZE instead of an exact count.
FREQUENT = 8
FREQUENT_BUCKET_SIZE = 2**31 - 1

_PLAIN, _FIRST_OF_MANY, _KNOWN_REPEAT = range(3)


@dataclass(frozen=True)
class SharedEntries:
    """The entries of a shard that share their hash, sorted by hash and then by their fields."""

    fields: Entries
    bucket: np.ndarray
    bucket_size: np.ndarray
    bucket_start: np.ndarray
    is_first: np.ndarray

    def leaders(self, field: str) -> np.ndarray:
        """Label each entry with its bucket's minimum ``field``, or the bucket id if frequent."""
        min_values = self.fields[field][self.bucket_start]
        return np.where(
            self.bucket_size == FREQUENT_BUCKET_SIZE, self.bucket, min_values
        )


class Shards:
    """Packs entries with the given ``fields`` into enough shards for ``expected`` entries."""

    def __init__(self, fields: dict[str, type], expected: int):
        self.fields = fields
        self.count = expected // SHARD_ENTRIES + 1
        self.schema = ", ".join(["shard long", *(f"{name} binary" for name in fields)])

    def pack(self, hashes: np.ndarray, entries: Entries) -> pa.RecordBatch:
        """Partition the entries by ``hashes`` and return one row per non-empty shard."""
        shard = scale_hashes(hashes.view(np.uint64), self.count)
        order = stable_argsort(shard)
        shard = shard[order]
        starts = np.flatnonzero(run_start_mask(shard))
        columns = {"shard": shard[starts]}
        for name, dtype in self.fields.items():
            values = entries[name].astype(dtype, copy=False)[order]
            offsets = (np.append(starts, len(values)) * values.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.record_batch(columns)

    def apply(
        self,
        packed_df: DataFrame,
        func: Callable[[int, Entries], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed rows and call ``func`` with each shard's id and entries."""

        def process_shard(table: pa.Table) -> pa.Table:
            entries = {
                name: np.frombuffer(b"".join(table[name].to_numpy()), dtype)
                for name, dtype in self.fields.items()
            }
            return pa.Table.from_batches([func(table["shard"][0].as_py(), entries)])

        return packed_df.groupBy("shard").applyInArrow(process_shard, schema)


def find_shared_hashes(
    texts_df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    build_output: Callable[[SharedEntries], pa.RecordBatch],
    *,
    fields: dict[str, type],
    expected: int,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Extract entries and, for each shard, pass those that share a hash to ``build_output``.

    ``texts_df`` has a ``text`` column and its fingerprint ``key``; rows with equal keys count once.
    ``extract_entries`` returns an unsigned 64-bit ``hash`` and the ``fields``. About one entry in
    20,000 is a false positive caused by a collision in the lower 32 bits of the hash. A field named
    ``check`` prevents this, because it must match as well.
    """
    shards = Shards({"low": np.uint32, **fields, "state": np.uint8}, expected)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_batches = map(
            extract_entries,
            _deduplicate_sorted_batches(iter_batch_chunks(batches, chunk_bytes)),
        )
        for entries in _buffer_entries(entry_batches):
            state, salted_hashes = _salt_frequent_hashes(entries, list(fields))
            yield shards.pack(
                salted_hashes, {**entries, "low": entries["hash"], "state": state}
            )

    # Salting depends on row order. Sorting makes that order deterministic, so a task retried after
    # an executor loss sends the same entries to the same shards.
    packed_df = texts_df.sortWithinPartitions("key").mapInArrow(
        pack_partition, shards.schema
    )
    return shards.apply(
        packed_df,
        lambda *shard: build_output(_find_shared_entries(*shard, list(fields))),
        schema,
    )


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_key = None
    for batch in batches:
        keys = batch["key"].to_numpy()
        is_new_key = run_start_mask(keys)
        is_new_key[0], last_key = keys[0] != last_key, keys[-1]
        if is_new_key.any():
            yield batch if is_new_key.all() else batch.filter(is_new_key)


def _buffer_entries(entry_batches: Iterable[Entries]) -> Iterator[Entries]:
    buffer, count = [], 0
    for entries in entry_batches:
        buffer.append(entries)
        count += len(entries["hash"])
        if count >= PACKED_AT_ONCE:
            yield _concat_entries(buffer)
            buffer, count = [], 0
    if count:
        yield _concat_entries(buffer)


def _concat_entries(parts: list[Entries]) -> Entries:
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def _salt_frequent_hashes(
    entries: Entries, fields: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's state and sharding hash, salted for duplicates of a frequent hash."""
    hashes = entries["hash"]
    sorted_hashes = np.sort(hashes)
    frequent = sorted_hashes[FREQUENT:][
        sorted_hashes[FREQUENT:] == sorted_hashes[:-FREQUENT]
    ]
    indices = np.flatnonzero(pd.Index(hashes).isin(frequent[run_start_mask(frequent)]))
    indices, is_start = _sort_by_bucket(entries, indices, "hash", fields)

    state = np.full(len(hashes), _PLAIN, np.uint8)
    state[indices] = np.where(is_start, _FIRST_OF_MANY, _KNOWN_REPEAT)
    duplicates = indices[~is_start]
    salted_hashes = hashes.copy()
    salted_hashes[duplicates] = mix64(hashes[duplicates] + duplicates.view(np.uint64))
    return state, salted_hashes


def _find_shared_entries(
    shard: int, entries: Entries, fields: list[str]
) -> SharedEntries:
    order = stable_argsort(entries["low"])
    is_start = run_start_mask(entries["low"][order])
    is_singleton = (
        is_start & np.append(is_start[1:], True) & (entries["state"][order] == _PLAIN)
    )
    indices, is_start = _sort_by_bucket(entries, order[~is_singleton], "low", fields)

    bucket = np.cumsum(is_start) - 1
    state = entries["state"][indices]
    is_distinct = run_start_mask(bucket, *(entries[name][indices] for name in fields))
    sizes = np.bincount(bucket[is_distinct])
    sizes[bucket[state != _PLAIN]] = FREQUENT_BUCKET_SIZE
    is_shared = is_distinct & (sizes[bucket] > 1)
    indices, is_start, sizes = (
        indices[is_shared],
        is_start[is_shared],
        sizes[bucket[is_shared]],
    )
    # The entries of a frequent hash span many shards, so its bucket id excludes the shard.
    shard_prefix = np.where(sizes == FREQUENT_BUCKET_SIZE, 0, shard + 1).view(np.uint64)
    return SharedEntries(
        fields={name: entries[name][indices] for name in fields},
        bucket=mix64(shard_prefix << 32 | entries["low"][indices]).view(np.int64),
        bucket_size=sizes,
        bucket_start=np.flatnonzero(is_start)[np.cumsum(is_start) - 1],
        is_first=is_start & (state[is_shared] != _KNOWN_REPEAT),
    )


def _sort_by_bucket(
    entries: Entries, indices: np.ndarray, hash_field: str, fields: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``indices`` sorted by bucket and fields, and a mask of the bucket starts."""
    bucket_keys = [hash_field, *(name for name in fields if name == "check")]
    sort_keys = dict.fromkeys([*bucket_keys, *fields])
    indices = indices[
        np.lexsort([entries[name][indices] for name in reversed(sort_keys)])
    ]
    return indices, run_start_mask(*(entries[name][indices] for name in bucket_keys))
