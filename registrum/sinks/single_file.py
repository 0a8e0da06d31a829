"""Write a single CSV or Parquet file in parallel.

Spark writes the rows as ordinary part files, whose sizes determine their offsets in the output.
On a mounted file system, each task then copies one chunk of the output. A file system such as HDFS
concatenates the part files natively, deleting the originals. No rows are shuffled, and the driver
reads only file sizes and Parquet footers.
"""

import logging
import os
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from registrum import filesystem
from registrum.workspace import has_scratch, new_scratch_path, temporary_folder

log = logging.getLogger(__name__)

# Bytes copied per task. Chunks are aligned to this size, so no two tasks share a disk block.
STRETCH_BYTES = 32 * 1024**2

# Suppress the checksum file and the _SUCCESS marker while the output file is incomplete.
_STAGING_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_PARQUET_MAGIC = b"PAR1"

# A byte range in a part file: (path, start offset, length).
FileRange = tuple[Path, int, int]


def can_write_in_parallel(spark: SparkSession, folder: str) -> bool:
    """Check if tasks can write to one file concurrently, which HDFS and object stores disallow."""
    return bool(
        filesystem.mounted_path(spark, folder)
        and filesystem.mounted_path(spark, new_scratch_path(spark, "parts"))
    )


def write_in_parallel(
    df: DataFrame,
    folder: str,
    format: str,
    parts_folder: str | None = None,
    **options: str | bool,
) -> None:
    """Overwrite ``folder`` with ``df`` as a single file, hidden from readers until it is complete.

    ``parts_folder`` is a folder to which ``df`` was just written with the same format and options.
    Its part files are copied and left intact, which avoids reading and encoding the rows again.
    """
    spark = df.sparkSession
    folder = filesystem.resolve_path(spark, folder)
    with temporary_folder(spark, "parts") as scratch:
        parts = reused_parts = _list_reusable_parts(spark, parts_folder, format)
        if not reused_parts:
            df.write.save(scratch, format, **{**options, "header": False})
            parts = sorted(filesystem.mounted_path(spark, scratch).glob("part-*"))

        # An empty write overwrites the folder and creates the file, including any CSV header.
        df.limit(0).write.save(
            folder, format, "overwrite", **options, **_STAGING_WRITE_OPTIONS
        )
        (file,) = filesystem.mounted_path(spark, folder).glob("part-*")
        staging_file = file.rename(file.with_name(f"_{file.name}"))

        if format == "parquet":
            header_size, (byte_ranges, footer) = len(
                _PARQUET_MAGIC
            ), _plan_row_group_merge(spark, parts)
        else:
            header_size, footer = staging_file.stat().st_size, b""
            data_offset = header_size if reused_parts else 0
            byte_ranges = [
                (part, data_offset, part.stat().st_size - data_offset) for part in parts
            ]
        _fill(spark, staging_file, header_size, byte_ranges, footer)
        staging_file.rename(file)
    filesystem.touch(spark, f"{folder}/_SUCCESS")


def write_concatenated(
    df: DataFrame, folder: str, format: str, **options: str | bool
) -> bool:
    """Write a single file like ``write_in_parallel``, using native file system concatenation.

    Scratch space must be on the same file system. Returns whether the file was written; if not,
    the caller still has to overwrite the folder.
    """
    spark = df.sparkSession
    if not has_scratch(spark):
        return False
    if not filesystem.can_concatenate(spark, folder, new_scratch_path(spark, "parts")):
        return False
    with temporary_folder(spark, "parts") as scratch:
        # Resolve the paths first: a mount table supports neither concat nor moves across links.
        folder, scratch = (
            filesystem.resolve_path(spark, path) for path in (folder, scratch)
        )
        df.write.save(scratch, format, **{**options, "header": False})

        df.limit(0).write.save(
            folder, format, "overwrite", **options, **_STAGING_WRITE_OPTIONS
        )
        ((file, header_size),) = filesystem.file_sizes(spark, folder, "part-").items()
        header_path, footer_path, merged_path = (
            f"{scratch}/{name}" for name in ("head", "tail", "whole")
        )
        try:
            filesystem.move(spark, file, header_path)
            part_sizes = {
                header_path: header_size,
                **filesystem.file_sizes(spark, scratch, "part-"),
            }
            footer = (
                _build_concatenated_footer(spark, part_sizes)
                if format == "parquet"
                else b""
            )
            filesystem.write_bytes(spark, footer_path, footer)
            filesystem.concatenate(spark, [*part_sizes, footer_path], merged_path)
            filesystem.move(spark, merged_path, file)
        except (OSError, Py4JJavaError, PySparkException) as error:
            # HDFS cannot concatenate files in an encryption zone or move files into one.
            log.warning("The store did not join the parts of %s: %s", folder, error)
            return False
    filesystem.touch(spark, f"{folder}/_SUCCESS")
    return True


def _list_reusable_parts(
    spark: SparkSession, folder: str | None, format: str
) -> list[Path]:
    """List a mounted folder's part files, or none if file-level compression covers their headers."""
    mounted_folder = folder and filesystem.mounted_path(spark, folder)
    parts = sorted(mounted_folder.glob("part-*")) if mounted_folder else []
    return parts if all(part.suffix == f".{format}" for part in parts) else []


def _fill(
    spark: SparkSession, file: Path, head: int, pieces: list[FileRange], tail: bytes
) -> None:
    """Write the byte ranges in ``pieces``, then ``tail``, after the file's first ``head`` bytes.

    Task retries are idempotent: they write the same bytes at the same offsets.
    """
    chunks, offset = defaultdict(list), head
    for part, start, length in pieces:
        while length:
            copy_size = min(length, STRETCH_BYTES - offset % STRETCH_BYTES)
            chunks[offset // STRETCH_BYTES].append((offset, (part, start, copy_size)))
            offset = offset + copy_size
            start = start + copy_size
            length = length - copy_size

    def copy_chunk(chunk: list[tuple[int, FileRange]]) -> None:
        with open(file, "r+b") as target:
            for target_offset, byte_range in chunk:
                target.seek(target_offset)
                target.write(_read(*byte_range))
            target.flush()
            os.fsync(target.fileno())

    with open(file, "r+b") as target:
        target.seek(offset)
        target.write(tail)
        target.truncate()
    if chunks:
        spark.sparkContext.parallelize(list(chunks.values()), len(chunks)).foreach(
            copy_chunk
        )


def _read(part: Path, start: int, length: int) -> bytes:
    with open(part, "rb") as source:
        source.seek(start)
        content = source.read(length)
    if len(content) < length:
        raise OSError(f"{part} ends before byte {start + length}.")
    return content


def _plan_row_group_merge(
    spark: SparkSession, parts: list[Path]
) -> tuple[list[FileRange], bytes]:
    """Return the byte ranges of the parts' row groups and the footer for the merged Parquet file."""
    byte_ranges = []
    footers = []
    offset = len(_PARQUET_MAGIC)
    for part in parts:
        footers.append(_read_footer(spark, partial(_read, part), part.stat().st_size))
        for group in _get_row_groups(footers[-1]):
            start = group.getFile_offset()
            length = group.getTotal_compressed_size()
            _move(group, offset - start)
            byte_ranges.append((part, start, length))
            offset += length
    return byte_ranges, _serialize_merged_footer(spark, footers)


def _build_concatenated_footer(spark: SparkSession, parts: dict[str, int]) -> bytes:
    """Build the footer for concatenated Parquet part files. Readers skip the embedded footers."""
    footers, offset = [], 0
    for part, size in parts.items():
        footers.append(
            _read_footer(spark, partial(filesystem.read_bytes, spark, part), size)
        )
        for group in _get_row_groups(footers[-1]):
            _move(group, offset)
        offset += size
    return _serialize_merged_footer(spark, footers)


def _read_footer(
    spark: SparkSession, read: Callable[[int, int], bytes], file_size: int
):
    # A Parquet file ends with the footer, a four-byte footer length and the magic bytes.
    footer_end = file_size - 4 - len(_PARQUET_MAGIC)
    footer_size = int.from_bytes(read(footer_end, 4), "little")
    stream = spark._jvm.java.io.ByteArrayInputStream(
        read(footer_end - footer_size, footer_size)
    )
    return spark._jvm.org.apache.parquet.format.Util.readFileMetaData(stream)


def _get_row_groups(footer) -> list:
    return list(map(footer.getRow_groups().get, range(footer.getRow_groupsSize())))


def _serialize_merged_footer(spark: SparkSession, footers: list) -> bytes:
    row_groups = [group for footer in footers for group in _get_row_groups(footer)]
    row_count = sum(footer.getNum_rows() for footer in footers)

    # All part files share a schema, so the last footer can be reused for the merged file.
    merged_footer = footers[-1].setRow_groups(row_groups).setNum_rows(row_count)
    stream = spark._jvm.java.io.ByteArrayOutputStream()
    spark._jvm.org.apache.parquet.format.Util.writeFileMetaData(merged_footer, stream)
    footer_bytes = bytes(stream.toByteArray())
    return footer_bytes + len(footer_bytes).to_bytes(4, "little") + _PARQUET_MAGIC


def _move(group, offset_delta: int) -> None:
    """Shift a row group's offsets. Keep its statistics; drop optional indexes stored outside it."""
    group.setFile_offset(group.getFile_offset() + offset_delta)
    group.unsetOrdinal()
    for chunk in map(group.getColumns().get, range(group.getColumnsSize())):
        metadata = chunk.getMeta_data()
        metadata.setData_page_offset(metadata.getData_page_offset() + offset_delta)
        if dictionary_offset := metadata.getDictionary_page_offset():
            metadata.setDictionary_page_offset(dictionary_offset + offset_delta)
        if metadata.isSetBloom_filter_offset():
            metadata.unsetBloom_filter_offset()
            metadata.unsetBloom_filter_length()
        chunk.unsetColumn_index_offset()
        chunk.unsetColumn_index_length()
        chunk.unsetOffset_index_offset()
        chunk.unsetOffset_index_length()
