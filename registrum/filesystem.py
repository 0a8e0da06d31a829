"""File operations on any file system accessible to the Spark session."""

from contextlib import closing
from pathlib import Path, PurePosixPath

from pyspark.sql import SparkSession

_BUFFER_BYTES = 4096


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any file or directory matches a path or glob pattern."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(jvm_path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths matching a glob pattern."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().getName() for status in filesystem.globStatus(jvm_path) or ()
    ]


def file_sizes(spark: SparkSession, folder: str, prefix: str) -> dict[str, int]:
    """Return the sizes of files in ``folder`` whose names start with ``prefix``, sorted by path."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    sizes = {
        file.getPath().getName(): file.getLen()
        for file in filesystem.listStatus(jvm_path)
    }
    return {
        f"{folder}/{name}": sizes[name]
        for name in sorted(sizes)
        if name.startswith(prefix)
    }


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Check whether two paths are equal once qualified with the scheme and working directory."""

    def qualify(path: str) -> str:
        filesystem, jvm_path = hadoop_path(spark, path)
        return filesystem.makeQualified(jvm_path).toString()

    return qualify(one) == qualify(other)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve a path under a ``viewfs:`` mount point to its location on the target file system.

    The path need not exist. Any other path is returned unchanged, as are mount points themselves
    and paths with multiple targets.
    """
    filesystem, jvm_path = hadoop_path(spark, path)
    uri = filesystem.makeQualified(jvm_path).toUri()
    if uri.getScheme() != "viewfs":
        return path
    view_path = PurePosixPath(uri.getPath())
    mounts = {
        PurePosixPath(
            mount.getMountedOnPath().toString()
        ): mount.getTargetFileSystemURIs()
        for mount in filesystem.getMountPoints()
    }
    nearest_mount = next(
        (parent for parent in view_path.parents if parent in mounts), None
    )
    if view_path in mounts or not nearest_mount or len(mounts[nearest_mount]) != 1:
        return path
    target = spark._jvm.org.apache.hadoop.fs.Path(mounts[nearest_mount][0]).toString()
    return f"{target.rstrip('/')}/{view_path.relative_to(nearest_mount)}"


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local OS path, or None if the path does not resolve to a ``file:`` URI."""
    filesystem, jvm_path = hadoop_path(spark, resolve_path(spark, path))
    uri = filesystem.makeQualified(jvm_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directory, unless the file already exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.createNewFile(jvm_path)


def read_bytes(spark: SparkSession, path: str, start: int, length: int) -> bytes:
    """Read a small byte range from a file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.open(jvm_path)) as stream:
        stream.seek(start)
        return bytes(stream.readNBytes(length))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.create(jvm_path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within a file system. The target must not exist."""
    filesystem, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def can_concatenate(spark: SparkSession, one: str, other: str) -> bool:
    """Check whether both paths share a file system with native concat support, such as HDFS."""
    one = resolve_path(spark, one)
    other = resolve_path(spark, other)
    filesystem, jvm_path = hadoop_path(spark, one)
    same_filesystem = filesystem.getUri().equals(hadoop_path(spark, other)[0].getUri())
    return same_filesystem and filesystem.hasPathCapability(
        jvm_path, "fs.capability.paths.concat"
    )


def concatenate(spark: SparkSession, sources: list[str], target: str) -> None:
    """Natively concatenate files into a new file in the same directory. May delete the sources."""
    filesystem, jvm_path = hadoop_path(spark, target)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    # HDFS rejects a source that is empty or has a larger block size than the target.
    files = [filesystem.getFileStatus(path_class(source)) for source in sources]
    non_empty_paths = [file.getPath() for file in files if file.getLen()]
    block_size = max(file.getBlockSize() for file in files)
    filesystem.create(
        jvm_path, False, _BUFFER_BYTES, files[0].getReplication(), block_size
    ).close()
    if non_empty_paths:
        path_array = spark.sparkContext._gateway.new_array(
            path_class, len(non_empty_paths)
        )
        path_array[:] = non_empty_paths
        filesystem.concat(jvm_path, path_array)
