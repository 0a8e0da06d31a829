"""Fixtures for the Spark session, sample registers, and large-scale code paths on small data."""

import os
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import SparkSession

from registrum import filesystem, workspace
from tests.registers import write_edge_case_register, write_register
from tests.scale import lower_size_thresholds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a function mapping a scale factor such as ``sf0.01`` to its sample directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a register with nulls, duplicates, conflicting records, invalid values and hot keys."""
    return write_edge_case_register(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_register(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def register_of(tmp_path_factory):
    """Return a factory that writes a register from per-table rows and returns its directory."""
    return lambda **tables: write_register(
        tmp_path_factory.mktemp("register"), **tables
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""

    @contextmanager
    def override_conf(key, value):
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        yield
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)

    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(override_conf(key, value))


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Force large-scale code paths on small inputs: salting, chunking and no broadcasts."""
    lower_size_thresholds(monkeypatch, configure)


@pytest.fixture
def joining_store(monkeypatch, configure):
    """Make the local filesystem simulate an unmounted store with native file concatenation."""
    configure("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    configure("fs.file.impl.disable.cache", "true")
    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)


@pytest.fixture
def linked_folder(monkeypatch, configure, tmp_path):
    """Mount ``tmp_path`` in ViewFS, place the scratch space under it, and return its URI."""
    mount_table = workspace.unique_name("cluster")
    configure(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    monkeypatch.setattr(
        workspace, "_shared_folder", lambda _: f"viewfs://{mount_table}/data/shared"
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_register(request, sample):
    """Parametrize over all test registers, using large-scale code paths for the edge-case one."""
    if request.param == "sample":
        return sample("sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
