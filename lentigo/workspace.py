"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so a job survives the loss of any executor.
"""

import atexit
import gc
import io
import itertools
import re
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark import RDD, SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

Materializer = Callable[[DataFrame], DataFrame]

_HANDLE_RELEASE_SECONDS = 1.5

_setup_lock = threading.RLock()
_applied_settings = weakref.WeakKeyDictionary()
_contexts_with_package = weakref.WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python ends.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if configured_dir and _applied_settings.get(context) != configured_dir:
            context.setCheckpointDir(configured_dir)
            _applied_settings[context] = configured_dir
        elif context.getCheckpointDir() is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="lentigo-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, truncating its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def delete_checkpoint(rdd: RDD | None) -> None:
    """Delete the files of a checkpoint that this run created and no longer needs."""
    if rdd is not None:
        file_system, path = _get_fs_and_path(rdd.context, rdd.getCheckpointFile())
        file_system.delete(path, True)


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared workspace."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_application_folder(spark: SparkSession, purpose: str) -> str:
    """Create a workspace directory for data backing a lazy result. It is deleted when the application exits."""
    folder = new_workspace_path(spark, purpose)
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path in the shared workspace and delete it when the context exits."""
    folder = new_workspace_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    The tables are deleted when the context exits. Unlike checkpoints, they support column pruning and give
    Spark size statistics.
    """
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:

        def materialize_as_parquet(df: DataFrame) -> DataFrame:
            location = f"{folder}/{next(table_ids)}"
            df.write.parquet(location, compression="zstd")
            return spark.read.schema(df.schema).parquet(location)

        yield materialize_as_parquet


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark's ContextCleaner frees unused shuffle files before its next periodic run.

    The cleaner runs when the JVM garbage-collects a finished step's plan. Py4J releases its references to JVM
    objects about once a second, so the JVM GC is requested after that delay, on a background thread.
    """

    def trigger_jvm_gc() -> None:
        with suppress(Py4JError):
            jvm_system.gc()

    jvm_system = spark._jvm.System
    gc.collect()
    timer = threading.Timer(_HANDLE_RELEASE_SECONDS, trigger_jvm_gc)
    timer.daemon = True
    timer.start()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can access."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def ensure_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Like ``list_names``, but return only names starting with ``prefix``. Filtering happens in the JVM."""
    file_system, pattern = _get_fs_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{folder}/{prefix}") + "*"
    )
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, with its scheme and absolute path."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_location(spark: SparkSession, location: str) -> tuple[str, str, str]:
    """Resolve an existing location through any mount table and return its scheme, authority and path."""
    file_system, path = _get_fs_and_path(spark, location)
    uri = file_system.resolvePath(path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    context = spark.sparkContext
    with _setup_lock:
        if context in _contexts_with_package:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            _add_sources(zip_file, resources.files(__package__), __package__)
        folder = (
            Path(SparkFiles.getRootDirectory(), "packages").as_uri()
            if _is_local(spark)
            else get_shared_root(spark)
        )
        location = f"{folder}/{__package__}-{uuid.uuid4().hex}.zip"
        file_system, path = _get_fs_and_path(spark, location)
        stream = file_system.create(path)
        try:
            stream.write(archive.getvalue())
        finally:
            stream.close()
        context.addPyFile(location)
        _contexts_with_package.add(context)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _add_sources(zip_file: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(zip_file, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def _get_fs_and_path(spark: SparkSession | SparkContext, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
