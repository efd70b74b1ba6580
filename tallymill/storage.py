"""Shared storage for intermediate results, and file system utilities.

Data that must survive executor loss is written to the folder configured in
`spark.checkpoint.dir`. Paths are resolved through Hadoop, so any scheme Spark can read works.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer option that forces a `_SUCCESS` marker on completion, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_RUN_ID = uuid.uuid4().hex
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the storage folder accessible to all executors.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _temporary_folder()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage, for outputs with no configured location."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to Parquet in shared storage and return a DataFrame that reads it back.

    Downstream steps get column pruning and accurate size statistics for join planning, and do
    not recompute from the source after executor loss. The data is kept until it is released or
    the run ends.
    """
    path = _new_scratch_path(frame.sparkSession)
    frame.write.parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _SCRATCH_PATHS[materialized_df] = path
    return materialized_df


def release_materialized(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Others are ignored."""
    for frame in frames:
        if path := _SCRATCH_PATHS.pop(frame, None):
            file_system, hadoop_path = _resolve(frame.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running streams do not accumulate files."""
    materialized_df = materialize(frame)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to shared storage, preserving its partitions and their row order."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block, then unpersist it."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    statuses = _glob(spark, pattern)
    if not len(statuses):
        return []
    # Join the paths in the JVM so the number of Py4J calls does not grow with the number of files.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern, without fetching their names."""
    return len(_glob(spark, pattern))


def list_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the URIs of matching zero-byte files, making separate JVM calls for each match."""
    return [
        status.getPath().toUri().toString().replace(":///", ":/")
        for status in _glob(spark, pattern)
        if status.getLen() == 0 and status.isFile()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file, such as a config file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_folder_metadata(spark: SparkSession, folder: str, key: str) -> str | None:
    """Return the value that `write_folder_metadata` stored under `key`, or None."""
    markers = list_matching_paths(spark, f"{folder}/_{key}=*")
    return markers[0].rpartition("=")[2] if markers else None


def write_folder_metadata(
    spark: SparkSession, folder: str, key: str, value: object
) -> None:
    """Persist a key-value pair for a folder, encoded in a directory name so the write is atomic."""
    file_system, hadoop_path = _resolve(spark, f"{folder}/_{key}={value}")
    file_system.mkdirs(hadoop_path)


@contextmanager
def named_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path for writing `file=<name>/part-*`, with one part file per name.

    On success, each part file is renamed to `<folder>/<name>`. No data passes through the driver.
    """
    staging_dir = f"{folder}/staging-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, staging_dir)
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    try:
        yield staging_dir
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        for part_file in list_matching_paths(spark, f"{staging_dir}/file=*/part-*"):
            name = unquote(part_file.split("/")[-2].removeprefix("file="))
            if "/" in name:
                raise ValueError(f"{name!r} is not the name of a file.")
            file_context.rename(
                hadoop.Path(part_file), hadoop.Path(f"{folder}/{name}"), rename_options
            )
    finally:
        file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def _new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on exit."""
    folder = f"{shared_folder(spark)}/scratch-{_RUN_ID}"
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return f"{folder}/{uuid.uuid4().hex}"


@cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
