"""Shared storage utilities: checkpoints, scratch folders and file operations that Spark does not provide.

Paths go through Hadoop's FileSystem API, so any scheme that Spark can write to is supported.
"""

import json
import tempfile
import uuid
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="clickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if provided, otherwise a unique path for ``job`` on shared storage."""
    return chosen or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, /, **agg_exprs: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass. Their types must be JSON-compatible."""
    observation_name = uuid.uuid4().hex
    aggregates = [expr.alias(alias) for alias, expr in agg_exprs.items()]
    observed_df = rows.observe(observation_name, *aggregates)
    checkpointed_df = checkpoint(observed_df)
    # An Observation object would wait for a listener event, which a busy cluster may drop. In Spark 4.1
    # it also leaves the session unserializable, which breaks any pyspark.ml model fitted later.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    return checkpointed_df, json.loads(
        (
            metrics.get()
            if metrics.isDefined()
            else checkpointed_df.agg(*aggregates)._jdf.first()
        ).json()
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return the stored table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LoopState:
    """Persists the state of an iterative job as a table on shared storage, retaining only the latest version.

    Unlike a checkpoint, writing a table also resets Spark's size estimates, which would otherwise
    compound with every iteration until query planning takes longer than execution.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next state to a new folder, delete the previous version and return the stored table."""
        folder = resolve_output_folder(self._spark, None, "loop-state")
        stored_df = write_table(rows, folder)
        self.close()
        self._latest = folder
        return stored_df

    def close(self) -> None:
        """Delete the folder created by the most recent call to :meth:`store`."""
        if self._latest is not None:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._latest)
            fs.delete(hadoop_path, True)
            self._latest = None


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob. Intended for folders and marker files, not data files."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_hidden_files(
    spark: SparkSession, folder: str, name_part: str = ""
) -> list[str]:
    """Recursively list the files under ``folder`` whose names contain ``name_part`` and start with '_' or '.',
    which makes Spark skip them. Checksum files and files in hidden folders are excluded.
    """
    fs, root = _get_fs_and_path(spark, folder)
    hidden_paths = []
    for depth in count():
        level_glob = root.toString() + "/[^_.]*" * depth
        if not fs.globStatus(_get_fs_and_path(spark, level_glob)[1]):
            break
        statuses = (
            fs.globStatus(_get_fs_and_path(spark, f"{level_glob}/[_.]*{name_part}*")[1])
            or ()
        )
        hidden_paths += [
            status.getPath().toString() for status in statuses if status.isFile()
        ]
    return sorted(path for path in hidden_paths if not path.endswith(".crc"))


def qualified_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}.")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file."""
    rename(spark, _write_temp_file(spark, path, text), path)


def replace_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file, atomically if the file system supports it."""
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _get_fs_and_path(
        spark, path
    )
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        hadoop.Path(_write_temp_file(spark, path, text)), hadoop_path, rename_options
    )


def _write_temp_file(spark: SparkSession, path: str, text: str) -> str:
    folder, file_name = path.rsplit("/", 1)
    temp_path = f"{folder}/_{file_name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
