"""Two Parquet-backed stores that let a job be interrupted at any point and safely rerun."""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import storage


class StepJournal:
    """A journal of completed steps, keyed by name, each with metadata and an optional table.

    Each table is written to a new folder, and the commit marker that references it is written last.
    Partial output from an interrupted step is therefore never read, and earlier output is never modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def steps(self) -> list[str]:
        """Return the completed steps, sorted by name."""
        marker_paths = storage.glob_paths(self.spark, self._note("*"))
        return [path.rsplit("/", 1)[1].removesuffix(".json") for path in marker_paths]

    def has(self, step: str) -> bool:
        return storage.exists(self.spark, self._note(step))

    def facts(self, step: str) -> dict:
        return json.loads(storage.read_text_file(self.spark, self._note(step)))

    def table(self, step: str) -> DataFrame:
        metadata = self.facts(step)
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{self.folder}/{metadata['table']}"
        )

    def record(self, step: str, **metadata) -> None:
        storage.write_text_atomic(self.spark, self._note(step), json.dumps(metadata))

    def record_table(self, step: str, rows: DataFrame, **metadata) -> DataFrame:
        """Write ``rows`` as the step's table, commit the step and return the stored table."""
        table_name = f"{step}-{uuid.uuid4().hex}"
        stored_df = storage.write_table(rows, f"{self.folder}/{table_name}")
        self.record(step, **metadata, table=table_name, schema=rows.schema.jsonValue())
        return stored_df

    def latest(self) -> DataFrame | None:
        """Return the latest table, if any. Only valid for journals written solely through :meth:`append`."""
        steps = self.steps()
        return self.table(steps[-1]) if steps else None

    def append(self, rows: DataFrame, **metadata) -> DataFrame:
        """Store ``rows`` as the next version."""
        return self.record_table(f"{len(self.steps()):08d}", rows, **metadata)

    def _note(self, step: str) -> str:
        return f"{self.folder}/finished/{step}.json"


class BatchTable:
    """An incrementally written table, partitioned by batch ID.

    A write touches only that batch's partitions, and rewriting a batch overwrites them, which gives
    exactly-once results on replay. To upsert, write the changed rows and read with :meth:`latest`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.partition_by = tuple(partition_by)
        self.schema = StructType.fromDDL(f"{schema}, batch bigint")
        self.columns = self.schema.names[:-1]
        storage.make_folder(spark, folder)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.selectExpr(
            *self.columns, f"{batch_id}L AS batch"
        ).write.partitionBy(*self.partition_by, "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder
        )

    def read(
        self, before: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read rows with their ``batch`` column, optionally only from batches with an ID below ``before``.

        ``partitions`` selects values of the first partition column; other partitions are pruned before file listing.
        """
        paths = [self.folder]
        if partitions is not None:
            partition_paths = (
                f"{self.folder}/{self.partition_by[0]}={value}" for value in partitions
            )
            paths = [
                path for path in partition_paths if storage.exists(self.spark, path)
            ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return df if before is None else df.filter(f"batch < {before}")

    def latest(
        self,
        keys: Sequence[str],
        before: int | None = None,
        partitions: Iterable | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, by batch ID."""
        value_columns = ", ".join(
            f"`{column}`" for column in self.columns if column not in keys
        )
        latest_df = (
            self.read(before, partitions)
            .groupBy(*keys)
            .agg(F.expr(f"max_by(struct({value_columns}), batch) AS newest"))
        )
        return latest_df.select(*keys, "newest.*")
