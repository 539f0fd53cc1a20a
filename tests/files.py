"""Helpers for inspecting job output files."""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines_in(file: Path) -> list[str]:
    return file.read_bytes().decode().split("\n")[:-1]


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def with_relative_paths(df: DataFrame) -> DataFrame:
    """Make ``file_path`` relative to the ``raw`` directory."""
    return df.withColumn("file_path", F.substring_index("file_path", "/raw/", -1))
