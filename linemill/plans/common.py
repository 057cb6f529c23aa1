"""Helpers shared by the jobs: output locations and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.session import work_path
from linemill.sources import fs


def output_location(spark: SparkSession, given: str | None, name: str) -> str:
    """``given`` when set, else a new folder under the session's work area."""
    return given if given else work_path(spark, name)


def new_output_folder(spark: SparkSession, given: str | None, name: str) -> str:
    """As ``output_location``, for jobs that write several folders below it: fails if it exists."""
    folder = output_location(spark, given, name).rstrip("/")
    if fs.exists(spark, folder):
        raise FileExistsError(f"output folder exists: {folder}")
    return folder


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Store rejected lines (``path, offset, line``) as Parquet in a new folder."""
    bad.write.mode("errorifexists").parquet(path)
