"""Reading the stored tables of a folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_SCHEMAS, nullable


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside ``folder`` (one Parquet file or folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    return stored.getFileSystem(spark._jsc.hadoopConfiguration()).exists(stored)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Passing the schema skips inference, and the Parquet scan still receives
    pushed filters and the pruned column list of whatever plan uses it.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(nullable(schema)).parquet(table_path(folder, name))


class TableSet:
    """The tables of one folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def user_profiles(self) -> DataFrame:
        return self._read("user_profiles")

    @cached_property
    def follow_edges(self) -> DataFrame:
        return self._read("follow_edges")

    @cached_property
    def page_visits(self) -> DataFrame:
        return self._read("page_visits")

    @cached_property
    def unfollow_events(self) -> DataFrame:
        return self._read("unfollow_events")

    @cached_property
    def user_posts(self) -> DataFrame:
        return self._read("user_posts")

    @cached_property
    def profile_lines(self) -> DataFrame:
        return self._read("profile_lines")

    @cached_property
    def follow_lines(self) -> DataFrame:
        return self._read("follow_lines")

    @cached_property
    def visit_lines(self) -> DataFrame:
        return self._read("visit_lines")

    @cached_property
    def note_lines(self) -> DataFrame:
        return self._read("note_lines")
