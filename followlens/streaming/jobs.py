"""Structured Streaming jobs over appended rows of the stored tables.

Every job reads a folder of Parquet files as a stream (``readStream`` with
the table's declared schema; new files are new rows, in any order and any
batch sizes), keeps its state in a checkpoint folder and writes a result
table that is current after every micro-batch.  After a stop, starting the
job again with the same folders resumes from the checkpoint: no row is lost
or counted twice.

Most result tables are of two kinds:

* **append tables** (de-duplicated visits, late-row flags) use Spark's file
  sink or batch-numbered partitions, both exactly once;
* **keyed tables** (running counts, latest hours) are the state of a streaming
  aggregation itself.  A batch upserts the keys that it changes and nothing
  else, whatever the size of the table, and the state is committed with the
  batch, so a replay never counts twice.  :func:`read_keyed_table` reads the
  table as of the last finished batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.text import space_tokens, strip_one_cr
from ..plans.text import WORD_COUNT_SQL
from ..plans.visits import DEFAULT_NOW, DEFAULT_WINDOW
from ..schemas import FOLLOW_EDGES, PAGE_VISITS, RAW_LINES, UNFOLLOW_EVENTS, nullable
from ..session import new_work_dir
from ..sources.tables import path_exists, table_path

VISIT_COLUMNS = [f.name for f in PAGE_VISITS.fields]


def read_stream(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Parquet files under ``path`` as a stream of appended rows."""
    reader = spark.readStream.schema(nullable(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema, **options) -> DataFrame:
    """The stored table ``name`` of ``folder`` as a stream: either a folder of
    Parquet files or a single Parquet file."""
    path = table_path(folder, name)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isDirectory():
        return read_stream(spark, path, schema, **options)
    return read_stream(spark, folder, schema, glob=f"{name}.parquet", **options)


@dataclass
class StreamPaths:
    """Where a job keeps its checkpoint and writes its result."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def read_keyed_table(spark: SparkSession, paths: StreamPaths, schema: str) -> DataFrame:
    """The current keyed table of a job, one row per key.  ``schema`` (DDL of
    keys, then values) names its columns, also before the first batch."""
    if not path_exists(spark, f"{paths.checkpoint}/commits"):
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").load(paths.checkpoint)
    values = [F.col(f"value.`{v}`") for v in state.schema["value"].dataType.names]
    return state.select("key.*", *values).toDF(*StructType.fromDDL(schema).names)


def _start_keyed(
    aggregated: DataFrame, paths: StreamPaths, name: str, available_now: bool
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .format("noop")
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _day(col: str):
    return F.expr(f"({col} - pmod({col}, 24)) div 24")


# Running counts


def start_page_visit_counts(visits: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running visit rows per page (re-deliveries counted)."""
    counts = visits.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_visits"))
    return _start_keyed(counts, paths, "page_visit_counts", available_now)


def start_follower_counts(edges: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running follow rows per followee."""
    counts = edges.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_followers"))
    return _start_keyed(counts, paths, "follower_counts", available_now)


def start_word_count(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running token counts over text lines (rules of the batch word count)."""
    tokens = lines.select(F.explode(space_tokens(strip_one_cr(F.col("line")))).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start_keyed(counts, paths, "word_count", available_now)


LAST_SEEN = "actor_id bigint, last_time bigint"


def start_last_seen(visits: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Each actor's latest non-null visit hour so far; a late row with an
    older hour never lowers it (the state is a running maximum)."""
    latest = visits.groupBy("actor_id").agg(F.max("action_time").alias("last_time"))
    return _start_keyed(latest, paths, "last_seen", available_now)


def inactive_from_state(
    spark: SparkSession, paths: StreamPaths, profiles: DataFrame, now: int = DEFAULT_NOW, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Inactive profiles from the table of :func:`start_last_seen`.  Profiles
    join when it is read, so a renamed user has one state and the new name."""
    idle = read_keyed_table(spark, paths, LAST_SEEN).where(F.col("last_time") <= F.lit(now - window))
    return idle.select(F.col("actor_id").alias("user_id")).join(profiles.select("user_id", "nickname"), "user_id")


def start_follower_losses(unfollows: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Unfollow rows per followee and hour, late ones in their own hour."""
    timed = unfollows.where(F.col("unfollow_time").isNotNull())
    lost = timed.groupBy(F.col("followee_id").alias("user_id"), F.col("unfollow_time").alias("hour"))
    return _start_keyed(lost.agg(F.count(F.lit(1)).alias("n")), paths, "follower_losses", available_now)


def follower_loss_alerts(spark: SparkSession, paths: StreamPaths, window: int = 24, min_lost: int = 10) -> DataFrame:
    """Accounts that lose many followers at once, from the table of
    :func:`start_follower_losses`: every hour in which an account lost any and
    that ends a ``window`` of hours with ``min_lost`` losses or more."""
    lost = read_keyed_table(spark, paths, "user_id bigint, hour bigint, n bigint")
    recent = Window.partitionBy("user_id").orderBy("hour").rangeBetween(1 - window, 0)
    return lost.select("user_id", "hour", F.sum("n").over(recent).alias("n_lost")).where(F.col("n_lost") >= min_lost)


def start_daily_visit_counts(
    visits: DataFrame, paths: StreamPaths, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Per-day visit rows and distinct actors, late rows counted in their own
    day however late.

    Two streaming queries share the source: one counts rows per day, the
    other first drops repeated (day, actor) pairs (streaming
    de-duplication, state keyed by the pair, so no single task holds a day's
    actors) and then counts per day.  Both write keyed tables.
    """
    timed = visits.where(F.col("action_time").isNotNull()).select(_day("action_time").alias("day"), "actor_id")
    rows = timed.groupBy("day").agg(F.count(F.lit(1)).alias("n_visits"))
    actors = timed.dropDuplicates(["day", "actor_id"]).groupBy("day").agg(F.count(F.lit(1)).alias("n_actors"))
    rows_paths = StreamPaths(f"{paths.checkpoint}/rows", f"{paths.output}/rows")
    actor_paths = StreamPaths(f"{paths.checkpoint}/actors", f"{paths.output}/actors")
    return (
        _start_keyed(rows, rows_paths, "daily_visit_rows", available_now),
        _start_keyed(actors, actor_paths, "daily_visit_actors", available_now),
    )


def daily_from_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The per-day result of :func:`start_daily_visit_counts`."""
    rows, actors = (StreamPaths(f"{paths.checkpoint}/{x}", "") for x in ("rows", "actors"))
    visits = read_keyed_table(spark, rows, "day bigint, n_visits bigint")
    return visits.join(read_keyed_table(spark, actors, "day bigint, n_actors bigint"), "day")


# Append tables


def start_dedup_visits(visits: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Pass every ``action_id`` once, however far apart its copies arrive.

    Streaming de-duplication keeps every id seen in the state store (keyed
    by id, spread over all tasks; RocksDB keeps it off the heap), and the file
    sink commits each batch exactly once, so a copy arriving after a restart
    is still dropped.
    """
    unique = visits.dropDuplicates(["action_id"])
    writer = (
        unique.writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .queryName("dedup_visits")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Rows of a file whose running maximum one task computes.
ARRIVAL_BLOCK = 1_000_000


def start_late_visits(
    visits: DataFrame, paths: StreamPaths, lateness: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Flag visit rows more than ``lateness`` hours behind the latest hour
    that arrived before them (``latest_seen``).

    ``visits`` comes from :func:`read_stream`.  Rows arrive by micro-batch, and
    inside one by file (older first) and row.  The latest hour is a running
    maximum inside blocks of rows, joined with that of the blocks and batches
    before; a batch has one row per block to put in order.  Each batch's largest
    hour is stored under ``marks/batch_id=<n>`` and its rows go to
    ``rows/batch_id=<n>``; a retried batch overwrites both with the same.
    """
    marks = f"{paths.output}/marks"
    rows_out = f"{paths.output}/rows"
    block = ["_modified", "_file", "_block"]
    arriving = visits.select(
        *VISIT_COLUMNS,
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("_block", F.floor(F.col("_row") / ARRIVAL_BLOCK))

    def flag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            earlier = spark.read.parquet(marks).where(F.col("batch_id") < F.lit(batch_id))
            seen = earlier.agg(F.max("max_time")).scalar()
        except AnalysisException:
            seen = F.lit(None).cast("bigint")
        batch = batch.persist()
        before = (Window.unboundedPreceding, -1)
        blocks = batch.groupBy(*block).agg(F.max("action_time").alias("_top"))
        blocks = blocks.select(*block, F.max("_top").over(Window.orderBy(*block).rowsBetween(*before)).alias("_earlier"))
        inside = F.max("action_time").over(Window.partitionBy(*block).orderBy("_row").rowsBetween(*before))
        flagged = (
            batch.withColumn("_inside", inside)
            .join(blocks, block)
            .select(*VISIT_COLUMNS, F.greatest("_inside", "_earlier", seen).alias("latest_seen"))
            .withColumn(
                "is_late",
                F.coalesce(F.col("action_time") < F.col("latest_seen") - F.lit(lateness), F.lit(False)),
            )
        )
        flagged.write.mode("overwrite").parquet(f"{rows_out}/batch_id={batch_id}")
        batch.agg(F.max("action_time").alias("max_time")).write.mode("overwrite").parquet(
            f"{marks}/batch_id={batch_id}"
        )
        batch.unpersist()

    writer = (
        arriving.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(flag)
        .queryName("late_visits")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Whole runs over a table folder: stream the stored table from start to end
# (trigger availableNow), then return the result table.


def _run(queries) -> None:
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()


def run_stream_page_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-page-visit-counts"))
    _run(start_page_visit_counts(table_stream(spark, folder, "page_visits", PAGE_VISITS), paths))
    return read_keyed_table(spark, paths, "page_id bigint, n_visits bigint")


def run_stream_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-follower-counts"))
    _run(start_follower_counts(table_stream(spark, folder, "follow_edges", FOLLOW_EDGES), paths))
    return read_keyed_table(spark, paths, "user_id bigint, n_followers bigint")


def run_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-word-count"))
    _run(start_word_count(table_stream(spark, folder, "note_lines", RAW_LINES), paths))
    return read_keyed_table(spark, paths, "word string, n bigint")


def run_stream_last_seen_upsert(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-last-seen"))
    _run(start_last_seen(table_stream(spark, folder, "page_visits", PAGE_VISITS), paths))
    return read_keyed_table(spark, paths, LAST_SEEN)


def run_stream_inactive_users(spark: SparkSession, folder: str) -> DataFrame:
    from ..sources.tables import read_table

    paths = StreamPaths.under(new_work_dir(spark, "stream-inactive-users"))
    profiles = read_table(spark, folder, "user_profiles")
    _run(start_last_seen(table_stream(spark, folder, "page_visits", PAGE_VISITS), paths))
    return inactive_from_state(spark, paths, profiles)


def run_stream_daily_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-daily-visit-counts"))
    _run(start_daily_visit_counts(table_stream(spark, folder, "page_visits", PAGE_VISITS), paths))
    return daily_from_state(spark, paths)


def run_stream_dedup_visits(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-dedup-visits"))
    _run(start_dedup_visits(table_stream(spark, folder, "page_visits", PAGE_VISITS), paths))
    return spark.read.schema(nullable(PAGE_VISITS)).parquet(paths.output)


def run_stream_late_visits(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-late-visits"))
    _run(start_late_visits(table_stream(spark, folder, "page_visits", PAGE_VISITS), paths))
    return spark.read.parquet(f"{paths.output}/rows")


def run_stream_follower_loss_alerts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.under(new_work_dir(spark, "stream-follower-losses"))
    _run(start_follower_losses(table_stream(spark, folder, "unfollow_events", UNFOLLOW_EVENTS), paths))
    return follower_loss_alerts(spark, paths)


# The final tables of the streaming jobs, stated as SQL over the whole table.
STREAM_PAGE_VISIT_COUNTS_SQL = "SELECT page_id, count(*) AS n_visits FROM page_visits GROUP BY page_id"
STREAM_FOLLOWER_COUNTS_SQL = "SELECT followee_id AS user_id, count(*) AS n_followers FROM follow_edges GROUP BY followee_id"
STREAM_LAST_SEEN_UPSERT_SQL = "SELECT actor_id, max(action_time) AS last_time FROM page_visits GROUP BY actor_id"
STREAM_DEDUP_VISITS_SQL = "SELECT DISTINCT action_id, actor_id, page_id, action_type, action_time FROM page_visits"
STREAM_DAILY_VISIT_COUNTS_SQL = """
SELECT CAST(floor(action_time / 24) AS BIGINT) AS day, count(*) AS n_visits, count(DISTINCT actor_id) AS n_actors
FROM page_visits WHERE action_time IS NOT NULL GROUP BY 1
"""
STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAM_INACTIVE_USERS_SQL = """
SELECT p.user_id, p.nickname FROM user_profiles p
JOIN (SELECT actor_id, max(action_time) AS t FROM page_visits GROUP BY actor_id) a ON a.actor_id = p.user_id
WHERE a.t <= 997840
"""
STREAM_FOLLOWER_LOSS_ALERTS_SQL = """
SELECT * FROM (
  SELECT DISTINCT followee_id AS user_id, unfollow_time AS hour,
         count(*) OVER (PARTITION BY followee_id ORDER BY unfollow_time RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS n_lost
  FROM unfollow_events WHERE unfollow_time IS NOT NULL) t
WHERE n_lost >= 10
"""
