"""Stored tables that take a night's drops without being rewritten.

A store is a folder of Parquet tables, each cut by load and, inside a load, by
runs of consecutive ids (``part``)::

    <store>/<table>/load=<number>-<random>/part=<n>/...
    <store>/quarantine/load=.../drop=<kind>/...
    <store>/loads/...                          one row per finished load

A load only adds files, so its work follows the size of the drops:

* rows whose ids are stored already are found by reading the id column of the
  parts that the drop's ids fall in;
* ``user_totals`` holds what each load adds to every user's totals.  Their sum
  is the overview, which therefore never reads the logs again;
* ``visited_pages`` holds each visitor's distinct pages, without which a count
  of distinct pages could not be continued.

A load counts once its row is in ``loads``.  One that fails leaves files that
nothing reads, and is simply run again.  Run one load at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.relational import newest_by_key, oldest_by_key
from .schemas import FOLLOW_EDGES, PAGE_VISITS, USER_PROFILES
from .session import materialize
from .sources import delimited
from .sources.tables import TableSet, path_exists

PART_IDS = 1 << 24
TOTALS = ["n_following", "n_followers", "n_actions", "n_pages", "n_visits_received"]

# Columns of the tables, and those that tell their rows apart; the first of these cuts the parts.
_PROFILE, _FOLLOW, _VISIT = ([f.name for f in s.fields] for s in (USER_PROFILES, FOLLOW_EDGES, PAGE_VISITS))
_SCHEMAS = {
    "user_profiles": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USER_PROFILES.fields),
    "follow_edges": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FOLLOW_EDGES.fields),
    "page_visits": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAGE_VISITS.fields),
    "visited_pages": "user_id bigint, page_id bigint",
    "user_totals": "user_id bigint, " + ", ".join(f"{c} bigint" for c in TOTALS) + ", last_time bigint",
}
_KEYS = {
    "user_profiles": ["user_id"],
    "follow_edges": ["follow_id"],
    "page_visits": ["action_id"],
    "visited_pages": ["user_id", "page_id"],
    "user_totals": ["user_id"],
}


def user_totals(edges: DataFrame, visits: DataFrame, visited_pages: DataFrame) -> DataFrame:
    """What these rows add to the totals of each user.  Every total is counted
    per user on its own first, so a hot user is one row a task."""
    counted = [
        (edges, "follower_id", "n_following", []),
        (edges, "followee_id", "n_followers", []),
        (visits, "actor_id", "n_actions", [F.max("action_time").alias("last_time")]),
        (visits, "page_id", "n_visits_received", []),
        (visited_pages, "user_id", "n_pages", []),
    ]
    parts = [
        rows.groupBy(F.col(user).alias("user_id")).agg(F.count(F.lit(1)).alias(name), *more)
        for rows, user, name, more in counted
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    return _summed(every)


def _summed(totals: DataFrame) -> DataFrame:
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS]
    return totals.groupBy("user_id").agg(*sums, F.max("last_time").alias("last_time"))


class Store:
    """The tables of a store as they are after its last finished load."""

    def __init__(self, spark: SparkSession, folder: str, part_ids: int = PART_IDS):
        self.spark, self.folder, self.part_ids = spark, folder.rstrip("/"), part_ids

    def loads(self) -> list[str]:
        """The finished loads, oldest first; none if the store is new."""
        log = f"{self.folder}/loads"
        if not path_exists(self.spark, log):
            return []
        return sorted(r[0] for r in self.spark.read.schema("load string").parquet(log).collect())

    def _part(self, table: str) -> Column:
        return F.expr(f"`{_KEYS[table][0]}` div {self.part_ids}")

    def _rows(self, table: str, loads: list[str]) -> DataFrame:
        schema = f"{_SCHEMAS[table]}, load string, part bigint"
        if not loads:
            return self.spark.createDataFrame([], schema)
        top = f"{self.folder}/{table}"
        return self.spark.read.schema(schema).option("basePath", top).parquet(*[f"{top}/load={x}" for x in loads])

    def _near(self, table: str, loads: list[str], ids: DataFrame) -> DataFrame:
        """The stored rows whose key is in ``ids``.  Only the parts that these
        fall in are read; their numbers are no more than the folders to read."""
        parts = [r[0] for r in ids.select(self._part(table)).distinct().collect()]
        return self._rows(table, loads).where(F.col("part").isin(parts)).join(ids, _KEYS[table][0], "left_semi")

    def _profiles(self, loads: list[str], ids: DataFrame | None = None) -> DataFrame:
        """The newest version of each profile.  Only versions that came after
        the first load are compared, so the bulk of the table is not shuffled."""
        read = self._rows if ids is None else lambda *x: self._near(*x, ids)
        newest = newest_by_key(read("user_profiles", loads[1:]), "user_id", ["load"], _PROFILE[1:])
        first = read("user_profiles", loads[:1]).select(*_PROFILE)
        return first.join(newest.select("user_id"), "user_id", "left_anti").unionByName(newest)

    @property
    def user_profiles(self) -> DataFrame:
        return self._profiles(self.loads())

    @property
    def follow_edges(self) -> DataFrame:
        return self._rows("follow_edges", self.loads()).select(*_FOLLOW)

    @property
    def page_visits(self) -> DataFrame:
        return self._rows("page_visits", self.loads()).select(*_VISIT)

    def _overview(self, loads: list[str], ids: DataFrame | None = None) -> DataFrame:
        totals = self._rows("user_totals", loads) if ids is None else self._near("user_totals", loads, ids)
        joined = self._profiles(loads, ids).select("user_id", "nickname").join(_summed(totals), "user_id", "left")
        return joined.select("user_id", "nickname", *[F.coalesce(c, F.lit(0)).alias(c) for c in TOTALS], "last_time")

    def user_overview(self) -> DataFrame:
        """One row per profile with follow and visit totals and last visit
        hour, from the stored totals."""
        return self._overview(self.loads())

    def _add(self, load: str, tables: dict[str, DataFrame]) -> None:
        """Write the rows of a load, then let it count."""
        for name, rows in tables.items():
            cut = rows.withColumn("part", self._part(name)).repartitionByRange(*_KEYS[name])
            cut.write.partitionBy("part").parquet(f"{self.folder}/{name}/load={load}")
        self.spark.range(1).select(F.lit(load).alias("load")).write.mode("append").parquet(f"{self.folder}/loads")

    def start(self, profiles: DataFrame, edges: DataFrame, visits: DataFrame) -> None:
        """Fill a new store with whole tables."""
        if self.loads():
            raise ValueError(f"{self.folder} holds a store already")
        pages = materialize(visits.select(F.col("actor_id").alias("user_id"), "page_id").distinct())
        tables = {"user_profiles": profiles, "follow_edges": edges, "page_visits": visits, "visited_pages": pages}
        self._add(_new_load(0), tables | {"user_totals": user_totals(edges, visits, pages)})

    def _unstored(self, table: str, loads: list[str], kept_lines: DataFrame, columns: list[str]) -> DataFrame:
        """Rows of a drop whose id the store lacks; of lines with one id, the
        smallest ``(file_name, byte_offset)`` gives the values."""
        key = columns[0]
        first = materialize(oldest_by_key(kept_lines, key, ["file_name", "byte_offset"], columns[1:]))
        return materialize(first.join(self._near(table, loads, first.select(key)).select(key), key, "left_anti"))

    def load_drops(self, profile_lines: DataFrame, follow_lines: DataFrame, visit_lines: DataFrame) -> DataFrame:
        """Add a night's drops to the store.  Returns the users whose overview
        changed, as it is now, with ``is_new`` for those without a profile before.

        The newest line of a user replaces all fields of the profile; follows
        and visits are added once an id.  Rejected lines go to the quarantine.
        Drops that were loaded before change nothing and give no rows."""
        loads, kept = self.loads(), {}
        load = _new_load(len(loads))
        for (kind, layout), lines in zip(delimited.LAYOUTS.items(), (profile_lines, follow_lines, visit_lines), strict=True):
            parsed = materialize(delimited.parse_lines(lines, layout))
            delimited.rejected_lines(parsed).write.parquet(f"{self.folder}/quarantine/load={load}/drop={kind}")
            kept[kind] = delimited.kept_rows(parsed, layout)
        edges = self._unstored("follow_edges", loads, kept["follows"], _FOLLOW)
        visits = self._unstored("page_visits", loads, kept["visits"], _VISIT)
        newest = materialize(newest_by_key(kept["profiles"], "user_id", ["file_name", "byte_offset"], _PROFILE[1:]))
        stored = self._profiles(loads, newest.select("user_id"))
        profiles = materialize(newest.join(stored, _same(newest, stored, _PROFILE), "left_anti"))
        pages = visits.select(F.col("actor_id").alias("user_id"), "page_id").distinct()
        known = self._near("visited_pages", loads, pages.select("user_id").distinct()).select("user_id", "page_id")
        pages = materialize(pages.join(known, ["user_id", "page_id"], "left_anti"))
        totals = materialize(user_totals(edges, visits, pages))
        tables = {"user_profiles": profiles, "follow_edges": edges, "page_visits": visits, "visited_pages": pages, "user_totals": totals}
        self._add(load, tables)

        touched = materialize(profiles.select("user_id").union(totals.select("user_id")).distinct())
        before, after = self._overview(loads, touched), self._overview([*loads, load], touched)
        columns = after.columns
        old = before.select(F.col("user_id").alias("_id"), F.struct(*columns).alias("_old"))
        joined = after.join(old, F.col("user_id") == F.col("_id"), "left")
        changed = joined.where(~F.struct(*columns).eqNullSafe(F.col("_old")))
        return changed.select("user_id", F.col("_id").isNull().alias("is_new"), *columns[1:])


def _new_load(number: int) -> str:
    return f"{number:06d}-{uuid.uuid4().hex[:8]}"


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    same = a[columns[0]] == b[columns[0]]
    for c in columns[1:]:
        same &= a[c].eqNullSafe(b[c])
    return same


def store_of_tables(spark: SparkSession, tables: str, folder: str) -> Store:
    """The store in ``folder``, filled from the tables in ``tables`` if it is new."""
    store = Store(spark, folder)
    if not store.loads():
        t = TableSet(spark, tables)
        store.start(t.user_profiles, t.follow_edges, t.page_visits)
    return store
