"""Batch jobs that read a folder of stored tables and write their results.

* ``write_report(name, ...)`` writes a text report in the line format of
  that analysis to a new folder (the job fails if the folder exists);
* ``load_drop(kind, ...)`` parses a raw drop into a typed Parquet table and a
  quarantine table of rejected lines with their reason;
* ``merge_profiles`` and ``merge_follows`` write the merged table as a new
  version next to the quarantine of the drop.

All writing is done by the executors; a job returns only after its output
is committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import runs
from .functions.format import render
from .operators.relational import full_join_defaults
from .plans import loads, visits
from .plans.profiles import HOBBY_FREQUENCY_SQL, hobby_frequency
from .session import new_work_dir
from .sources import delimited
from .sources.reports import read_report_back
from .sources.reports import write_report as _write_lines
from .sources.tables import TableSet, read_table, table_path
from .store import Store, store_of_tables


def _tab(*parts) -> Column:
    """Concatenate columns and literal separators (plain strings)."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _t(c: str) -> Column:
    return render(F.col(c))


TAB = "\t"
COMMA = ","


@dataclass(frozen=True)
class ReportFormat:
    """How one analysis renders as lines, and in which order (if any)."""

    run: Callable[[SparkSession, str], DataFrame]
    line: Callable[[], Column]
    order: Callable[[], list[Column]] | None = None


REPORTS: dict[str, ReportFormat] = {
    "hobby_frequency": ReportFormat(
        runs.run_hobby_frequency,
        lambda: _tab(_t("hobby"), TAB, _t("n_users")),
        lambda: [F.col("hobby").asc()],
    ),
    "top_pages": ReportFormat(
        runs.run_top_pages,
        lambda: _tab(_t("page_id"), COMMA, _t("nickname"), COMMA, _t("job_title")),
        lambda: [F.col("rank").asc()],
    ),
    "users_with_hobby": ReportFormat(
        runs.run_users_with_hobby,
        lambda: _tab(_t("hobby"), TAB, _t("nickname"), F.lit(" "), _t("job_title")),
    ),
    "hobby_member_labels": ReportFormat(
        runs.run_hobby_member_labels, lambda: _tab(_t("hobby"), TAB, _t("label"))
    ),
    "following_counts": ReportFormat(
        runs.run_following_counts, lambda: _tab(_t("nickname"), TAB, _t("n_following"))
    ),
    "follower_counts": ReportFormat(
        runs.run_follower_counts, lambda: _tab(_t("nickname"), TAB, _t("n_followers"))
    ),
    "activity_summary": ReportFormat(
        runs.run_activity_summary, lambda: runs.activity_summary_line()
    ),
    "above_average_followers": ReportFormat(
        runs.run_above_average_followers,
        lambda: _tab(_t("user_id"), COMMA, _t("nickname"), COMMA, _t("job_title"), TAB, _t("n_followers")),
    ),
    "above_average_followers_all_users": ReportFormat(
        runs.run_above_average_followers_all_users,
        lambda: _tab(_t("user_id"), COMMA, _t("nickname"), COMMA, _t("job_title"), TAB, _t("n_followers")),
    ),
    "inactive_users": ReportFormat(
        runs.run_inactive_users,
        lambda: _tab(_t("user_id"), COMMA, _t("nickname")),
        lambda: [F.col("user_id").asc()],
    ),
    "inactive_users_with_never_active": ReportFormat(
        runs.run_inactive_users_with_never_active,
        lambda: _tab(_t("user_id"), COMMA, _t("nickname")),
        lambda: [F.col("user_id").asc()],
    ),
    "unreciprocated_followers": ReportFormat(
        runs.run_unreciprocated_followers, lambda: _tab(_t("user_id"), TAB, _t("nickname"))
    ),
    "single_edge_followers": ReportFormat(
        runs.run_single_edge_followers, lambda: _tab(_t("user_id"), TAB, _t("nickname"))
    ),
    "recent_follower_counts": ReportFormat(
        runs.run_recent_follower_counts, lambda: _tab(_t("user_id"), TAB, _t("n_recent"))
    ),
    "hop_distance_to_user": ReportFormat(
        runs.run_hop_distance_to_user, lambda: _tab(_t("user_id"), TAB, _t("hops"))
    ),
    "word_count": ReportFormat(
        runs.run_word_count,
        lambda: _tab(_t("word"), TAB, _t("n")),
        lambda: [F.col("word").asc()],
    ),
}


def write_report(
    spark: SparkSession, name: str, tables: str | None, out: str, lines_path: str | None = None, **parameters
) -> None:
    """Run analysis ``name`` over the tables of ``tables`` and write its
    report lines to the new folder ``out``.  Ordered reports are range
    partitioned and sorted by the executors (byte order for text keys).

    For ``word_count``, ``lines_path`` names text files to count instead of
    the stored note lines; every line of them is one line of text.
    ``parameters`` go to the analysis, such as ``hobby`` or ``k``."""
    fmt = REPORTS[name]
    if lines_path is not None:
        if name != "word_count":
            raise ValueError("only word_count reads raw text files")
        from .plans.text import word_count
        from .sources.reports import read_lines

        df = word_count(read_lines(spark, lines_path))
    else:
        df = fmt.run(spark, tables, **parameters)
    _write_lines(df, out, fmt.line(), fmt.order() if fmt.order else None)


# Drops

DROPS = {
    "profiles": ("profile_lines", delimited.PROFILE_LAYOUT),
    "follows": ("follow_lines", delimited.FOLLOW_LAYOUT),
    "visits": ("visit_lines", delimited.VISIT_LAYOUT),
}


def _drop_lines(spark: SparkSession, tables: str, kind: str, lines_path: str | None) -> DataFrame:
    table, _ = DROPS[kind]
    if lines_path is None:
        return getattr(TableSet(spark, tables), table)
    return delimited.read_text_lines(spark, lines_path)


def load_drop(
    spark: SparkSession,
    kind: str,
    tables: str,
    out: str,
    mode: str = "drop",
    lines_path: str | None = None,
) -> None:
    """Parse the ``kind`` drop (``profiles``, ``follows`` or ``visits``) into
    ``<out>/rows`` (typed Parquet) and ``<out>/quarantine`` (``file_name,
    byte_offset, line, reason``).

    The drop is the ``*_lines`` table of ``tables``, or raw text files under
    ``lines_path``.  With ``mode='fail'`` the first bad line stops the job
    before anything is committed.  The parse runs once: the parsed lines are
    cached for the two writes.
    """
    _, layout = DROPS[kind]
    lines = _drop_lines(spark, tables, kind, lines_path)
    parsed = delimited.parse_lines(lines, layout)
    if mode == "fail":
        parsed = delimited.fail_on_rejects(parsed)
    parsed = parsed.persist()
    try:
        delimited.kept_rows(parsed, layout).write.mode("errorifexists").parquet(f"{out}/rows")
        delimited.rejected_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()


def _write_merge(merged: DataFrame, parsed: DataFrame, out: str) -> None:
    merged.write.mode("errorifexists").parquet(f"{out}/table")
    delimited.rejected_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")


def merge_profiles(spark: SparkSession, tables: str, out: str) -> None:
    """Upsert the profile drop of ``tables`` into its profiles and write the
    result as a new version under ``<out>/table`` with the drop's
    quarantine.  Running it again on the same inputs writes the same table."""
    t = TableSet(spark, tables)
    parsed = delimited.parse_lines(t.profile_lines, delimited.PROFILE_LAYOUT)
    kept = delimited.kept_rows(parsed, delimited.PROFILE_LAYOUT)
    _write_merge(loads.merge_profile_updates(t.user_profiles, kept), parsed, out)


def merge_follows(spark: SparkSession, tables: str, out: str) -> None:
    """Append the new follow ids of the follow drop of ``tables`` and write
    the result as a new version under ``<out>/table`` with the quarantine."""
    t = TableSet(spark, tables)
    parsed = delimited.parse_lines(t.follow_lines, delimited.FOLLOW_LAYOUT)
    kept = delimited.kept_rows(parsed, delimited.FOLLOW_LAYOUT)
    _write_merge(loads.merge_follow_lines(t.follow_edges, kept), parsed, out)


def _load_night(spark: SparkSession, tables: str, folder: str) -> tuple[Store, DataFrame]:
    store, t = store_of_tables(spark, tables, folder), TableSet(spark, tables)
    return store, store.load_drops(t.profile_lines, t.follow_lines, t.visit_lines)


def nightly_refresh(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Load the three drops of ``tables`` into the store in folder ``store``,
    and return the overview of every user after that.

    A new store is first filled from the tables; from then on a night only adds
    what its drops bring (see :mod:`followlens.store`).  Loading the same drops
    again changes nothing.
    """
    return _load_night(spark, tables, store)[0].user_overview()


def run_nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`nightly_refresh` into a new store under the shared checkpoint folder."""
    return nightly_refresh(spark, folder, new_work_dir(spark, "nightly-refresh"))


def nightly_changes(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """As :func:`nightly_refresh`, but return only the users whose overview
    changed, with ``is_new`` for those without a profile before."""
    return _load_night(spark, tables, store)[1]


def run_nightly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`nightly_changes` into a new store under the shared checkpoint folder."""
    return nightly_changes(spark, folder, new_work_dir(spark, "nightly-changes"))


NIGHTLY_REFRESH_SQL = f"""
WITH new_profiles AS ({loads.MERGE_PROFILE_UPDATES_SQL}),
     new_edges AS ({loads.MERGE_FOLLOW_LINES_SQL}),
     new_visits AS ({loads.MERGE_VISIT_LINES_SQL})
""" + visits.USER_OVERVIEW_SQL.replace("user_profiles", "new_profiles").replace("follow_edges", "new_edges").replace(
    "page_visits", "new_visits"
)


NIGHTLY_CHANGES_SQL = f"""
WITH now AS ({NIGHTLY_REFRESH_SQL}), old AS ({visits.USER_OVERVIEW_SQL})
SELECT now.user_id, old.user_id IS NULL AS is_new, now.* EXCLUDE (user_id)
FROM now LEFT JOIN old ON old.user_id = now.user_id
WHERE old.user_id IS NULL OR now IS DISTINCT FROM old
"""


# Columns that hold user ids, by table.  Raw lines hold them anywhere.
USER_COLUMNS = {
    "user_profiles": ["user_id"],
    "follow_edges": ["follower_id", "followee_id"],
    "unfollow_events": ["follower_id", "followee_id"],
    "page_visits": ["actor_id", "page_id"],
    "user_posts": ["author_id"],
    "profile_lines": None,
    "follow_lines": None,
    "visit_lines": None,
}


def erase_users(spark: SparkSession, tables: str, users: list[int], out: str) -> DataFrame:
    """Write every table of ``tables`` to the new folder ``out`` without what it
    holds about ``users``.  Returns ``table_name``, ``n_erased`` and ``n_kept``.

    A stored row goes if one of its user columns holds a listed id; a raw line,
    well formed or not, if any whole run of digits in it is one, zeros in front
    aside.  Each table is read once; row counts come from the files' footers."""
    counts = []
    for name, columns in USER_COLUMNS.items():
        if columns:
            gone = F.lit(False)
            for c in columns:
                gone |= F.coalesce(F.col(c).isin(users), F.lit(False))
        else:
            numbers = F.regexp_extract_all("line", F.lit("0*([0-9]+)"), 1)
            gone = F.exists(numbers, lambda x: x.isin([str(u) for u in users]))
        rows = read_table(spark, tables, name)
        rows.where(~gone).write.mode("errorifexists").parquet(table_path(out, name))
        n_kept = read_table(spark, out, name).count()
        counts.append((name, rows.count() - n_kept, n_kept))
    return spark.createDataFrame(counts, "table_name string, n_erased bigint, n_kept bigint")


def run_erase_users(spark: SparkSession, folder: str, users: tuple[int, ...] = (5_000_000_000, 5_000_000_005)) -> DataFrame:
    """:func:`erase_users` into a new folder under the shared checkpoint folder."""
    return erase_users(spark, folder, list(users), new_work_dir(spark, "erased"))


ERASE_USERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE gone) AS n_erased, count(*) FILTER (WHERE NOT gone) AS n_kept FROM (SELECT "
    + (
        " OR ".join(f"{c} IN (5000000000, 5000000005)" for c in columns)
        if columns
        else "regexp_matches(line, '(^|[^0-9])0*(5000000000|5000000005)([^0-9]|$)')"
    )
    + f" AS gone FROM {name})"
    for name, columns in USER_COLUMNS.items()
)


def _write_hobby_counts(profiles: DataFrame, out: str) -> None:
    """The hobby report without hobbies that a line can't carry."""
    counts = hobby_frequency(profiles).where(~F.col("hobby").rlike("[\t\n]"))
    _write_lines(counts, out, REPORTS["hobby_frequency"].line(), [F.col("hobby").asc()])


def hobby_report_changes(spark: SparkSession, last: str, profiles: DataFrame, out: str) -> DataFrame:
    """Write the hobby report of ``profiles`` to the new folder ``out``, and
    return the hobbies whose number of members differs from the report in
    folder ``last``: ``hobby``, ``n_before`` and ``n_after``, 0 where a report
    lacks the hobby."""
    _write_hobby_counts(profiles, out)
    before, after = (
        read_report_back(spark, folder).select(F.col("key").alias("hobby"), F.col("value").cast("bigint").alias(n))
        for folder, n in ((last, "n_before"), (out, "n_after"))
    )
    return full_join_defaults(before, after, "hobby", {"n_before": 0, "n_after": 0}).where("n_before != n_after")


def run_hobby_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes from the report on the stored profiles to the one after their drop."""
    t, last, out = TableSet(spark, folder), new_work_dir(spark, "last-hobbies"), new_work_dir(spark, "hobbies")
    _write_hobby_counts(t.user_profiles, last)
    merged = loads.merge_profile_updates(t.user_profiles, loads.load_profile_lines(t.profile_lines))
    return hobby_report_changes(spark, last, merged, out)


HOBBY_REPORT_CHANGES_SQL = f"""
WITH old AS ({HOBBY_FREQUENCY_SQL}), merged AS ({loads.MERGE_PROFILE_UPDATES_SQL}),
     new AS ({HOBBY_FREQUENCY_SQL.replace("user_profiles", "merged")})
SELECT hobby, coalesce(old.n_users, 0) AS n_before, coalesce(new.n_users, 0) AS n_after
FROM old FULL JOIN new USING (hobby)
WHERE n_before <> n_after AND NOT regexp_matches(hobby, '[\\t\\n]')
"""


def write_user_reports(
    spark: SparkSession, tables: str, out: str, hobby: str, k: int, now: int, window: int, since: int, target: int
) -> DataFrame:
    """Run the reports that take parameters and return ``report, user_id,
    value`` for all of them.  Each goes to its own new folder
    ``<out>/report=<name>``; the job fails if one exists."""
    none = F.lit(None).cast("bigint")
    found = {
        "top_pages": (runs.run_top_pages(spark, tables, k), "page_id", F.col("n_visits")),
        "users_with_hobby": (runs.run_users_with_hobby(spark, tables, hobby), "user_id", none),
        "inactive_users": (runs.run_inactive_users(spark, tables, now, window), "user_id", none),
        "recent_follower_counts": (runs.run_recent_follower_counts(spark, tables, since), "user_id", F.col("n_recent")),
        "hop_distance_to_user": (runs.run_hop_distance_to_user(spark, tables, target), "user_id", F.col("hops")),
    }
    for name, (rows, user, value) in found.items():
        rows.select(F.col(user).alias("user_id"), value.cast("bigint").alias("value")).write.mode(
            "errorifexists"
        ).parquet(f"{out}/report={name}")
    return spark.read.parquet(out).select("report", "user_id", "value")


def run_reports_with_parameters(
    spark: SparkSession,
    folder: str,
    hobby: str = "Chess",
    k: int = 25,
    now: int = 900_000,
    window: int = 720,
    since: int = 900_000,
    target: int = 5_000_000_001,
) -> DataFrame:
    """:func:`write_user_reports` into a new folder under the shared checkpoint folder."""
    out = new_work_dir(spark, "user-reports")
    return write_user_reports(spark, folder, out, hobby, k, now, window, since, target)


REPORTS_WITH_PARAMETERS_SQL = """
WITH RECURSIVE r(user_id, hops) AS (
  SELECT CAST(5000000001 AS BIGINT), 0
  UNION
  SELECT f.follower_id, r.hops + 1 FROM r JOIN follow_edges f ON f.followee_id = r.user_id WHERE r.hops < 50),
c AS (SELECT coalesce(user_id, page_id) AS id, count(page_id) AS n
      FROM user_profiles FULL JOIN page_visits ON page_id = user_id GROUP BY 1)
SELECT 'hop_distance_to_user' AS report, user_id, CAST(min(hops) AS BIGINT) AS value FROM r GROUP BY user_id
UNION ALL (SELECT 'top_pages', id, n FROM c ORDER BY n DESC, id LIMIT 25)
UNION ALL SELECT 'users_with_hobby', user_id, NULL FROM user_profiles WHERE hobby = 'Chess'
UNION ALL SELECT 'inactive_users', user_id, NULL FROM user_profiles
  WHERE (SELECT max(action_time) FROM page_visits WHERE actor_id = user_id) <= 899280
UNION ALL SELECT 'recent_follower_counts', followee_id, count(*) FROM follow_edges
  WHERE follow_time >= 900000 GROUP BY followee_id
"""
