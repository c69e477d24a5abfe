"""Queries over the member export, plus catalog and file round trips of other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph, keyed, members
from kestrel.session import scratch_path
from kestrel.sources import catalog, cells, documents, files, jdbc
from kestrel.sources.tables import read_table


def _export(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "member_export")


def load_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member id, mobile number and three time columns of every exported row, as text."""
    return members.load_members(_export(spark, base_dir))


LOAD_MEMBERS_SQL = "SELECT mbr_id, mbr_mobile, last_login_time, ts, dt FROM member_export"


def member_latest_snapshot(spark: SparkSession, base_dir: str, location: str | None = None,
                           buckets: int = 8) -> DataFrame:
    """The current row per member id, written as a table keyed by it and read back."""
    snap = members.latest_snapshot(_export(spark, base_dir))
    target = location or scratch_path(spark, "member_latest_snapshot")
    return catalog.write_bucketed_table(snap, "member_latest_snapshot", "mbr_id", target, buckets)


MEMBER_LATEST_SNAPSHOT_SQL = """
SELECT mbr_id, msg_update_time, ts, dt, nickname, mbr_level_name, last_login_time FROM (
  SELECT *, row_number() OVER (PARTITION BY mbr_id ORDER BY msg_update_time DESC,
                                TRY_CAST(ts AS DECIMAL(38,0)) DESC NULLS LAST) AS rn
  FROM member_export) x WHERE rn = 1
"""


def member_to_documents(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """All-text documents of the member rows, written as a JSON-lines collection."""
    docs = documents.rows_to_documents(_export(spark, base_dir), "mbr_id")
    target = location or scratch_path(spark, "member_documents")
    documents.write_documents(docs, target)
    return docs


def member_documents_sql(columns: list[str]) -> str:
    entries = ", ".join(f"{{'k': '{c.strip()}', 'v': coalesce({c}, 'NULL')}}" for c in columns)
    return (f"SELECT mbr_id, map_from_entries(list_filter([{entries}], lambda e: e.v <> 'null')) AS doc "
            f"FROM member_export")


def member_to_cells(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Current member fields as wide-column cells, written to a cell table."""
    snap = members.latest_snapshot(_export(spark, base_dir),
                                   columns=["mbr_id", "msg_update_time", "ts",
                                            *[q for qs in members.CELL_FAMILIES.values() for q in qs]])
    out = cells.rows_to_cells(snap, "mbr_id", members.CELL_FAMILIES)
    target = location or scratch_path(spark, "member_cells")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _snapshot_cells_sql() -> str:
    snap = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mbr_id ORDER BY msg_update_time DESC,
                TRY_CAST(ts AS DECIMAL(38,0)) DESC NULLS LAST) AS rn FROM member_export) x WHERE rn = 1)"""
    parts = []
    for family, qualifiers in members.CELL_FAMILIES.items():
        for q in qualifiers:
            parts.append(f"SELECT 'Key_' || mbr_id AS row_key, '{family}' AS family, '{q}' AS qualifier, "
                         f"coalesce({q}, 'NULL') AS value FROM {snap} s")
    return " UNION ALL ".join(parts)


MEMBER_TO_CELLS_SQL = _snapshot_cells_sql()


def export_date_shards(spark: SparkSession, base_dir: str, n_targets: int = 3,
                       dates: list[str] | None = None) -> DataFrame:
    """Each listed export date goes, with all its rows, to target ``position mod n_targets``.

    Targets here are Parquet folders under the checkpoint root; pass JDBC
    writers to ``kestrel.sources.jdbc.export_shards`` to send them to databases.
    """
    root = scratch_path(spark, "export_date_shards")

    def folder_writer(i: int):
        return lambda rows: rows.write.mode("overwrite").parquet(f"{root}/target={i}")

    return jdbc.export_shards(_export(spark, base_dir), "dt", [folder_writer(i) for i in range(n_targets)], dates)


EXPORT_DATE_SHARDS_SQL = """
SELECT d.dt, CAST((row_number() OVER (ORDER BY d.dt) - 1) % 3 AS INTEGER) AS target, d.n AS rows_written
FROM (SELECT dt, count(*) AS n FROM member_export WHERE dt IS NOT NULL GROUP BY dt) d
"""


def save_people_table(spark: SparkSession, base_dir: str, name: str = "people_saved",
                      location: str | None = None) -> DataFrame:
    """Drop, create and overwrite a catalog table from people, then query it back."""
    target = location or scratch_path(spark, "people_table")
    return catalog.save_table(read_table(spark, base_dir, "people"), name, target,
                              query=f"SELECT id, name, age, friends FROM {name}")


SAVE_PEOPLE_TABLE_SQL = "SELECT id, name, age, friends FROM people"


def write_files_roundtrip(spark: SparkSession, base_dir: str, fmt: str = "parquet", n_files: int = 1,
                          location: str | None = None) -> DataFrame:
    """Overwrite a folder with ratings in ``n_files`` files and read it back."""
    ratings = read_table(spark, base_dir, "ratings")
    target = location or scratch_path(spark, f"ratings_{fmt}")
    files.write_files(ratings, target, fmt, n_files)
    return files.read_files(spark, target, ratings.schema, fmt)


WRITE_FILES_ROUNDTRIP_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings"

TITLE_REQUIRED = ["title", "release_date", "director"]


def keyed_title_table(spark: SparkSession, base_dir: str, name: str = "titles_keyed",
                      location: str | None = None) -> DataFrame:
    """Titles loaded into a table keyed by item_id, bucketed on it; invalid rows quarantined."""
    root = location or scratch_path(spark, "keyed_title_table")
    titles = read_table(spark, base_dir, "titles")
    return catalog.write_keyed_table(titles, name, "item_id", TITLE_REQUIRED, f"{root}/table",
                                     buckets=2, quarantine=f"{root}/rejected")


KEYED_TITLE_TABLE_SQL = """
SELECT item_id, title, subtitle, release_date, director FROM titles
WHERE item_id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL AND director IS NOT NULL
  AND item_id IN (SELECT item_id FROM titles GROUP BY item_id HAVING count(*) = 1)
"""

TITLES_PER_DIRECTOR_QUERY = "SELECT director, count(*) AS num_titles FROM catalogue GROUP BY director"

KEYED_TABLE_SQL_SQL = f"SELECT director, count(*) AS num_titles FROM ({KEYED_TITLE_TABLE_SQL}) k GROUP BY director"


def titles_per_director(spark: SparkSession, table: str) -> DataFrame:
    """The keyed catalogue exposed as a view and queried with SQL: titles per director."""
    return catalog.query_table(spark, table, "catalogue", TITLES_PER_DIRECTOR_QUERY)


def cells_per_member(cell_table: DataFrame, prefix: str = "Key", sort_by: str | None = None) -> DataFrame:
    """Cells widened to one row per member key with the four stored qualifiers."""
    qualifiers = [q for qs in members.CELL_FAMILIES.values() for q in qs]
    return cells.cells_to_rows(cell_table, prefix, qualifiers, sort_by)


def people_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people").select("id", "name", "age", "friends")


def purchase_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases").select("cust_id", "item_id", "amount")


def member_level_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member, the export dates and the level name on each of them, in date order."""
    rows = read_table(spark, base_dir, "member_snapshots")
    newest = F.struct("msg_update_time", F.col("ts").try_cast("decimal(38,0)"))
    # The level travels in a struct, so that a date whose level is NULL keeps its entry.
    daily = rows.groupBy("mbr_id", "dt").agg(F.max_by(F.struct("mbr_level_name"), newest).alias("level"))
    history = F.array_sort(F.collect_list(F.struct("dt", F.col("level.mbr_level_name").alias("level"))))
    return (daily.groupBy("mbr_id").agg(history.alias("history"))
            .select("mbr_id", F.col("history.dt").alias("dates"), F.col("history.level").alias("levels")))


MEMBER_LEVEL_HISTORY_SQL = """
SELECT mbr_id, list(dt ORDER BY dt) AS dates, list(mbr_level_name ORDER BY dt) AS levels FROM (
  SELECT *, row_number() OVER (PARTITION BY mbr_id, dt ORDER BY msg_update_time DESC NULLS LAST,
                                TRY_CAST(ts AS DECIMAL(38,0)) DESC NULLS LAST) AS rn
  FROM member_snapshots) x WHERE rn = 1 GROUP BY mbr_id
"""


def member_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates and deletes that turn each full member export into the next one."""
    snapshots, values = read_table(spark, base_dir, "member_snapshots"), ["mbr_level_name", "mbr_point_cnt"]
    return keyed.change_feed(members.states_by_date(snapshots, values), "mbr_id", "dt", values, snapshots)


MEMBER_CHANGE_FEED_SQL = """
WITH s AS (SELECT mbr_id, dt, mbr_level_name AS l, mbr_point_cnt AS p FROM (
             SELECT *, row_number() OVER (PARTITION BY mbr_id, dt ORDER BY msg_update_time DESC NULLS LAST,
                                          TRY_CAST(ts AS DECIMAL(38,0)) DESC NULLS LAST) AS rn FROM member_snapshots) x WHERE rn = 1),
d AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS before FROM (SELECT DISTINCT dt FROM s) y),
new AS (SELECT s.*, before FROM s JOIN d ON d.dt = s.dt),
old AS (SELECT s.mbr_id, d.dt, l, p FROM s JOIN d ON d.before = s.dt)
SELECT coalesce(n.dt, o.dt) AS dt, coalesce(n.mbr_id, o.mbr_id) AS mbr_id,
       CASE WHEN o.dt IS NULL THEN 'insert' WHEN n.dt IS NULL THEN 'delete' ELSE 'update' END AS change,
       n.l AS mbr_level_name, n.p AS mbr_point_cnt
FROM new n FULL JOIN old o ON n.mbr_id = o.mbr_id AND n.dt = o.dt
WHERE n.dt IS NULL OR o.dt IS NULL OR n.l IS DISTINCT FROM o.l OR n.p IS DISTINCT FROM o.p
"""


def referral_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many others each member brought in, directly and through the people they brought in."""
    return graph.reach(members.referrals(_export(spark, base_dir))).withColumnRenamed("id", "mbr_id")


REFERRAL_REACH_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT referee_mbr_id AS src, mbr_id AS dst
  FROM (SELECT *, rank() OVER (PARTITION BY mbr_id ORDER BY msg_update_time DESC NULLS LAST) AS nth FROM member_export) x
  WHERE nth = 1 AND referee_mbr_id NOT IN ('', 'null') AND referee_mbr_id <> mbr_id),
r AS (SELECT src, dst, 1 AS steps FROM e
      UNION SELECT r.src, e.dst, steps + 1 FROM r JOIN e ON e.src = r.dst WHERE steps < 50),
nearest AS (SELECT src, dst, min(steps) AS steps FROM r WHERE src <> dst GROUP BY src, dst)
SELECT src AS mbr_id, count(*) FILTER (steps = 1) AS direct, count(*) AS total, max(steps) AS levels FROM nearest GROUP BY src
"""
