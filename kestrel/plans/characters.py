"""Queries over the character co-appearance graph (adjacency and name lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph
from kestrel.sources.tables import read_table


def _links(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "character_links")


def _names(spark: SparkSession, base_dir: str, max_id: int | None = None) -> DataFrame:
    return graph.load_vertices(read_table(spark, base_dir, "character_names"), max_id=max_id)


def character_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed edges from each adjacency line's first id to every other id on it."""
    return graph.adjacency_to_edges(_links(spark, base_dir))


# Adjacency lines as integer token lists, as the jobs tokenise them.
_TOKENS_SQL = r"""
SELECT ids FROM (
  SELECT list_transform(string_split_regex(s, '\s+'), lambda x: TRY_CAST(x AS BIGINT)) AS ids, s
  FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM character_links) a
) b
WHERE s <> '' AND list_bool_and(list_transform(ids, lambda x: x IS NOT NULL))
"""

CHARACTER_EDGES_SQL = f"SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM ({_TOKENS_SQL}) t"


def character_vertices(spark: SparkSession, base_dir: str, max_id: int | None = None) -> DataFrame:
    """Id and name of every line shaped ``id "NAME"``."""
    return _names(spark, base_dir, max_id)


_VERTICES_SQL = r"""
SELECT CAST(regexp_extract(line, '^([0-9]+)\s+"(.*)"$', 1) AS BIGINT) AS id,
       regexp_extract(line, '^([0-9]+)\s+"(.*)"$', 2) AS name
FROM character_names WHERE regexp_matches(line, '^([0-9]+)\s+"(.*)"$')
"""
CHARACTER_VERTICES_SQL = _VERTICES_SQL


def character_connection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connections per first-token id, summed over its lines."""
    return graph.connection_counts(_links(spark, base_dir))


CHARACTER_CONNECTION_COUNTS_SQL = f"""
SELECT ids[1] AS id, CAST(sum(len(ids) - 1) AS BIGINT) AS connections FROM ({_TOKENS_SQL}) t GROUP BY ids[1]
"""


def most_connected_character(spark: SparkSession, base_dir: str) -> DataFrame:
    """The character with the most connections (ties: highest id), with its name."""
    return graph.most_connected(_links(spark, base_dir), _names(spark, base_dir))


MOST_CONNECTED_CHARACTER_SQL = f"""
SELECT c.id, v.name, c.connections
FROM (SELECT * FROM ({CHARACTER_CONNECTION_COUNTS_SQL}) x ORDER BY connections DESC, id DESC LIMIT 1) c
LEFT JOIN ({_VERTICES_SQL}) v ON v.id = c.id
"""


def least_connected_characters(spark: SparkSession, base_dir: str, ties: bool = True) -> DataFrame:
    """Every named character at the minimum connection count."""
    return graph.least_connected(_links(spark, base_dir), _names(spark, base_dir), ties)


LEAST_CONNECTED_CHARACTERS_SQL = f"""
SELECT c.id, v.name, c.connections
FROM ({CHARACTER_CONNECTION_COUNTS_SQL}) c JOIN ({_VERTICES_SQL}) v ON v.id = c.id
WHERE c.connections = (SELECT min(connections) FROM ({CHARACTER_CONNECTION_COUNTS_SQL}) m)
"""


def top_degrees(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` named characters with the greatest in-degree plus out-degree."""
    return graph.top_degrees(character_edges(spark, base_dir), _names(spark, base_dir), k)


TOP_DEGREES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d.degree DESC, d.id) AS INTEGER) AS rank, d.id, v.name, d.degree
FROM (SELECT id, count(*) AS degree FROM (
        SELECT src AS id FROM ({CHARACTER_EDGES_SQL}) e1 UNION ALL SELECT dst FROM ({CHARACTER_EDGES_SQL}) e2) u
      GROUP BY id) d
JOIN ({_VERTICES_SQL}) v ON v.id = d.id ORDER BY rank LIMIT 10
"""


def shortest_hops(spark: SparkSession, base_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Directed hop count from ``source`` to every character within ``max_depth``."""
    return graph.shortest_hops(character_edges(spark, base_dir), source, max_depth)


def _bfs_sql(source: int, max_depth: int) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({CHARACTER_EDGES_SQL}) x),
bfs(id, d) AS (
  SELECT CAST({source} AS BIGINT), 0
  UNION
  SELECT e.dst, b.d + 1 FROM bfs b JOIN e ON e.src = b.id WHERE b.d < {max_depth}
)"""


SHORTEST_HOPS_SQL = _bfs_sql(1, 10) + f"""
SELECT v.id, CAST(min(b.d) AS INTEGER) AS hops
FROM (SELECT src AS id FROM e UNION SELECT dst FROM e UNION SELECT CAST(1 AS BIGINT)) v
LEFT JOIN bfs b ON b.id = v.id GROUP BY v.id
"""


def degrees_of_separation(spark: SparkSession, base_dir: str, source: int = 1, target: int = 40,
                          max_depth: int = 10) -> DataFrame:
    """Breadth-first level at which ``target`` is first reached from ``source``, and the hits there."""
    return graph.degrees_of_separation(character_edges(spark, base_dir), source, target, max_depth)


DEGREES_OF_SEPARATION_SQL = _bfs_sql(1, 10) + """,
dist AS (SELECT id, min(d) AS d FROM bfs GROUP BY id),
lvl AS (SELECT (SELECT d FROM dist WHERE id = 40) AS degrees)
SELECT CAST(1 AS BIGINT) AS source, CAST(40 AS BIGINT) AS target, CAST(lvl.degrees AS INTEGER) AS degrees,
       CAST(CASE WHEN lvl.degrees IS NULL OR lvl.degrees = 0 THEN 0 ELSE
         (SELECT count(DISTINCT e.src) FROM e JOIN dist ON dist.id = e.src
          WHERE e.dst = 40 AND dist.d = lvl.degrees - 1) END AS BIGINT) AS hits
FROM lvl
"""


def character_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every character's influence: links from influential characters count more."""
    ranks = graph.influence(character_edges(spark, base_dir).distinct())
    names = _names(spark, base_dir).groupBy("id").agg(F.min("name").alias("name"))
    return ranks.join(names, "id", "left").select("id", "name", "influence")


def character_circles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of a character's acquaintances know each other: close circles near 1, links between groups near 0."""
    circles = graph.close_circles(character_edges(spark, base_dir))
    names = _names(spark, base_dir).groupBy("id").agg(F.min("name").alias("name"))
    return circles.join(names, "id", "left").select("id", "name", "acquaintances", "linked_pairs", "closeness")


CHARACTER_CIRCLES_SQL = f"""
WITH e AS (SELECT * FROM ({CHARACTER_EDGES_SQL}) x WHERE src <> dst),
k AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
n AS (SELECT a AS id, count(*) AS acquaintances FROM k GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS linked FROM k x JOIN k y ON x.a = y.a AND x.b < y.b JOIN k z ON z.a = x.b AND z.b = y.b
      GROUP BY x.a),
v AS (SELECT id, min(name) AS name FROM ({_VERTICES_SQL}) w GROUP BY id)
SELECT n.id, v.name, acquaintances, coalesce(linked, 0) AS linked_pairs,
       CASE WHEN acquaintances > 1 THEN coalesce(linked, 0) / (acquaintances * (acquaintances - 1) / 2) END AS closeness
FROM n LEFT JOIN t ON t.id = n.id LEFT JOIN v ON v.id = n.id
"""
