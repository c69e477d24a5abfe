"""Graph jobs over adjacency text: edges, names, degrees and breadth-first distances.

Adjacency lines read ``id n1 n2 ...``: the first id is connected to every
later id, and one id may span several lines.  Name lines read ``id "NAME"``.

Breadth-first search is a loop of DataFrame joins that touches only the
frontier: each level joins the newest vertices with the edge table (which is
de-duplicated, partitioned on the joined end and checkpointed once, so the join
shuffles only the frontier), drops vertices already reached with an anti-join,
and checkpoints the new vertices alone into the shared checkpoint folder.  The
vertices reached so far are the union of these levels.  These joins are merge
joins, because a broadcast would pass whole levels through the driver each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import top_k
from kestrel.session import checkpoint_root

_NAME_LINE = r'^([0-9]+)\s+"(.*)"$'


def adjacency_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per usable adjacency line: ``ids`` = its integer tokens in order.

    Lines are trimmed and split on runs of white space; empty lines and lines
    with a token that is not an integer are dropped.
    """
    stripped = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    ids = F.transform(F.split(stripped, r"\s+"), lambda t: t.try_cast("bigint"))
    return (lines.select(stripped.alias("__s"), ids.alias("ids"))
            .filter((F.col("__s") != "") & F.forall("ids", lambda x: x.isNotNull()))
            .select("ids"))


def adjacency_to_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Directed edges from each line's first id to every other id on it (repeats kept)."""
    toks = adjacency_tokens(lines, line_col)
    return toks.select(F.col("ids")[0].alias("src"),
                       F.explode(F.slice("ids", 2, F.size("ids"))).alias("dst"))


def load_vertices(lines: DataFrame, line_col: str = "line", max_id: int | None = None) -> DataFrame:
    """``id "NAME"`` lines to (id, name); lines without a quoted name are dropped."""
    matched = lines.filter(F.col(line_col).rlike(_NAME_LINE)).select(
        F.regexp_extract(line_col, _NAME_LINE, 1).try_cast("bigint").alias("id"),
        F.regexp_extract(line_col, _NAME_LINE, 2).alias("name"))
    matched = matched.filter(F.col("id").isNotNull())
    if max_id is not None:
        matched = matched.filter(F.col("id") < max_id)
    return matched


def connection_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per first-token id, the sum over its lines of (tokens - 1)."""
    toks = adjacency_tokens(lines, line_col)
    return (toks.select(F.col("ids")[0].alias("id"), (F.size("ids") - 1).alias("__n"))
            .groupBy("id").agg(F.sum("__n").cast("bigint").alias("connections")))


def most_connected(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The one id with the most connections (ties: highest id), with its name or NULL."""
    counts = connection_counts(lines)
    best = top_k(counts, [F.col("connections").desc(), F.col("id").desc()], 1).drop("rank")
    return best.join(names.dropDuplicates(["id"]), "id", "left").select("id", "name", "connections")


def least_connected(lines: DataFrame, names: DataFrame, ties: bool = True) -> DataFrame:
    """Named ids at the minimum connection count (which may be 0); with ``ties`` False, the lowest one."""
    counts = connection_counts(lines)
    lowest = counts.agg(F.min("connections").alias("__min"))
    at_min = counts.join(F.broadcast(lowest), F.col("connections") == F.col("__min")).drop("__min")
    named = at_min.join(names.dropDuplicates(["id"]), "id").select("id", "name", "connections")
    if not ties:
        named = top_k(named, [F.col("id")], 1).drop("rank")
    return named


def degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree per vertex; a self-edge counts twice."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def top_degrees(edges: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named vertices with the greatest degree, ties by id."""
    named = degrees(edges).join(names.dropDuplicates(["id"]), "id")
    return top_k(named, [F.col("degree").desc(), F.col("id")], k).select("rank", "id", "name", "degree")


def _prepared_edges(edges: DataFrame, joined_end: str = "src") -> DataFrame:
    spark = edges.sparkSession
    checkpoint_root(spark)
    distinct = edges.select("src", "dst").distinct()
    return distinct.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), joined_end).checkpoint(eager=True)


def _next_level(level: DataFrame, edges: DataFrame, near: str, far: str, reached: DataFrame) -> DataFrame:
    """Vertices at the ``far`` end of an edge whose ``near`` end is in ``level``, without those already reached."""
    return (level.hint("merge").join(edges, level["id"] == edges[near]).select(F.col(far).alias("id")).distinct()
            .join(reached.select("id").hint("merge"), "id", "left_anti")).checkpoint(eager=True)


def shortest_hops(edges: DataFrame, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Shortest directed hop count from ``source`` to every vertex; NULL beyond ``max_depth``."""
    spark = edges.sparkSession
    g = _prepared_edges(edges)
    visited = spark.createDataFrame([(source, 0)], "id bigint, hops int")
    frontier = visited.select("id")
    for depth in range(1, max_depth + 1):
        frontier = _next_level(frontier, g, "src", "dst", visited)
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(depth)))
    vertices = (g.select(F.col("src").alias("id")).union(g.select(F.col("dst").alias("id")))
                .union(spark.createDataFrame([(source,)], "id bigint")).distinct())
    return vertices.join(visited.hint("merge"), "id", "left").select("id", F.col("hops").cast("int"))


def degrees_of_separation(edges: DataFrame, source: int = 1, target: int = 40,
                          max_depth: int = 10) -> DataFrame:
    """First level at which ``target`` is reached from ``source`` and how many frontier vertices lead there.

    The search runs from both ends, always from the one with the smaller newest level, until the levels meet; two
    short searches visit far fewer vertices than one long one.  From the meeting vertices the levels around the target
    are then followed back to its last predecessors, which are the ones to count.
    """
    spark = edges.sparkSession
    schema = "source bigint, target bigint, degrees int, hits bigint"
    if source == target:
        return spark.createDataFrame([(source, target, 0, 0)], schema)
    out_edges, in_edges = _prepared_edges(edges), _prepared_edges(edges, "dst")
    ahead = after_source = spark.createDataFrame([(source,)], "id bigint")
    before_target = spark.createDataFrame([(target,)], "id bigint")
    behind = [before_target]  # behind[i] holds the vertices i hops before the target
    ahead_size = behind_size = 1
    for depth in range(1, max_depth + 1):
        if depth == 1 or behind_size <= ahead_size:
            behind.append(_next_level(behind[-1], in_edges, "dst", "src", before_target))
            before_target = before_target.unionByName(behind[-1])
            newest = behind_size = behind[-1].count()
        else:
            ahead = _next_level(ahead, out_edges, "src", "dst", after_source)
            after_source = after_source.unionByName(ahead)
            newest = ahead_size = ahead.count()
        if not newest:
            break
        meeting = ahead.join(behind[-1], "id", "left_semi").checkpoint(eager=True)
        if not meeting.isEmpty():
            for level in reversed(behind[1:-1]):
                following = meeting.join(out_edges, meeting["id"] == out_edges["src"]).select(F.col("dst").alias("id"))
                meeting = following.distinct().join(level, "id", "left_semi")
            return spark.createDataFrame([(source, target, depth, meeting.count())], schema)
    return spark.createDataFrame([(source, target, None, 0)], schema)


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, steps: int = 6) -> DataFrame:
    """``(id, influence)``: 1 - damping, plus damping times what the sources of its edges pass on in equal parts.

    Edges are distinct ``(src, dst)`` pairs; a vertex without outgoing edges passes nothing on.  ``steps`` rounds run as
    one job and are checkpointed, until no value moves by more than ``tolerance`` of itself in such a job.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    passed = edges.groupBy("src").agg((damping / F.count(F.lit(1))).alias("part"))
    links = edges.join(passed, "src").checkpoint()
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ranks = ids.withColumn("influence", F.lit(1 - damping)).checkpoint()
    while True:
        new = ranks
        for _ in range(steps):
            sums = (links.join(new, F.col("src") == F.col("id"))
                    .select("dst", (F.col("influence") * F.col("part")).alias("x"))
                    .unionByName(ranks.select(F.col("id").alias("dst"), F.lit(1 - damping).alias("x"))))
            new = sums.groupBy(F.col("dst").alias("id")).agg(F.sum("x").alias("influence"))
        new = new.checkpoint()
        moved = (new.join(ranks.withColumnRenamed("influence", "old"), "id")
                 .agg(F.max(F.abs(F.col("influence") - F.col("old")) / F.col("influence"))).first()[0])
        ranks = new
        if moved is None or moved <= tolerance:
            return ranks


def close_circles(edges: DataFrame) -> DataFrame:
    """``(id, acquaintances, linked_pairs, closeness)``: how many of a vertex's acquaintances know each other.

    Direction, repeats and self-edges do not matter.  Every triangle is found once, from its vertex of lowest degree:
    edges point to the end of higher degree, so a vertex known to everybody still has few edges to pair with each other,
    at most the square root of twice the number of all edges.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    known = known.checkpoint()
    degree = known.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("acquaintances"))
    rank = F.struct("acquaintances", "id").alias("rank")
    ranked = (known.join(degree.select(F.col("id").alias("a"), rank.alias("x")), "a")
              .join(degree.select(F.col("id").alias("b"), rank.alias("y")), "b")
              .select(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high")).checkpoint())
    one, other = ranked.select("low", F.col("high").alias("p")), ranked.select("low", F.col("high").alias("q"))
    corners = (one.join(other, "low").filter("p < q")
               .select(F.col("low.id").alias("i"), F.col("p.id").alias("j"), F.col("q.id").alias("k")))
    sides = ranked.select(F.col("low.id").alias("j"), F.col("high.id").alias("k"))
    triangles = (corners.join(sides, ["j", "k"]).select(F.explode(F.array("i", "j", "k")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("linked")))
    n, linked = F.col("acquaintances"), F.coalesce("linked", F.lit(0)).cast("bigint")
    return degree.join(triangles, "id", "left").select(
        "id", "acquaintances", linked.alias("linked_pairs"), F.when(n > 1, linked / (n * (n - 1) / 2)).alias("closeness"))


def reach(edges: DataFrame) -> DataFrame:
    """``(id, direct, total, levels)`` of every vertex with an edge to another one: how many it reaches, and how far.

    ``direct`` counts one step, ``total`` any number; ``levels`` is the distance of the farthest.  Distances double:
    whatever lies s+1 to 2s steps away is known from the vertices exactly s steps away, so a chain of a thousand steps
    takes ten rounds.  The work grows with the number of (start, reached) pairs.  Circles do no harm.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.filter("src <> dst").select("src", "dst", F.lit(1).alias("steps")).distinct().checkpoint()
    span = 1
    while True:
        farthest = pairs.filter(F.col("steps") == span)
        if farthest.isEmpty():
            break
        onward = pairs.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("steps").alias("more"))
        longer = (farthest.join(onward, "dst").filter(~F.col("src").eqNullSafe(F.col("end")))
                  .select("src", F.col("end").alias("dst"), (F.col("steps") + F.col("more")).alias("steps")))
        pairs = pairs.unionByName(longer).groupBy("src", "dst").agg(F.min("steps").alias("steps")).checkpoint()
        span *= 2
    return pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.when(F.col("steps") == 1, 1)).alias("direct"),
                                                       F.count(F.lit(1)).alias("total"), F.max("steps").alias("levels"))
