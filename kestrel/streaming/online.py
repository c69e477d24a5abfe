"""Online models updated batch by batch: streaming k-means and streaming least squares.

Each batch is reduced on the executors to a handful of numbers — per-cluster
point sums and counts, or the ``X^T X`` / ``X^T y`` sums of a linear model —
and the model update is done on those.  The model after every batch is saved
under its batch id in the query's checkpoint folder, so a restarted query
resumes from the model of the last finished batch and a replayed batch is
never learned twice.

A micro-batch may also be cut into arrival-time intervals (``interval``), each
applied in order as its own update, which replays a recorded stream with the
batch boundaries it had when it arrived.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.windows import slot_of


# ---------------------------------------------------------------- model state per batch id

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def save_state(spark: SparkSession, folder: str, batch_id: int, state: dict) -> None:
    """Write the model after ``batch_id`` as a small JSON file (replaces an earlier attempt)."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/state-{batch_id:012d}.json")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(state).encode("utf-8")))
    finally:
        out.close()


def load_state(spark: SparkSession, folder: str, before: int) -> dict | None:
    """The model saved by the newest batch older than ``before``, if any."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("state-") and name.endswith(".json"):
            bid = int(name[len("state-"):-len(".json")])
            if bid < before and (best is None or bid > best[0]):
                best = (bid, status.getPath())
    if best is None:
        return None
    stream = fs.open(best[1])
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return json.loads(text)


def intervals(batch: DataFrame, time_col: str, interval_seconds: int | None) -> list[int | None]:
    """Arrival-time intervals present in a batch, in order (``[None]`` when not cutting); rows without a time have none."""
    if not interval_seconds:
        return [None]
    rows = batch.select(slot_of(F.col(time_col), interval_seconds).alias("i")).filter("i IS NOT NULL").distinct().orderBy("i").collect()
    return [r["i"] for r in rows]


def _in_interval(df: DataFrame, time_col: str, interval_seconds: int | None, i: int | None) -> DataFrame:
    if i is None:
        return df
    return df.filter(slot_of(F.col(time_col), interval_seconds) == F.lit(i))


# ---------------------------------------------------------------- k-means

def nearest_centre(features: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance (ties: lowest index), as an expression."""
    dists = []
    for c in centres:
        d = None
        for j, cj in enumerate(c):
            term = (features[j] - F.lit(float(cj))) * (features[j] - F.lit(float(cj)))
            d = term if d is None else d + term
        dists.append(d)
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best.cast("int")


def seed_centres(train: DataFrame, k: int, dim: int, seed: int) -> list[list[float]]:
    """Starting centres drawn from all training points, each far from the ones before; none without points.

    The first is drawn evenly, the others with a chance that grows with the eighth power of the distance to the nearest
    centre so far, so that groups far apart get one each: of all points the one with the smallest ``-ln(u) / d2**4`` is
    taken, ``u`` being a seeded hash of the point's ``seq`` and ``d2`` the squared distance.  Every draw is one aggregate, so only the centres themselves reach the driver.
    """
    chosen: list[list[float]] = []
    for turn in range(k):
        u = (F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), F.col("seq")), F.lit(1 << 53)) + 1) / float((1 << 53) + 1)
        d2 = F.lit(1.0)
        if chosen:
            d2 = F.array_min(F.array(*[sum((F.col("features")[j] - c[j]) * (F.col("features")[j] - c[j])
                                           for j in range(dim)) for c in chosen]))
        draw = train.select("features", "seq", (-F.log(u) / F.greatest(F.pow(d2, F.lit(4.0)), F.lit(1e-300))).alias("turn"))
        found = draw.agg(F.min_by("features", F.struct("turn", "seq"))).first()[0]
        if found is None:
            return []
        chosen.append([float(x) for x in found])
    return chosen


def kmeans_update(centres: list[list[float]], weights: list[float], sums: dict[int, list[float]],
                  counts: dict[int, int], decay: float) -> tuple[list[list[float]], list[float]]:
    """Move every centre ``c`` of weight ``n`` to ``(c n decay + sum of its m new points) / (n decay + m)``."""
    moved, total = [], []
    for i, (centre, weight) in enumerate(zip(centres, weights)):
        old, m = weight * decay, counts.get(i, 0)
        total.append(old + m)
        moved.append([(c * old + s) / (old + m) for c, s in zip(centre, sums[i])] if m else list(centre))
    return moved, total


def kmeans_batch_step(train: DataFrame, centres: list[list[float]], weights: list[float], decay: float):
    """One update from one batch of training points (aggregated on the executors)."""
    dim = len(centres[0])
    assigned = train.select(nearest_centre(F.col("features"), centres).alias("c"), "features")
    stats = assigned.groupBy("c").agg(F.count(F.lit(1)).alias("m"),
                                      *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(dim)]).collect()
    sums = {r["c"]: [float(r[f"s{j}"]) for j in range(dim)] for r in stats}
    counts = {r["c"]: int(r["m"]) for r in stats}
    return kmeans_update(centres, weights, sums, counts, decay)


def streaming_kmeans_batch(spark: SparkSession, state_folder: str, out_folder: str, k: int = 5,
                           decay: float = 1.0, dim: int = 2, seed: int = 42, interval_seconds: int | None = None):
    """A ``foreachBatch`` callback: train on ``kind = kmeans_train`` rows, label ``kmeans_test`` rows.

    Batch rows need (seq, kind, arrived_at, label, features) as made by
    ``kestrel.functions.points.labeled_points``.  Test rows of an interval are
    labelled with the model updated by that interval's training rows.  Centres are
    drawn from the first interval that has training rows; test rows before it get
    a NULL cluster.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            steps = intervals(rows, "arrived_at", interval_seconds)
            state = load_state(spark, state_folder, batch_id)
            centres, weights = (state["centres"], state["weights"]) if state else ([], [])
            labelled = []
            for i in steps:
                part = _in_interval(rows, "arrived_at", interval_seconds, i)
                train = part.filter(F.col("kind") == "kmeans_train")
                if not centres:
                    centres, weights = seed_centres(train, k, dim, seed), [0.0] * k
                if centres:
                    centres, weights = kmeans_batch_step(train, centres, weights, decay)
                labelled.append((i, [list(c) for c in centres]))
            models = spark.createDataFrame(
                [(i if i is not None else -1, c) for i, c in labelled], "interval long, centres array<array<double>>")
            test = rows.filter(F.col("kind") == "kmeans_test")
            if interval_seconds:
                test = test.withColumn("interval", slot_of(F.col("arrived_at"), interval_seconds))
            else:
                test = test.withColumn("interval", F.lit(-1).cast("bigint"))
            scored = test.join(F.broadcast(models), "interval").select(
                "seq", F.col("label").cast("int").alias("label"),
                F.when(F.size("centres") == k, _nearest_from_array(F.col("features"), F.col("centres"), k)).alias("cluster"))
            scored.write.mode("overwrite").parquet(f"{out_folder.rstrip('/')}/batch_id={batch_id}")
            save_state(spark, state_folder, batch_id, {"centres": centres, "weights": weights})
        finally:
            rows.unpersist()
    return on_batch


def _nearest_from_array(features: Column, centres: Column, k: int) -> Column:
    """Nearest of ``k`` centres held in an array column (ties: lowest index)."""
    def dist(i: int) -> Column:
        c = F.get(centres, i)
        return F.aggregate(F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    best, best_d = F.lit(0), dist(0)
    for i in range(1, k):
        d = dist(i)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.when(d < best_d, d).otherwise(best_d)
    return best.cast("int")


# ---------------------------------------------------------------- least squares by gradient steps

def normal_sums(train: DataFrame) -> list[tuple[int, np.ndarray, np.ndarray, int]]:
    """Per ``interval``, in order: ``X^T X``, ``X^T y`` and the number of rows, X = [x, 1] (with intercept).

    The sums do not depend on the model, so one aggregate serves all intervals.
    """
    x = F.col("features")[0]
    y = F.col("label")
    sums = train.filter("interval IS NOT NULL").groupBy("interval").agg(
        F.count(F.lit(1)).alias("m"), F.sum(x * x).alias("xx"), F.sum(x).alias("x1"), F.sum(x * y).alias("xy"),
        F.sum(y).alias("y1")).orderBy("interval")
    return [(r["interval"], np.array([[r["xx"], r["x1"]], [r["x1"], float(r["m"])]]), np.array([r["xy"], r["y1"]]), r["m"])
            for r in sums.collect()]


def gradient_steps(w: np.ndarray, xtx: np.ndarray, xty: np.ndarray, m: int, step: float,
                   iterations: int) -> np.ndarray:
    """Full-batch gradient descent on mean squared error, step ``step / sqrt(t)`` at iteration t."""
    if m == 0:
        return w
    for t in range(1, iterations + 1):
        grad = (xtx @ w - xty) / m
        w = w - (step / math.sqrt(t)) * grad
    return w


def streaming_regression_batch(spark: SparkSession, state_folder: str, out_folder: str, step: float = 0.1,
                               iterations: int = 50, interval_seconds: int | None = None):
    """A ``foreachBatch`` callback: fit on each interval's rows, then score them with the updated model."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            state = load_state(spark, state_folder, batch_id) or {"w": [0.0, 0.0]}
            w = np.array(state["w"], dtype=float)
            models = []
            interval = slot_of(F.col("arrived_at"), interval_seconds) if interval_seconds else F.lit(-1).cast("bigint")
            keyed = rows.withColumn("interval", interval)
            for i, xtx, xty, m in normal_sums(keyed):
                w = gradient_steps(w, xtx, xty, m, step, iterations)
                models.append((i, float(w[0]), float(w[1])))
            table = spark.createDataFrame(models, "interval long, slope double, intercept double")
            scored = keyed.join(F.broadcast(table), "interval").select(
                "seq", "label", F.col("features")[0].alias("x"),
                (F.col("slope") * F.col("features")[0] + F.col("intercept")).alias("prediction"))
            scored.write.mode("overwrite").parquet(f"{out_folder.rstrip('/')}/batch_id={batch_id}")
            save_state(spark, state_folder, batch_id, {"w": [float(v) for v in w]})
        finally:
            rows.unpersist()
    return on_batch
