"""Nearest neighbours by inner product, searched with randomly rotated one-bit codes.

Every vector is taken relative to the mean of all, rotated, and kept as one bit per dimension with two numbers: its
length and how well the bits point along it.  From these follow an unbiased estimate of an inner product and a bound
on its error.  A query estimates all vectors of a block and computes exact products only for those whose upper bound
reaches the lower bound of its k-th best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage
from kestrel.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
# Rows of a block of queries and of a block of candidates; each pair of blocks is searched by one task.
QUERY_BLOCK = 8_192
CANDIDATE_BLOCK = 8_192
# Queries whose estimates are computed in one product of matrices.
QUERIES_AT_ONCE = 64
# Width of the error bound; the chance that an estimate lies outside falls exponentially with its square.
BOUND_WIDTH = 1.9
ROTATION_SEED = 11


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    normal = np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(normal)
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length of the difference to the centre, and cosine between the bits and that difference."""
    off = (vectors - centre) @ rotation(len(centre))
    length = np.linalg.norm(off, axis=1)
    fit = np.abs(off).sum(axis=1) / (np.maximum(length, 1e-300) * np.sqrt(len(centre)))
    return np.packbits(off > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def kth_largest(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value, or the least finite number if there are no more than ``k``."""
    return np.partition(values, -k)[-k] if len(values) > k else np.finfo(float).min


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 bits: np.ndarray, length: np.ndarray, fit: np.ndarray, centre: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best of one block, ties to the smaller id."""
    size = len(centre)
    signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    scale = length / fit
    slack = length * np.sqrt(np.maximum(0.0, 1 - fit * fit)) / fit * BOUND_WIDTH / np.sqrt(max(1, size - 1))
    turned = (queries @ rotation(size)).astype(np.float32)
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(start, start + QUERIES_AT_ONCE)
        for query_id, query, along in zip(query_ids[some].tolist(), queries[some], turned[some] @ signs.T, strict=True):
            # The query's product with the centre is left out: it is the same for all vectors.
            estimate, error = along * scale, slack * np.linalg.norm(query)
            estimate[ids == query_id] = -np.inf
            chosen = np.flatnonzero(estimate + error >= kth_largest(estimate - error, k))
            scores = vectors[chosen] @ query
            near = np.flatnonzero(scores >= kth_largest(scores, k))
            chosen, scores = chosen[near], scores[near]
            best = np.lexsort((ids[chosen], -scores))[:k]
            found += zip([query_id] * len(best), ids[chosen][best].tolist(), scores[best].tolist())
    return found


def nearest_neighbours(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = NEIGHBOURS, query_every: int = QUERY_EVERY) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of every row whose id ``query_every`` divides.

    Nearness is the inner product in double precision, ties going to the smaller id.  Vectors that are null, all
    zero, of another than the usual number of dimensions, or that hold null or non-finite numbers take no part, nor
    do rows without an id; rows that repeat an id count once, with the smallest vector.  With fewer than ``k``
    candidates all are returned.  An empty table gives no rows; other columns are ignored.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    # Single precision moves half the bytes; it is widened where the products are formed.
    kind = "array<float>" if vectors.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    values = F.col(vector_col).cast(kind)
    least, greatest = F.array_min(values), F.array_max(values)  # NaN counts as greater than infinity
    sound = (least > float("-inf")) & (greatest < float("inf")) & ((least < 0) | (greatest > 0))
    clean = (vectors.filter(F.col(id_col).isNotNull() & sound & F.forall(values, lambda x: x.isNotNull()))
             .groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.min(values).alias("v")))
    clean = cut_lineage(clean)
    usual = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, rows = usual
    clean = clean.filter(F.size("v") == size)
    means = clean.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean"))
    centre = np.array([row["mean"] for row in means.orderBy("at").collect()])

    def code(batches):
        for batch in batches:
            bits, length, fit = encode(np.stack(batch["v"].to_list(), dtype=float), centre)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "v": batch["v"], "bits": [b.tobytes() for b in bits],
                                "length": length, "fit": fit})

    coded = clean.mapInPandas(code, f"vec_id long, v {kind}, bits binary, length double, fit double")
    query_blocks, blocks = -(-rows // (QUERY_BLOCK * query_every)), -(-rows // CANDIDATE_BLOCK)
    spread = F.xxhash64("vec_id")
    candidates = (coded.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (clean.filter(F.col("vec_id") % query_every == 0)
               .withColumn("part", F.pmod(spread, F.lit(query_blocks)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        bits = np.frombuffer(b"".join(held["bits"]), np.uint8).reshape(len(held), -1)
        return pd.DataFrame(search_block(
            asked["vec_id"].to_numpy(), np.stack(asked["v"].to_list(), dtype=float), held["vec_id"].to_numpy(),
            np.stack(held["v"].to_list(), dtype=float), bits, held["length"].to_numpy(), held["fit"].to_numpy(), centre, k),
            columns=["query_id", "vec_id", "score"])

    best = (queries.groupBy("part", "block").cogroup(candidates.groupBy("part", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of the embeddings table."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"))
