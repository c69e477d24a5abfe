"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_distance`` bits are linked.  The 64 bits are cut into blocks, three
more than the allowed distance, so any close pair agrees in at least three blocks (pigeonhole); fingerprints
meet on every choice of three equal blocks, about 21 to 32 bits, and the bit distance decides.  Copies of a
fingerprint are one node, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage, map_batches
from kestrel.llm.components import connected_components
from kestrel.sources.tables import read_table

SEED = 42
SHARED_BLOCKS = 3
# Fingerprints of one block key that are compared in one place; a larger bucket is cut into pairs of pieces.
BUCKET_PIECE = 20_000


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) word shingles, repeats included; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.  A text with fewer words than a
    shingle has one shingle, the whole word sequence.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, stops, strict=True)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, key, fingerprint)`` per row: a hash of the text, and the fingerprint's 64 bits as a signed long."""

    def work(batch: pa.RecordBatch) -> dict:
        prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64,
                             batch.num_rows)
        return {"id": batch.column(0), "key": batch.column(2), "fingerprint": pa.array(prints.view(np.int64))}

    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    return map_batches(read, work, "id long, key long, fingerprint long")


def _spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what is within the distance, at most one fewer than there are fingerprints."""
    links, left = [], prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]  # a search from any fingerprint that no search has reached
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(left ^ at) <= max_distance
            if close.any():
                found, left = left[close], left[~close]
                queue.extend(found)
                links.extend((at, x) for x in found)
    return links


def close_links(prints: DataFrame, max_distance: int = 3, piece: int = BUCKET_PIECE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints whose components are those of all close pairs."""
    blocks = max_distance + SHARED_BLOCKS
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m
              for m in (sum(c) for c in combinations(masks, SHARED_BLOCKS))]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("key")).select("key.*", "fingerprint")
    # A bucket beyond one piece is spread over all pairs of its pieces.
    sizes = keyed.groupBy("choice", "bits").count().filter(F.col("count") > 1)
    pieces = F.ceil(F.col("count") / F.lit(piece)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    met = (keyed.join(sizes.select("choice", "bits", pieces.alias("pieces")), ["choice", "bits"])
           .withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
           .select("choice", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                   "fingerprint"))
    cell = F.xxhash64("choice", "bits", "i", "j").alias("cell")
    dealt = met.select(cell, "fingerprint").repartition("cell").sortWithinPartitions("cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            done = len(cells)
            if batch is not None and batch.num_rows:
                cells = np.concatenate((cells, batch.column(0).to_numpy()))
                values = np.concatenate((values, batch.column(1).to_numpy()))
                done = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
            links = _cell_links(cells[:done], values[:done].view(np.uint64), max_distance)
            cells, values = cells[done:], values[done:]
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_pydict({"a": a.copy(), "b": b.copy()})

    return dealt.mapInArrow(run, "a long, b long").distinct()


def _cell_links(cells: np.ndarray, prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1]))) if len(cells) else []
    return [link for own in np.split(prints, starts[1:]) for link in _spanning_links(own, max_distance)]


def _groups(prints: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """``(fingerprint, root)`` of every fingerprint, and for each root its ``first`` document.

    That is the one with the smallest id, among equal ids with the smallest hash of its text; a missing id comes last.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "key")).alias("first")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(first))
    parts = connected_components(close_links(distinct, max_distance))
    classes = (distinct.join(parts, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    return classes.select("fingerprint", "root"), classes.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest id reachable over links of at
    most ``max_distance`` differing bits, the row itself included.  Null and empty texts have fingerprint zero
    and are linked like any other.  Repeated rows give repeated results; a null id names a component only if it
    has no other id.  An empty table gives no rows; other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    classes, firsts = _groups(prints, max_distance)
    named = classes.join(firsts, "root").select("fingerprint", F.col("first.id").alias("component_id"))
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: of each near-duplicate group only the document with the smallest id stays."""
    _, firsts = _groups(cut_lineage(fingerprints(docs)), 3)
    kept = firsts.select(F.col("first.id").alias("_id"), F.col("first.key").alias("_of"))
    return (docs.withColumn("_key", F.xxhash64("text"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_of")), "left_semi")
            .dropDuplicates(["doc_id", "_key"]).drop("_key"))
