"""Fuzzy line de-duplication by MinHash.

A line's shingles are its runs of eight characters, one from every character on, and those that reach over its ends, so
that every character is in eight of them.  For each of forty hash functions the smallest value over the shingles is kept,
and four values together are a band: lines with four fifths of their shingles in common share one of the ten bands with a
probability above 99 %.  Lines that share a band are compared by the exact Jaccard similarity of their shingles, and
similar ones are joined into components, of which one line stays.

Shingles are made in Arrow batches with NumPy; in Spark's own functions a string for every character took several times
as long.  Texts stay where they are: only hashes travel, and the texts of lines that have a partner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage, map_batches
from kestrel.llm.components import connected_components
from kestrel.sources.tables import read_table

SIMILARITY = 0.8
SHINGLE = 8
# Stands before and after a line, where shingles reach over its ends; no line contains it.
BORDER = "\n" * (SHINGLE - 1)
BANDS, BAND_ROWS = 10, 4
MIX = np.uint64(0x9E3779B97F4A7C15)
# Odd factors, one for each hash function.
FACTORS = np.random.default_rng(8).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SLICE_CHARS = 1 << 19
# Words of 64 bits that a set of shingles is folded into for quick comparison.
MARK_WORDS = 16
# In bands of up to so many lines each line is compared with each.
SMALL_BAND = 16
# Counters that tell frequent shingles from rare ones; each is shared by many shingles.
COUNTERS = np.uint64(1 << 18)
BLANKS = " \t\n\x0b\x0c\r"
# Into so many parts the lines of a group are cut when they look up which of them stays.
GROUP_PARTS = 16


def _hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every run of ``SHINGLE`` characters."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found = np.zeros(len(chars) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        found = (found ^ chars[i:i + len(found)]) * MIX
    return found ^ (found >> np.uint64(32))


def shingles(line: str) -> np.ndarray:
    """The different shingle hashes of a line, in ascending order."""
    return np.unique(_hashes(BORDER + line + BORDER))


def line_bands(lines: list[str]) -> np.ndarray:
    """One row of bands per line."""
    minima = np.full((len(FACTORS), len(lines)), np.iinfo(np.uint32).max, np.uint32)
    pieces: list[str] = []
    owners: list[int] = []
    size = 0

    def take() -> None:
        ends = np.cumsum([len(p) for p in pieces])
        bounds = np.stack([ends - [len(p) for p in pieces], ends - SHINGLE + 1], axis=1).ravel()
        # The last bound may be the end, which ``reduceat`` takes for an index.
        hashes = np.append((_hashes("".join(pieces)) >> np.uint64(16)).astype(np.uint32), np.uint32(0))
        for row, factor in zip(minima, FACTORS):
            np.minimum.at(row, owners, np.minimum.reduceat(hashes * factor, bounds)[::2])

    for i, line in enumerate(lines):
        whole = BORDER + line + BORDER
        for at in range(0, len(whole) - SHINGLE + 1, SLICE_CHARS):
            pieces.append(whole[at:at + SLICE_CHARS + SHINGLE - 1])
            owners.append(i)
            size += len(pieces[-1])
            if size >= SLICE_CHARS:
                take()
                pieces, owners, size = [], [], 0
    if pieces:
        take()
    bands = np.zeros((BANDS, len(lines)), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
    for i in range(BAND_ROWS):
        bands = (bands ^ minima[i::BAND_ROWS]) * MIX
        bands ^= bands >> np.uint64(31)
    return bands.T.view(np.int64)


def _document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, key, line_no, h, bands)``: every line that is not blank, by the hash ``h`` of its text.

    ``key`` is a hash of the document's text.  Of equal lines in a batch of documents only one carries its bands.
    """

    def work(batch: pa.RecordBatch) -> dict | None:
        seen: dict[str, int] = {}
        rows, numbers, owners = [], [], []
        for i, text in enumerate(batch.column("text")):
            for number, line in enumerate((text.as_py() or "").split("\n")):
                if line.strip(BLANKS):
                    rows.append(seen.setdefault(line, len(seen)))
                    numbers.append(number)
                    owners.append(i)
        if not rows:
            return None
        names = np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), 42) for line in seen], np.uint64)
        bands = line_bands(list(seen))
        first = np.unique(rows, return_index=True)[1]
        sizes = np.zeros(len(rows), np.int64)
        sizes[first] = BANDS
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return {"doc_id": batch.column("doc_id").take(pa.array(owners)), "key": batch.column("key").take(pa.array(owners)),
                "line_no": pa.array(numbers, pa.int32()), "h": pa.array(names.view(np.int64)[rows]),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))}

    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("key")), work,
                       "doc_id long, key long, line_no int, h long, bands array<long>")


def _marks(texts: DataFrame) -> DataFrame:
    """``(h, bits, size)``: a set folded into bits, and its size; two lines differ in at least as many shingles as bits."""

    def work(batch: pa.RecordBatch) -> dict:
        sets = [shingles(line.as_py()) for line in batch.column("line")]
        bits = np.zeros((len(sets), MARK_WORDS), np.uint64)
        for row, found in zip(bits, sets):
            place = found % np.uint64(64 * MARK_WORDS)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(int), np.uint64(1) << (place & np.uint64(63)))
        return {"h": batch.column("h"), "bits": pa.array(list(bits.view(np.int64)), pa.list_(pa.int64())),
                "size": pa.array([len(s) for s in sets], pa.int32())}

    return map_batches(texts.select("h", "line"), work, "h long, bits array<long>, size int")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of line hashes whose shingle sets have at least this Jaccard similarity."""

    def work(batch: pa.RecordBatch) -> dict:
        keep, last, one = [], None, None
        for a, line_a, line_b in zip(batch.column("a").to_pylist(), batch.column("line_a"), batch.column("line_b")):
            if a != last:
                last, one = a, shingles(line_a.as_py())
            other = shingles(line_b.as_py())
            shared = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(shared >= similarity * (len(one) + len(other) - shared))
        chosen = pa.array(keep, pa.bool_())
        return {"a": batch.column("a").filter(chosen), "b": batch.column("b").filter(chosen)}

    both = (pairs.join(texts.select(F.col("h").alias("b"), F.col("line").alias("line_b")), "b")
            .join(texts.select(F.col("h").alias("a"), F.col("line").alias("line_a")), "a"))
    return map_batches(both.select("a", "b", "line_a", "line_b"), work, "a long, b long")


def _hub_pairs(met: DataFrame) -> DataFrame:
    """``(a, b)``: every line with that line of its band that meets most others in all its bands."""
    sizes = met.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    meets = met.join(sizes, "band").groupBy("h").agg(F.sum("n").alias("n"))
    hubs = met.join(meets, "h").groupBy("band").agg(F.max(F.struct("n", "h")).alias("hub"))
    return met.join(hubs, "band").select(F.col("hub.h").alias("a"), F.col("h").alias("b")).filter("a <> b").distinct()


def _divided_bands(met: DataFrame, links: DataFrame) -> DataFrame:
    """``(band, h, part, n, main)``: the ``n`` lines of every band where several components of ``links`` meet.

    ``part`` is a line's component, ``main`` the one with most lines of the band.
    """
    named = (met.join(connected_components(links), F.col("h") == F.col("node"), "left")
             .select("band", "h", F.coalesce("component", "h").alias("part")))
    sizes = (named.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
             .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "part"))["part"].alias("main")))
    return named.join(sizes.filter("parts > 1").drop("parts"), "band")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` fall to each of ``COUNTERS`` counters; its size does not depend on the table's."""

    def work(batch: pa.RecordBatch) -> dict:
        found = np.bincount(np.concatenate([shingles(line.as_py()) % COUNTERS for line in batch.column("line")]).astype(int))
        used = np.flatnonzero(found)
        return {"counter": pa.array(used, pa.int32()), "n": pa.array(found[used], pa.int64())}

    sums = map_batches(texts.select("line"), work, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(COUNTERS), np.int64)
    counts[sums["counter"]] = sums["n"]
    return counts


def _pairs_of_small_bands(divided: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: pairs of lines of one band and different components, unless their sizes and bits rule them out."""
    rows = cut_lineage(divided.join(_marks(texts.join(divided.select("h").distinct(), "h", "left_semi")), "h"))
    other = rows.select(*[F.col(c).alias(f"{c}_b") for c in rows.columns])
    differ = sum(F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(MARK_WORDS))
    may = ((F.least("size", "size_b") >= F.greatest("size", "size_b") * similarity - 1e-6)
           & (differ <= (F.col("size") + F.col("size_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6))
    return (rows.join(other, (F.col("band") == F.col("band_b")) & (F.col("part") < F.col("part_b")) & may)
            .select(F.col("h").alias("a"), F.col("h_b").alias("b")))


def _pairs_of_large_bands(divided: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: pairs of lines of one band and different components, among them all that are similar.

    All lines have their shingles in one order, from rare to frequent.  Similar lines share several shingles at the
    beginning of that order, in the part that may differ and just after it.  So lines are joined on these few shingles,
    and what many lines of a band have in common brings no pairs.
    """
    texts = cut_lineage(texts.join(divided.select("h").distinct(), "h", "left_semi"))
    counts = _shingle_counts(texts)
    # Even the shortest line has so many shingles that a similar one must share these.
    shared = max(1, int(similarity * SHINGLE))

    def work(batch: pa.RecordBatch) -> dict:
        sets = [shingles(line.as_py()) for line in batch.column("line")]
        sizes = np.array([len(s) for s in sets], np.int32)
        taken = np.minimum(sizes, (sizes * (1 - similarity) + shared + 1e-6).astype(np.int32))
        # Shingles are ascending, so a stable sort leaves those of one count in the same order in every line.
        first = [s[np.argsort(counts[(s % COUNTERS).astype(int)], kind="stable")[:n]] for s, n in zip(sets, taken)]
        owners = pa.array(np.repeat(np.arange(len(sets)), taken))
        return {"s": pa.array(np.concatenate(first).view(np.int64)), "h": batch.column("h").take(owners),
                "size": pa.array(np.repeat(sizes, taken)),
                "place": pa.array(np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in taken]))}

    first = map_batches(texts.select("h", "line"), work, "s long, h long, size int, place int")
    rows = cut_lineage(first.join(divided.select("band", "h", "part", "main"), "h"))
    other = rows.select(*[F.col(c).alias(f"{c}_b") for c in rows.columns])
    # Each of two similar lines has so large a share of their sizes in common; what follows a common shingle must suffice.
    least = (F.col("size") + F.col("size_b")) * (similarity / (1 + similarity)) - 1e-6
    # The main component is not compared with itself, so it stands on one side only.
    return (rows.filter("part <> main")
            .join(other, (F.col("s") == F.col("s_b")) & (F.col("band") == F.col("band_b")) & (F.col("part") != F.col("part_b"))
                  & ((F.col("part_b") == F.col("main")) | (F.col("h") < F.col("h_b")))
                  & (F.least("size", "size_b") >= F.greatest("size", "size_b") * similarity - 1e-6)
                  & (F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")) + shared >= least))
            .groupBy("band", F.col("h").alias("a"), F.col("h_b").alias("b")).count().filter(F.col("count") >= shared)
            .select("a", "b"))


def similar_line_groups(docs: DataFrame, lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(h, group)``: for every line hash that has a similar line, the name of its component."""
    in_band = Window.partitionBy("band")
    met = cut_lineage(lines.select("h", F.explode("bands").alias("band"))
                      .select("band", "h", F.min("h").over(in_band).alias("first"), F.max("h").over(in_band).alias("last"))
                      .filter("first < last").select("band", "h").distinct())
    split = docs.select(F.explode(F.split("text", "\n")).alias("line")).withColumn("h", F.xxhash64("line"))
    texts = cut_lineage(split.join(met.select("h").distinct(), "h", "left_semi").groupBy("h").agg(F.first("line").alias("line")))
    # Most lines resemble the hub of one of their bands; only components that still meet in a band are searched further.
    links = cut_lineage(_similar(_hub_pairs(met), texts, similarity))
    divided = cut_lineage(_divided_bands(met, links))
    pairs = (_pairs_of_small_bands(divided.filter(F.col("n") <= SMALL_BAND), texts, similarity)
             .unionByName(_pairs_of_large_bands(divided.filter(F.col("n") > SMALL_BAND), texts, similarity)))
    more = cut_lineage(_similar(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                                texts, similarity))
    return connected_components(links.unionByName(more)).select(F.col("node").alias("h"), F.col("component").alias("group"))


def _with_kept_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """``docs`` with ``_lines``, the numbers ``_gone`` of those that repeat or resemble an earlier one, and ``_kept``."""
    lines = cut_lineage(_document_lines(docs))
    groups = similar_line_groups(docs, lines, similarity)
    named = cut_lineage(lines.join(groups, "h", "left")
                        .select("doc_id", "key", "line_no", F.coalesce("group", "h").alias("group")))
    place = F.struct("doc_id", "key", "line_no")
    # Only groups of several lines are joined back, each cut into parts, since one may hold a large share of all lines.
    first = (named.groupBy("group").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("group", "kept", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))).alias("part")))
    part = F.pmod(F.xxhash64("doc_id", "line_no"), F.lit(GROUP_PARTS)).cast("int")
    gone = (named.withColumn("part", part).join(first, ["group", "part"]).filter(~place.eqNullSafe(F.col("kept")))
            .groupBy(F.col("doc_id").alias("_of"), F.col("key").alias("_key")).agg(F.collect_set("line_no").alias("_gone")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    kept = F.when(F.col("_gone").isNull(), F.col("_lines")).otherwise(F.transform(left, lambda i: F.get("_lines", i)))
    return (docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_of")) & (F.xxhash64("text") == F.col("_key")), "left")
            .withColumn("_lines", F.split("text", "\n")).withColumn("_kept", F.array_join(kept, "\n")))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)``: every text without the lines that repeat or resemble an earlier one.

    Of each group of equal or similar lines the first stays, by document id and place.  Blank lines stay.  Null texts
    have no lines and stay null; a text can become empty.  Rows that repeat an id and a text count as one document and
    give repeated results.  An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_kept_lines(docs, similarity).select(
        "doc_id", F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"), F.col("_kept").alias("text"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table with one line kept of each group of similar lines."""
    return deduplicate_lines(read_table(spark, base_dir, "documents"))


def line_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: texts without repeated lines; every document stays, if need be with an empty text."""
    return (_with_kept_lines(docs, SIMILARITY).withColumn("text", F.col("_kept"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))
