"""Mixing sources to target weights that change over training.

Each source has a weight at the start and at the end of training and a straight line between them.  The integral
of the line gives the source's share; its running integral is the demand for the source's words up to each moment.
Inverting that demand turns a document's place in its source's stream of words into a training position between 0
and 1, and sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, before_in_group, cut_lineage, word_count
from kestrel.operators.ranking import global_position
from kestrel.sources.tables import read_table

# Weights at the start and the end of training, dealt to the sources in turn; their means are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
TOTAL_SHARE = 1.5
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, schedules: tuple[tuple[float, float], ...] = SCHEDULES,
                   total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, w0, w1)`` from rows of ``(source, size)``.

    Sources take the schedules in turn, in code-point order with null last.  They share ``total_share`` of all words
    by weight; a target stops at ``max_repeats`` times its source's size, and what is over is shared again among
    the others.
    """
    sources = global_position(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), [F.col("source").isNull(), F.col("source")],
        "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(schedules))) + 1
    start, end = (F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), turn.cast("int")) for i in (0, 1))
    sources = cut_lineage(sources.select("source", "source_size", start.alias("w0"), end.alias("w1")))
    weight, most = (F.col("w0") + F.col("w1")) / 2, F.col("source_size") * float(max_repeats)
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * min(total_share, max_repeats)
    rate = 0.0
    while True:  # words per unit of weight, raised until the capped sources leave nothing over
        capped = most <= rate * weight
        full, free = sources.agg(F.sum(F.when(capped, most)), F.sum(F.when(~capped, weight))).first()
        higher = (wanted - (full or 0.0)) / free if free else rate
        if higher <= rate * (1 + 1e-12):
            break
        rate = higher
    return sources.withColumn("target", F.least(most, rate * weight))


def _moment(share: Column) -> Column:
    """When a source with weights ``w0`` to ``w1`` has given ``share`` of its words: the inverse of its integral."""
    rise, mean = F.col("w1") - F.col("w0"), (F.col("w0") + F.col("w1")) / 2
    root = F.sqrt(F.greatest(F.lit(0.0), F.col("w0") * F.col("w0") + 2 * rise * mean * share))
    return F.when(rise == 0, share).otherwise((root - F.col("w0")) / rise + 0.0)


def _uses(docs: DataFrame, id_col: str, text_col: str, source_col: str, schedules: tuple[tuple[float, float], ...],
          total_share: float, max_repeats: int) -> DataFrame:
    """The rows of ``mix`` in any order, with ``key``, a hash of the text."""
    sizes = cut_lineage(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("key")))
    targets = source_targets(sizes, schedules, total_share, max_repeats)
    placed = before_in_group(sizes, "source", ["doc_id", "size"], F.col("size"), "at").join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    begins = [F.col("at") + i * F.col("source_size") for i in range(max_repeats)]
    copies = F.filter(F.array(*[
        F.struct(_moment(b / F.col("target")).alias("position"),
                 F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - b)).alias("words"))
        for b in begins]), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return (placed.withColumn("copies", F.when(F.col("target") > 0, copies).otherwise(F.filter(copies, lambda c: F.lit(False))))
            .select("doc_id", "key", "size", "source_size", "target", taken.alias("taken"), "copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        schedules: tuple[tuple[float, float], ...] = SCHEDULES, total_share: float = TOTAL_SHARE,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document, in order of its first training position.

    ``(doc_id, size, source_size, target, taken, copies)``: sizes are in words; ``copies`` holds, for each time the
    document is used, its ``position`` and the ``words`` taken.  A source's documents follow each other in a
    shuffled but fixed order, again from the first when all are used, and the last one taken is cut so that the
    source's words meet its target.  Null texts have size 0 and are never used; a null source is a source.
    Repeated rows count separately.  An empty table gives no rows; other columns are ignored.
    """
    return (_uses(docs, id_col, text_col, source_col, schedules, total_share, max_repeats).drop("key")
            .orderBy(F.get("copies", F.lit(0))["position"].asc_nulls_last(), "doc_id"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document the default mix takes, and when."""
    return mix(read_table(spark, base_dir, "documents"))


def mix_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: documents in training order, once for each time the mix uses them.

    Documents that the mix does not reach go; where it takes a part, the text holds that part's words.
    """
    uses = (_uses(docs, "doc_id", "text", "source", SCHEDULES, TOTAL_SHARE, MAX_REPEATS).dropDuplicates(["doc_id", "key"])
            .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("size").alias("_size"),
                    F.explode("copies").alias("_use")))
    part = F.concat_ws(" ", F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("_use.words").cast("int")))
    text = F.when(F.col("_use.words") < F.col("_size"), part).otherwise(F.col("text"))
    return (docs.join(uses, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")))
            .orderBy("_use.position", "doc_id").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))
