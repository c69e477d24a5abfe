"""Document fingerprints that follow edit distance: Order MinHash.

A k-mer is a run of twelve characters, or fewer at the end of the text; one starts at every character of a word, so an
edit changes only the k-mers that reach over it.  Occurrences of k-mers are numbered and ordered by a hash; the hash's
first bits choose one of 64 slots.  From each slot the two smallest occurrences are taken, put back in the order of the
text and hashed together.  Texts with the same k-mers in another order thus get another fingerprint, which plain MinHash
cannot tell apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import bind
from kestrel.sources.tables import read_table

KMER = r"(?s)(?=(.{1,12}))[^\x20\x09-\x0D]"
SLOT_BITS = 6
PLACE_BITS = 28


def order_minhash(text: Column) -> Column:
    """Up to 64 numbers below 2**32, one for each slot in use; none for a text without words.

    Sorting by hash and then by place puts the occurrences of a k-mer next to each other in the order of their
    numbers, so the first two entries of a slot are its smallest numbered occurrences.
    """
    place = (1 << PLACE_BITS) - 1

    entries = F.sort_array(F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(KMER), F.lit(1)),
        lambda kmer, i: F.xxhash64(kmer).bitwiseAND(~place).bitwiseOR(i.cast("long").bitwiseAND(place))))

    def slot(entry: Column) -> Column:
        return F.shiftrightunsigned(entry, 64 - SLOT_BITS)

    def sketch(found: Column) -> Column:
        def tuple_hash(a: Column, i: Column) -> Column:
            b = F.get(found, i + 1)
            pair = F.when(slot(b) != slot(a), F.xxhash64(F.shiftright(a, PLACE_BITS))).when(
                a.bitwiseAND(place) < b.bitwiseAND(place),
                F.xxhash64(F.shiftright(a, PLACE_BITS), F.shiftright(b, PLACE_BITS))).when(
                b.isNotNull(), F.xxhash64(F.shiftright(b, PLACE_BITS), F.shiftright(a, PLACE_BITS))).otherwise(
                F.xxhash64(F.shiftright(a, PLACE_BITS)))
            return F.when((i == 0) | (slot(F.get(found, i - 1)) != slot(a)),
                          F.shiftleft(slot(a), 32 - SLOT_BITS).bitwiseOR(F.shiftrightunsigned(pair, 32 + SLOT_BITS)))

        return F.array_compact(F.transform(found, tuple_hash))

    return bind(entries, sketch)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots among those that either fingerprint uses; 1 for two without any."""
    slots = F.size(F.array_union(*[F.transform(x, lambda v: F.shiftright(v, 32 - SLOT_BITS)) for x in (a, b)]))
    return F.when(slots == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / slots)


def as_text(fingerprint: Column) -> Column:
    """Eight hex digits for each slot in use."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the row with the next larger ``doc_id``, after the last the first.

    Rows are dealt to ranges of ids, and each range also gets the first row of the following one, so no range needs
    another.  Rows with equal ids follow each other by text; rows without an id come first.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    edges = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [1.0])).first()[0]
    edges = sorted(set(edges or []))
    own = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in edges]), lambda e: e < key)) if edges else F.lit(0)
    keyed = docs.withColumn("_range", own).withColumn("_key", key).withColumn("_added", F.lit(False))
    firsts = sorted(map(tuple, docs.select(own.alias("r"), key.alias("k")).groupBy("r").agg(F.min("k")).collect()))
    if not firsts:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = F.create_map(*[F.lit(x).cast("long") for i, (r, k) in enumerate(firsts) for x in (k, firsts[i - 1][0])])
    added = (keyed.filter(F.col("_key").isin([k for _, k in firsts]))
             .withColumn("_range", before[F.col("_key")].cast("int")).withColumn("_added", F.lit(True)))
    follow = Window.partitionBy("_range").orderBy("_added", "_key", "text")
    return (keyed.unionByName(added).select("*", *[F.lead(c).over(follow).alias(f"next_{c}") for c in columns])
            .filter(~F.col("_added")).drop("_range", "_key", "_added"))


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has its last quarter replaced by the beginning of the next document, or all of it if that is
    shorter.  ``near_edited`` compares a fingerprint with the edited copy's, ``near_next`` with the next document's.
    Null texts count as empty; texts without words have an empty fingerprint, like any other such text and unlike the
    rest.  A single document follows itself.  An empty table gives no rows; other columns are ignored.
    """
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    linked = with_next(read.withColumn("print", order_minhash(F.col("text"))), ["text", "print"])
    size = F.length("text").cast("long")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size.cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    done = linked.select("doc_id", size.alias("n_chars"), "print", "next_print", edited.alias("edited"))
    done = done.withColumn("edited_print", order_minhash(F.col("edited")))
    return done.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("print")).alias("fingerprint"),
                       as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table."""
    return edit_sensitivity(read_table(spark, base_dir, "documents"))
