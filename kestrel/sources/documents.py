"""Schemaless documents: rows to all-text field maps, and collections read back with an inferred schema.

Documents are written as JSON lines (the export format of document stores) or
through a document-store connector when one is installed on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rows_to_documents(df: DataFrame, id_col: str) -> DataFrame:
    """One all-text document per row: ``id_col`` and ``doc``, a map from trimmed column name to value.

    A NULL value becomes the text ``NULL``; a field whose value is exactly
    ``null`` is left out; every other value is kept unchanged.
    """
    pairs = []
    for name in df.columns:
        pairs += [F.lit(name.strip()), F.coalesce(F.col(name).cast("string"), F.lit("NULL"))]
    doc = F.map_filter(F.create_map(*pairs), lambda k, v: v != F.lit("null"))
    return df.select(F.col(id_col), doc.alias("doc"))


def write_documents(docs: DataFrame, path: str | None = None, fmt: str = "json",
                    options: dict[str, str] | None = None) -> None:
    """Save documents: JSON lines under ``path``, or any connector format (e.g. ``mongodb``) with options."""
    if fmt == "json":
        docs.select(F.to_json("doc").alias("value")).write.mode("overwrite").text(path)
        return
    writer = docs.select("doc").write.format(fmt).mode("append")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_documents(spark: SparkSession, path: str | None = None, fmt: str = "json",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Load a collection with the schema inferred from the documents (one column per field seen)."""
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path) if path else reader.load()
