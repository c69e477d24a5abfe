"""Wide-column cells: rows to (row_key, family, qualifier, value) and back.

A wide-column store keeps one cell per field, grouped in column families,
under a row key.  Here cells are a long table, so writing is an ``unpivot``,
a key-prefix scan is a filter on the row key, and widening is a ``pivot`` over
a fixed list of qualifiers (no pass to discover them).  Comparisons are
byte-wise, as the stores do: Spark compares strings by their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPERATORS = {
    "equal": lambda a, b: a == b,
    "not_equal": lambda a, b: a != b,
    "less": lambda a, b: a < b,
    "less_or_equal": lambda a, b: a <= b,
    "greater": lambda a, b: a > b,
    "greater_or_equal": lambda a, b: a >= b,
}


def rows_to_cells(df: DataFrame, id_col: str, families: dict[str, Sequence[str]], prefix: str = "Key_") -> DataFrame:
    """One text cell per (row, family, qualifier); row key = prefix + id; a NULL field becomes ``NULL``."""
    parts = []
    for family, qualifiers in families.items():
        for q in qualifiers:
            parts.append(F.struct(F.lit(family).alias("family"), F.lit(q).alias("qualifier"),
                                  F.coalesce(F.col(q).cast("string"), F.lit("NULL")).alias("value")))
    exploded = df.select(F.concat(F.lit(prefix), F.col(id_col)).alias("row_key"),
                         F.explode(F.array(*parts)).alias("__c"))
    return exploded.select("row_key", "__c.family", "__c.qualifier", "__c.value")


def cells_to_rows(cells: DataFrame, prefix: str = "Key", columns: Sequence[str] = (),
                  sort_by: str | None = None) -> DataFrame:
    """Rows whose key starts with ``prefix`` widened to one column per chosen qualifier.

    A row appears when it has at least one chosen cell; a missing cell reads
    as ''.  ``sort_by`` orders rows by that column's text.
    """
    cols = list(columns)
    scanned = cells.filter(F.col("row_key").startswith(prefix) & F.col("qualifier").isin(cols))
    wide = scanned.groupBy("row_key").pivot("qualifier", cols).agg(F.first("value"))
    wide = wide.select("row_key", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
    return wide.orderBy(sort_by) if sort_by else wide


def filter_cells(cells: DataFrame, column: str = "professional:mbr_level_name", op: str = "equal",
                 value: str = "Gold", mode: str = "rows") -> DataFrame:
    """Keep rows by a byte-wise test on one ``family:qualifier`` cell.

    ``rows``: every cell of qualifying rows; ``rows_without_column``: the same
    without the tested cell; ``cells``: only the matching tested cells.
    """
    family, qualifier = column.split(":", 1)
    tested = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    match = cells.filter(tested & OPERATORS[op](F.col("value"), F.lit(value)))
    if mode == "cells":
        return match
    keys = match.select("row_key").distinct()
    rows = cells.join(keys, "row_key", "left_semi")
    if mode == "rows_without_column":
        rows = rows.filter(~tested)
    elif mode != "rows":
        raise ValueError(f"unknown mode {mode!r}")
    return rows
