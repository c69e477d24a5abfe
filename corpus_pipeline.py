"""Preparing a text corpus for training, from raw documents to packed token sequences.

``STAGES`` are applied in order.  Each takes the session, the documents its predecessor kept and the folder of the
input tables; its result is written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.language import language_stage
from kestrel.llm.lines import line_stage
from kestrel.llm.mixing import mix_stage
from kestrel.llm.packing import pack_stage
from kestrel.llm.simhash import keep_one_of_each_group
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

STAGES = [
    ("language identification", language_stage),
    ("line de-duplication", line_stage),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mixing", mix_stage),
    ("sequence packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``: the places of its texts in training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
