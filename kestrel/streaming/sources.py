"""Streaming sources, normalised so one job runs behind any transport.

Every log job reads a streaming DataFrame with a text ``line`` column and an
arrival-time column.  File folders, message-bus topics, sockets and cloud
streams all reduce to that shape, so the same windowed counts work on each.
The message-bus and cloud readers need their connector packages on the
cluster; only the option building is done here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a Parquet table file (or folder) as a stream of new files."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Ask the cluster file system (local, HDFS, object store) whether ``path`` is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files added to ``folder``: ``line`` plus ``received_at`` (processing time)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("value").alias("line"), F.current_timestamp().alias("received_at"))


def kafka_stream(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
                 extra: dict[str, str] | None = None) -> DataFrame:
    """Records of message-bus topics: topic, kpartition, msg_offset, key, value, ts."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", F.col("partition").alias("kpartition"),
                                F.col("offset").alias("msg_offset"), "key", "value",
                                F.col("timestamp").alias("ts"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket (testing transport; not fault tolerant)."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
            .select(F.col("value").alias("line"), F.current_timestamp().alias("received_at")))


def kinesis_lines(spark: SparkSession, stream_name: str, region: str, endpoint: str | None = None,
                  initial_position: str = "latest") -> DataFrame:
    """Text lines from a cloud data stream (needs the Kinesis connector on the cluster)."""
    reader = (spark.readStream.format("kinesis").option("streamName", stream_name)
              .option("region", region).option("initialPosition", initial_position))
    if endpoint:
        reader = reader.option("endpointUrl", endpoint)
    return reader.load().select(F.decode(F.col("data"), "UTF-8").alias("line"),
                                F.col("approximateArrivalTimestamp").alias("received_at"))


def records_to_lines(records: DataFrame) -> DataFrame:
    """Message-bus records as log lines: the UTF-8 value, timed by the record timestamp."""
    return records.select(F.decode(F.col("value"), "UTF-8").alias("line"), F.col("ts").alias("received_at"))
