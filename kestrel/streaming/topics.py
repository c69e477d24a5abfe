"""Jobs over message-bus records (topic, kpartition, msg_offset, key, value, ts).

Redeliveries repeat a record exactly, so records are identified by
(kpartition, msg_offset) within a topic.  Decoding is done with built-in
``from_json`` and regular expressions, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of user-event JSON values.
USER_EVENT_SCHEMA = ("id int, username string, firstName string, lastName string, email string, "
                     "password string, phone string, userStatus int")
USER_EVENT_FIELDS = ["id", "username", "firstName", "lastName", "email", "password", "phone", "userStatus"]

# One CSV field after a comma: a double-quoted field ("" escapes a quote) or unquoted text.  Runs of characters are
# taken whole and never given back, so that a field may have any length.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'
TITLE_FIELDS = ["id", "title", "subtitle", "release_date", "director"]


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == topic)


def json_object(text: Column, schema: str) -> Column:
    """The declared fields of a JSON object as a struct.

    Text that is not one complete object, or goes on after it, gives NULL fields; so does a field of another type
    than declared, numbers and objects in text fields included.
    """
    # The parser stops after the first value, so the text is put before another one that must then come next.
    ended = F.try_parse_json(F.concat(F.lit("["), text, F.lit(", \"end\"]")))
    alone = (F.try_variant_get(ended, "$[1]", "string") == "end") & F.try_variant_get(ended, "$[2]", "variant").isNull()
    whole = F.when(alone, F.try_variant_get(ended, "$[0]", "variant"))
    data = F.when(F.schema_of_variant(whole).startswith("OBJECT"), F.from_json(text, schema))

    def field(name: str, kind: T.DataType) -> Column:
        value = data[name]
        if isinstance(kind, T.StringType):
            found = F.try_variant_get(whole, f"$.{name}", "variant")
            value = F.when(F.schema_of_variant(found) == "STRING", value)
        return value.alias(name)

    return F.struct(*[field(f.name, f.dataType) for f in T.StructType.fromDDL(schema).fields])


def decode_json_records(df: DataFrame, schema: str, value_col: str = "value",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """A binary or text JSON payload decoded by a declared schema and flattened to columns.

    A payload that is not a complete JSON object gives a row of NULLs; a field
    of the wrong type is NULL on its own.
    """
    text = F.col(value_col)
    if dict(df.dtypes).get(value_col) == "binary":
        text = F.decode(text, "UTF-8")
    return df.select(*keep, json_object(text, schema).alias("__d")).select(*keep, "__d.*")


def decode_user_events(records: DataFrame) -> DataFrame:
    """JSON values decoded by the declared schema; bad JSON gives NULL fields, never an error.

    Wrong-typed fields become NULL on their own (partial results), extra fields
    are ignored, strings are kept as written.
    """
    data = json_object(F.decode(F.col("value"), "UTF-8"), USER_EVENT_SCHEMA)
    return records.select("kpartition", "msg_offset", "ts", data.alias("__d")).select(
        "kpartition", "msg_offset", "ts", *[F.col(f"__d.{f}").alias(f) for f in USER_EVENT_FIELDS])


def csv_fields(text: Column) -> Column:
    """The fields of one CSV line: quotes removed, doubled quotes undone, empty fields NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_PATTERN), 1)

    def clean(f: Column) -> Column:
        value = F.when(f.rlike(r'(?s)^".*"$'), _unquote(f)).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, clean)


def _unquote(f: Column) -> Column:
    return F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"')


def decode_title_updates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CSV title messages typed as catalogue rows; returns ``(accepted, rejected)``.

    A record is accepted when it has exactly five fields and its id is an
    integer.  Accepted rows carry the record's ts, kpartition and msg_offset
    for ordering.
    """
    text = F.decode(F.col("value"), "UTF-8")
    parsed = records.select("kpartition", "msg_offset", "ts", text.alias("__text"),
                            csv_fields(text).alias("__f"))
    item_id = F.get(F.col("__f"), 0).try_cast("bigint")
    ok = (F.size("__f") == 5) & item_id.isNotNull() & F.col("__text").isNotNull()
    tagged = parsed.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    accepted = tagged.filter("__ok").select(
        item_id.alias("item_id"),
        *[F.get(F.col("__f"), i).alias(name) for i, name in enumerate(TITLE_FIELDS) if i > 0],
        "ts", "kpartition", "msg_offset")
    rejected = tagged.filter(~F.col("__ok")).select("kpartition", "msg_offset", "ts", F.col("__text").alias("value"))
    return accepted, rejected
