"""Column expressions for web-server access-log lines.

A line is taken apart by position: it is cut at its first three spaces, at the end of the bracketed time and at its
quotes, and each part is then checked by itself.  Everything stays in Spark's own functions, on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Apache time stamps: day/month-abbreviation/year:hour:minute:second offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# The same with every digit as 0 and either sign as +, for SQL's LIKE.
LOG_TIME_SHAPE = "00/___/0000:00:00:00 +0000"
REST = 1 << 30
WHITE = r"\s"
REQUEST_WORDS = r"\A\S+\s\S+(?:\s+\S+|\s*)\z"
STATUS_AND_SIZE = r"\A [0-9]{3} \S+ \z"


def digits_to_long(text: Column) -> Column:
    """A run of ASCII digits as a bigint; anything else (``-``, empty, overflow) gives NULL."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def log_time_to_timestamp(text: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss +hhmm`` to a UTC timestamp, applying the offset; NULL if unparsable."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def _is_address(text: Column) -> Column:
    """Four numbers of one to three digits, or nothing."""
    numbers = F.split(text, r"\.")
    return (text == "") | ((F.size(numbers) == 4) & F.forall(numbers, lambda n: n.rlike(r"\A[0-9]{1,3}\z")))


def with_parts(df: DataFrame, line: str) -> DataFrame:
    """``df`` with ``_parts``, the nine parts of each line in combined log format as strings, and ``_valid``.

    The format is: address or nothing, client, user, time in brackets, quoted request, three-digit status, size, quoted
    referer and quoted agent, with one space between each two.  Only the address may be missing.  The request ends before
    the first piece that reads like status and size, so it may hold quotes itself; the referer ends at the first lone
    space after that.  Each step is a column of its own, so that Spark takes it once however often it is used.
    """
    words, pieces, at, gap = F.col("_words"), F.col("_pieces"), F.col("_at"), F.col("_gap")
    word = [F.get(words, F.lit(i)) for i in range(4)]
    numbers = F.split(F.get(pieces, at), " ")
    after = at + gap + 3
    elsewhere = F.array_position(F.transform(F.slice(pieces, 2, REST), lambda p: p.rlike(STATUS_AND_SIZE)), True)
    steps = (df.withColumn("_words", F.split(line, " ", 4))
             .withColumn("_closed", F.instr(word[3], '] "'))
             .withColumn("_pieces", F.split(F.substring(word[3], F.col("_closed") + 3, F.lit(REST)), '"'))
             .withColumn("_at", F.when(F.get(pieces, F.lit(1)).rlike(STATUS_AND_SIZE), 1).otherwise(elsewhere.cast("int")))
             .withColumn("_gap", F.when(F.get(pieces, at + 2) == " ", 1).otherwise(
                 F.array_position(F.slice(pieces, at + 3, F.lit(REST)), " ").cast("int"))))
    valid = ((at > 0) & (F.col("_gap") > 0) & (after < F.size(pieces)) & (F.element_at(pieces, -1) == "")
             & (F.col("_closed") > 2) & word[3].startswith("[") & _is_address(word[0]) & word[1].rlike(r"\A\S+\z")
             & word[2].rlike(r"\A\S+\z") & ~F.contains(line, F.lit("\n")))
    between = {"request": (F.lit(1), at), "referer": (at + 2, gap), "agent": (after, F.size(pieces) - after)}
    texts = {name: F.when(n == 1, F.get(pieces, start - 1)).otherwise(F.array_join(F.slice(pieces, start, n), '"'))
             for name, (start, n) in between.items()}
    parts = F.struct(
        F.nullif(word[0], F.lit("")).alias("ip"), word[1].alias("client"), word[2].alias("user"),
        F.substring(word[3], F.lit(2), F.col("_closed") - 2).alias("time"), F.get(numbers, F.lit(1)).alias("status"),
        F.get(numbers, F.lit(2)).alias("size"), *[text.alias(name) for name, text in texts.items()])
    return (steps.withColumn("_valid", F.coalesce(valid, F.lit(False))).withColumn("_parts", F.when(F.col("_valid"), parts))
            .drop("_words", "_closed", "_pieces", "_at", "_gap"))


def request_url(request: Column, strict: bool = True) -> Column:
    """The URL of a request split on single spaces, or ``[error]``.

    Strict: the second part when there are exactly three parts.  Lenient: the
    second part when there are at least two.
    """
    parts = F.split(request, " ")
    ok = (F.size(parts) == 3) if strict else (F.size(parts) >= 2)
    return F.when(ok, F.get(parts, 1)).otherwise(F.lit("[error]"))


def lenient_host(words: Column) -> Column:
    """The first of a line's words if it holds a dot and white space follows; else the empty string."""
    return F.when((F.size(words) > 1) & F.get(words, F.lit(0)).contains("."), F.get(words, F.lit(0))).otherwise("")


def lenient_time(line: Column) -> Column:
    """The first time stamp in brackets, without them; else the empty string."""
    size = len(LOG_TIME_SHAPE)
    shaped = F.filter(F.split(line, r"\["), lambda piece, i: (
        (i > 0) & F.translate(F.substring(piece, 1, size + 1), "123456789-", "000000000+").like(LOG_TIME_SHAPE + "]")
        & F.substring(piece, 4, 3).rlike("[A-Za-z]{3}")))
    return F.coalesce(F.substring(F.get(shaped, F.lit(0)), 1, size), F.lit(""))


def lenient_request(pieces: Column) -> Column:
    """The words of the first of a line's pieces between quotes that reads like method, path and perhaps protocol; NULL without one.

    One white-space character separates method and path; any number may follow the path.
    """

    quoted = F.filter(pieces, lambda piece, i: (i > 0) & (i < F.size(pieces) - 1) & piece.rlike(REQUEST_WORDS))
    return F.split(F.get(quoted, F.lit(0)), WHITE)


def lenient_status_place(words: Column) -> Column:
    """Which of a line's words is its status: the first with three digits that is neither first nor last; else NULL."""
    inner = F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(0)))
    place = F.array_position(F.transform(inner, lambda w: (F.length(w) == 3) & w.rlike("[0-9]{3}")), True)
    return F.nullif(place.cast("int"), F.lit(0))


def status_class(valid: Column, status: Column) -> Column:
    """``Success`` for 2xx, ``Failure`` for 5xx, ``Other`` for everything else and for invalid lines."""
    return (F.when(valid & status.between(200, 299), F.lit("Success"))
            .when(valid & status.between(500, 599), F.lit("Failure"))
            .otherwise(F.lit("Other")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_truncate(ts: Column, seconds: int) -> Column:
    """A timestamp floored to a multiple of ``seconds`` since the epoch (UTC hours, seconds...)."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))
