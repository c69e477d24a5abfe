"""Queries over weather observations and shop purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ml, relational, series
from kestrel.sources.tables import read_table


def min_temperature_by_station(spark: SparkSession, base_dir: str, kind: str = "TMIN") -> DataFrame:
    """Lowest reading of ``kind`` per station in Fahrenheit; -9999 means missing."""
    obs = read_table(spark, base_dir, "weather_obs")
    return relational.extreme_reading(obs, kind, largest=False, out_col="min_temp_f")


MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, CAST(round(CAST(min(value) AS DECIMAL(12,3)) * 0.18 + 32, 2) AS DECIMAL(10,2)) AS min_temp_f
FROM weather_obs WHERE kind = 'TMIN' AND value <> -9999 GROUP BY station_id
"""


def max_temperature_by_station(spark: SparkSession, base_dir: str, kind: str = "TMAX") -> DataFrame:
    """Highest reading of ``kind`` per station in Fahrenheit; -9999 means missing."""
    obs = read_table(spark, base_dir, "weather_obs")
    return relational.extreme_reading(obs, kind, largest=True, out_col="max_temp_f")


MAX_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, CAST(round(CAST(max(value) AS DECIMAL(12,3)) * 0.18 + 32, 2) AS DECIMAL(10,2)) AS max_temp_f
FROM weather_obs WHERE kind = 'TMAX' AND value <> -9999 GROUP BY station_id
"""


def customer_total_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total spend per customer, rounded to cents."""
    return relational.total_spend(read_table(spark, base_dir, "purchases"))


CUSTOMER_TOTAL_SPEND_SQL = """
SELECT cust_id, CAST(round(sum(CAST(amount AS DECIMAL(18,3))), 2) AS DECIMAL(18,2)) AS total_spent
FROM purchases GROUP BY cust_id
"""


def customer_spend_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers numbered from lowest to highest total spend."""
    return relational.spend_ranking(read_table(spark, base_dir, "purchases"))


CUSTOMER_SPEND_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spent NULLS LAST, cust_id) AS position, cust_id, total_spent
FROM ({CUSTOMER_TOTAL_SPEND_SQL}) t ORDER BY position
"""


def refund_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All purchases of every customer who ever had a refund (an amount below zero), for review."""
    purchases = read_table(spark, base_dir, "purchases")
    return relational.lookup_keys(purchases, purchases.filter("amount < 0"), "cust_id")


REFUND_CUSTOMER_HISTORY_SQL = """
SELECT cust_id, item_id, amount FROM purchases
WHERE cust_id IN (SELECT cust_id FROM purchases WHERE amount < 0)
"""


def next_day_temperature(spark: SparkSession, base_dir: str, split_date: int = 20250401, reg: float = 0.3,
                         l1_ratio: float = 0.8, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Each station's highest temperature of the next day, forecast from the day's readings.

    One elastic-net regression for all stations learns from the days before ``split_date`` and predicts the later
    ones.  Days that lack a reading, or whose next day lacks one, are left out; without training days there are no rows.
    """
    days = relational.daily_readings(read_table(spark, base_dir, "weather_obs"), ["TMAX", "TMIN", "PRCP"])
    after = days.select("station_id", F.date_sub("day", 1).alias("day"), F.col("TMAX").alias("label"))
    examples = days.join(after, ["station_id", "day"]).dropna(subset=["TMAX", "TMIN", "PRCP", "label"])
    return ml.forecast(examples, ["TMAX", "TMIN", "PRCP"], F.col("obs_date") < split_date, reg, l1_ratio, max_iter,
                       tol).select("station_id", "obs_date", "features", "label", "prediction")


def gap_free_temperatures(spark: SparkSession, base_dir: str, kinds: tuple[str, ...] = ("TMAX", "TMIN")) -> DataFrame:
    """Daily temperatures of every station in degrees Celsius, missing days filled on a straight line."""
    obs = read_table(spark, base_dir, "weather_obs")
    day = F.try_to_timestamp(F.col("obs_date").cast("string"), F.lit("yyyyMMdd")).cast("date")
    present = (obs.filter(F.col("kind").isin(*kinds) & (F.col("value") != -9999) & ~F.isnan("value"))
               .groupBy("station_id", "kind", day.alias("day")).agg((F.max("value").cast("double") / 10).alias("celsius"))
               .filter("day IS NOT NULL"))
    return series.daily_series(present, ["station_id", "kind"], "day", "celsius").select(
        "station_id", "kind", F.date_format("day", "yyyyMMdd").cast("int").alias("obs_date"), "celsius", "filled")


GAP_FREE_TEMPERATURES_SQL = """
WITH r AS (SELECT DISTINCT station_id, kind, CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
                  CAST(value AS DOUBLE) / 10 AS c
           FROM weather_obs WHERE kind IN ('TMAX', 'TMIN') AND value <> -9999 AND NOT isnan(value)),
days AS (SELECT station_id, kind, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM r WHERE day IS NOT NULL GROUP BY station_id, kind),
near AS (SELECT d.*, r.c, last_value(r.day IGNORE NULLS) OVER past AS d0, last_value(r.c IGNORE NULLS) OVER past AS c0,
                first_value(r.day IGNORE NULLS) OVER future AS d1, first_value(r.c IGNORE NULLS) OVER future AS c1
         FROM days d LEFT JOIN r USING (station_id, kind, day)
         WINDOW past AS (PARTITION BY d.station_id, d.kind ORDER BY d.day),
                future AS (PARTITION BY d.station_id, d.kind ORDER BY d.day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, kind, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS obs_date,
       coalesce(c, c0 + (c1 - c0) * (day - d0) / (d1 - d0)) AS celsius, c IS NULL AS filled
FROM near
"""
