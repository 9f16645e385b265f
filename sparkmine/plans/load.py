"""Jobs over half-hourly weather and load readings (``load_readings``).

The headline question is which weather and calendar conditions occur together
when load is high. Each reading becomes a basket of condition tokens
(see ``sparkmine.functions.conditions``) and the frequent token sets are mined
over all readings or over the high-load ones only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.conditions import condition_tokens, missing_to_null
from sparkmine.operators import itemsets as ops
from sparkmine.operators.dedupe import dedupe_last
from sparkmine.operators.event_chance import event_chance
from sparkmine.operators.ranking import dense_number
from sparkmine.operators.series import smooth_series
from sparkmine.session import new_run_dir
from sparkmine.sources.tables import LOAD_READINGS_SCHEMA, ROW_POS, read_table
from sparkmine.sources.text_files import read_time_series

TEN_PERCENT = "0.1"
HIGH_LOAD_KW = 14000.0
READING_KEY = ["station_id", "date", "time"]
TEXT_COLUMNS = [f.name for f in LOAD_READINGS_SCHEMA.fields
                if f.dataType.simpleString() == "string"]


def readings(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """The readings under their declared 13-column schema (checked before reading)."""
    return read_table(spark, data_dir, "load_readings", with_position=with_position)


def tokenised(df: DataFrame) -> DataFrame:
    """Add ``tokens``, the reading's condition basket."""
    return df.withColumn("tokens", condition_tokens())


def condition_patterns(df: DataFrame, support: str = TEN_PERCENT) -> DataFrame:
    """Frequent token sets over the readings of ``df``, ordered by items.

    Readings are baskets of at most nine tokens, so no more than 9 / ``support``
    tokens can be frequent. The others are dropped first: few different baskets
    are left then, however many readings there are, and identical ones are merged
    before mining.
    """
    baskets = tokenised(df).select(F.col("tokens").alias("items"))
    n = baskets.count()
    if n == 0:
        return df.sparkSession.createDataFrame(
            [], "items array<string>, size int, freq bigint, support double")
    min_count = ops.min_count_for(support, n)
    frequent = ops.item_counts(baskets).filter(F.col("freq") >= min_count).collect()
    merged = ops.compress_baskets(ops.keep_items(baskets, [r["item"] for r in frequent]))
    found = ops.frequent_itemsets(merged, min_count, n, weight="weight")
    return found.orderBy("items")


def condition_patterns_fpgrowth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent condition combinations over all readings via MLlib's FP-growth.

    Same result as ``load_condition_patterns``: MLlib's parallel FP-growth
    mines the unmerged token baskets at 10% support.
    """
    baskets = tokenised(readings(spark, data_dir)).select(F.col("tokens").alias("items"))
    n = baskets.count()
    found = ops.fpgrowth_itemsets(baskets, ops.min_count_for(TEN_PERCENT, n), n)
    return found.orderBy("items")


def high_load(df: DataFrame, threshold: float = HIGH_LOAD_KW) -> DataFrame:
    """Readings whose load is strictly above ``threshold``; null loads drop out."""
    return df.filter(F.col("load") > F.lit(threshold))


def load_condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent condition combinations over all readings, 10% support."""
    return condition_patterns(readings(spark, data_dir))


def high_load_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions that occur together when load exceeds 14000 kW, 10% support."""
    return condition_patterns(high_load(readings(spark, data_dir)))


def high_load_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition combinations ranked by how much they raise the share of high loads.

    The combinations are those of ``high_load_patterns``; each is also counted
    among all readings with a load.
    """
    known = readings(spark, data_dir).filter(F.col("load").isNotNull())
    n, n_high = known.agg(F.count(F.lit(1)), F.count(F.when(F.col("load") > HIGH_LOAD_KW, 1))).first()
    high = condition_patterns(high_load(known)).select("items", F.col("freq").alias("high_freq"))
    # A tenth of the high readings holds each token of a combination, so there are 90 at most.
    tokens = [r["token"] for r in high.select(F.explode("items").alias("token")).distinct().collect()]
    baskets = tokenised(known).select(F.col("tokens").alias("items"))
    counted = ops.count_itemsets(ops.keep_items(baskets, tokens), high)
    shares = counted.withColumn("high_share", F.col("high_freq") / F.col("freq")).withColumn(
        "lift", F.col("high_share") / F.lit(n_high / n if n_high else 1.0))
    ranked = dense_number(shares, [F.col("high_share").desc(), F.col("high_freq").desc(), F.col("items").asc()], "rank")
    return ranked.select("items", "high_freq", "freq", "high_share", "lift", "rank")


def daily_load_smoothing(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``date, value, smoothed``: the mean load of each day, smoothed as one series.

    The daily means are written as a CSV file with a header and loaded from it,
    as any series of dates and values can be. Dates that are not ``yyyymmdd``
    are left out.
    """
    out = output_dir or new_run_dir(spark, "daily_load")
    day = F.when(F.col("date").rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp("date", F.lit("yyyyMMdd")))
    known = readings(spark, data_dir).filter(F.col("load").isNotNull() & day.isNotNull())
    (known.groupBy("date").agg(F.avg("load").alias("value")).orderBy("date")
     .write.mode("errorifexists").csv(out, header=True))
    series = read_time_series(spark, out, ["yyyyMMdd"]).withColumn("series", F.lit(0))
    smooth = smooth_series(series, ["series"], [F.col("ts").asc()], "value")
    return smooth.select(F.col("ts").cast("date").alias("date"), "value", "smoothed")


def load_reading_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``station_id, date, time, load, tokens`` for every reading."""
    return tokenised(readings(spark, data_dir)).select(
        "station_id", "date", "time", "load", "tokens")


def condition_token_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, freq, support``: readings holding each token and their share."""
    baskets = tokenised(readings(spark, data_dir)).select(F.col("tokens").alias("items"))
    n = baskets.count()
    return (ops.item_support(baskets, n)
            .withColumnRenamed("item", "token"))


def typed_readings(df: DataFrame) -> DataFrame:
    """The readings with the ``N/A`` marker turned into null in text columns."""
    return df.select(*[missing_to_null(c) if c in TEXT_COLUMNS else F.col(c)
                       for c in LOAD_READINGS_SCHEMA.fieldNames()])


def load_readings_typed(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write the readings with missing markers as nulls; return the written table."""
    out = output_dir or new_run_dir(spark, "load_readings_typed")
    typed_readings(readings(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(LOAD_READINGS_SCHEMA).parquet(out)


def latest_readings(df: DataFrame) -> DataFrame:
    """The last reading in table order per station, date and half hour.

    ``df`` carries ``_row_pos``; a null time forms its own group.
    """
    return dedupe_last(df, READING_KEY, ROW_POS)


def load_readings_latest(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Write the readings with late corrections applied; return the written table."""
    out = output_dir or new_run_dir(spark, "load_readings_latest")
    latest = latest_readings(readings(spark, data_dir, with_position=True))
    latest.write.mode("errorifexists").parquet(out)
    return spark.read.schema(LOAD_READINGS_SCHEMA).parquet(out)


def forecast_high_load(latest: DataFrame) -> DataFrame:
    """``station_id, date, time, load, high, chance`` for the readings of the last fifth of all dates.

    ``chance`` is how likely a load above ``HIGH_LOAD_KW`` is at that time and in
    that weather, learnt from the earlier dates only. ``latest`` has one row per
    station, date and time; missing conditions and loads are allowed.
    """
    dates = latest.select("date").distinct()
    last_old = dates.orderBy("date").limit(dates.count() * 4 // 5).agg(F.max("date")).first()[0]
    is_old = F.coalesce(F.col("date") <= F.lit(last_old), F.lit(False))
    judged = latest.withColumn("high", F.col("load") > HIGH_LOAD_KW)
    conditions = ["time", "wind_direction", "wind_speed", "precip", "temper", "humid", "pressure", "weekday", "holiday"]
    found = event_chance(judged.filter(is_old & F.col("high").isNotNull()), judged.filter(~is_old), "high",
                         "station_id", {c: F.col(c) for c in conditions}, READING_KEY)
    return found.select(*READING_KEY, "load", "high", "chance")


def high_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely high load was at each later reading, by what the earlier ones taught."""
    return forecast_high_load(load_readings_latest(spark, data_dir))


def station_load_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hamming-smoothed load per station, the window as long as the series."""
    latest = latest_readings(readings(spark, data_dir, with_position=True))
    usable = (latest.filter(F.col("time").isNotNull() & F.col("load").isNotNull())
              .select("station_id", "date", "time", "load"))
    return smooth_series(usable, ["station_id"], [F.col("date").asc(), F.col("time").asc()],
                         "load")


# Result SQL (DuckDB).

_TOKENS = """
WITH tok AS (
  SELECT station_id, date, time, load, list_sort(list_distinct(list_filter([
      'time' || (time // 100)::VARCHAR,
      'dir' || (wind_direction // 10)::VARCHAR,
      CASE WHEN wind_speed <> 'N/A' THEN 'speed' || wind_speed END,
      CASE WHEN precip <> 'N/A' THEN 'precip' || precip END,
      CASE WHEN temper <> 'N/A' THEN 'temp' || temper END,
      CASE WHEN humid <> 'N/A' THEN 'hu' || humid END,
      'pre' || trunc(pressure)::BIGINT::VARCHAR,
      CASE WHEN weekday <> 'N/A' THEN 'day' || weekday END,
      CASE WHEN holiday <> 'N/A' THEN 'holi' || holiday END], lambda t: t IS NOT NULL))) AS tokens
  FROM load_readings
)
"""

LOAD_READING_TOKENS_SQL = _TOKENS + "SELECT station_id, date, time, load, tokens FROM tok"

CONDITION_TOKEN_SUPPORT_SQL = _TOKENS + """
SELECT token, count(*)::BIGINT AS freq, count(*) / (SELECT count(*) FROM tok) AS support
FROM (SELECT unnest(tokens) AS token FROM tok) GROUP BY token
"""

LOAD_READINGS_TYPED_SQL = """
SELECT station_id, nullif(date, 'N/A') AS date, time, wind_direction,
       nullif(wind_speed, 'N/A') AS wind_speed, nullif(precip, 'N/A') AS precip,
       nullif(temper, 'N/A') AS temper, nullif(humid, 'N/A') AS humid, pressure,
       nullif(cloud, 'N/A') AS cloud, nullif(weekday, 'N/A') AS weekday,
       nullif(holiday, 'N/A') AS holiday, load
FROM load_readings
"""


def _subset_patterns_sql(where: str) -> str:
    # Baskets hold at most nine tokens, so enumerating every non-empty subset of
    # each basket (at most 511) and counting them states the result exactly.
    return _TOKENS.replace("FROM load_readings", f"FROM load_readings {where}") + """
, numbered AS (SELECT row_number() OVER () AS rid, tokens FROM tok)
, masks AS (SELECT range AS mask FROM range(1, 512))
, subsets AS (
  SELECT rid, list_filter(tokens, lambda t, i: (mask >> (i - 1)) & 1 = 1) AS items
  FROM numbered JOIN masks ON mask < (1 << len(tokens)))
, counted AS (SELECT items, count(*)::BIGINT AS freq FROM subsets GROUP BY items)
SELECT items, len(items)::INTEGER AS size, freq, freq / (SELECT count(*) FROM tok) AS support
FROM counted WHERE freq >= ceil((SELECT count(*) FROM tok) * 0.1)
"""


LOAD_CONDITION_PATTERNS_SQL = _subset_patterns_sql("")
HIGH_LOAD_PATTERNS_SQL = _subset_patterns_sql("WHERE load > 14000")
