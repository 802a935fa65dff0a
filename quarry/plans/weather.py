"""Jobs over daily weather station observations (``weather_readings``).

Temperatures stay in the stored unit (tenths of a degree) and ``-9999`` marks
a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.asof import latest_before
from quarry.session import read_table
from quarry.sources.files import extract_fields

MISSING = -9999.0
STANDARD_MEASURES = ("TMAX", "TMIN", "PRCP", "SNWD", "TAVG")


def _present() -> Column:
    return F.col("temperature").isNotNull() & (F.col("temperature") != F.lit(MISSING))


def station_extreme(readings: DataFrame, measure: str, lowest: bool, match: str = "exact") -> DataFrame:
    """Lowest (or highest) reading of ``measure`` per station.

    ``match`` is ``exact`` (equal, case-sensitive, no trimming) or
    ``contains`` (the name occurs anywhere in ``measure_type``).
    """
    m = F.col("measure_type")
    chosen = m == F.lit(measure) if match == "exact" else m.contains(measure)
    agg = F.min if lowest else F.max
    return readings.where(chosen & _present()).groupBy("station_id").agg(agg("temperature").alias("temperature"))


def station_min_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Lowest exact-``TMIN`` reading of each station."""
    return station_extreme(read_table(spark, base, "weather_readings"), "TMIN", lowest=True)


STATION_MIN_TEMPERATURE_SQL = """
SELECT station_id, min(temperature) AS temperature FROM weather_readings
WHERE measure_type = 'TMIN' AND temperature IS NOT NULL AND temperature <> -9999 GROUP BY station_id
"""


def station_max_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Highest exact-``TMAX`` reading of each station."""
    return station_extreme(read_table(spark, base, "weather_readings"), "TMAX", lowest=False)


STATION_MAX_TEMPERATURE_SQL = """
SELECT station_id, max(temperature) AS temperature FROM weather_readings
WHERE measure_type = 'TMAX' AND temperature IS NOT NULL AND temperature <> -9999 GROUP BY station_id
"""


def station_min_temperature_substring(spark: SparkSession, base: str) -> DataFrame:
    """Lowest reading per station among measures whose name contains ``TMIN``."""
    return station_extreme(read_table(spark, base, "weather_readings"), "TMIN", lowest=True, match="contains")


STATION_MIN_TEMPERATURE_SUBSTRING_SQL = """
SELECT station_id, min(temperature) AS temperature FROM weather_readings
WHERE contains(measure_type, 'TMIN') AND temperature IS NOT NULL AND temperature <> -9999 GROUP BY station_id
"""


def station_temperature_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Coldest TMIN and hottest TMAX per station, measure names trimmed and upper-cased.

    One aggregate computes both extremes per (station, measure); the row then
    keeps the one its measure asks for.
    """
    r = read_table(spark, base, "weather_readings")
    clean = F.upper(F.trim(F.col("measure_type")))
    g = (
        r.where(_present())
        .withColumn("_m", clean)
        .where(F.col("_m").isin("TMIN", "TMAX"))
        .groupBy("station_id", "_m")
        .agg(F.min("temperature").alias("_lo"), F.max("temperature").alias("_hi"))
    )
    return g.select(
        "station_id",
        F.col("_m").alias("measure_type"),
        F.when(F.col("_m") == "TMIN", F.col("_lo")).otherwise(F.col("_hi")).alias("temperature"),
    )


STATION_TEMPERATURE_EXTREMES_SQL = """
SELECT station_id, m AS measure_type, CASE WHEN m = 'TMIN' THEN min(temperature) ELSE max(temperature) END AS temperature
FROM (SELECT station_id, upper(trim(measure_type)) AS m, temperature FROM weather_readings
      WHERE temperature IS NOT NULL AND temperature <> -9999) t
WHERE m IN ('TMIN', 'TMAX') GROUP BY station_id, m
"""


def station_measure_grid(spark: SparkSession, base: str, measures: tuple[str, ...] = STANDARD_MEASURES) -> DataFrame:
    """Reading counts for every station × standard measure, 0 where none.

    One aggregate per station counts each measure; the counts are then
    unpivoted, so no station × measure product is ever joined.
    """
    r = read_table(spark, base, "weather_readings")
    counts = r.groupBy("station_id").agg(
        *[F.count_if(F.col("measure_type") == F.lit(m)).alias(f"_c{i}") for i, m in enumerate(measures)]
    )
    cells = F.array(
        *[F.struct(F.lit(m).alias("measure_type"), F.col(f"_c{i}").alias("n")) for i, m in enumerate(measures)]
    )
    return counts.select("station_id", F.inline(cells)).select("station_id", "measure_type", F.col("n").cast("long"))


STATION_MEASURE_GRID_SQL = """
SELECT s.station_id, m.measure_type, count(w.station_id) AS n
FROM (SELECT DISTINCT station_id FROM weather_readings) s
CROSS JOIN (VALUES ('TMAX'), ('TMIN'), ('PRCP'), ('SNWD'), ('TAVG')) m(measure_type)
LEFT JOIN weather_readings w ON w.station_id = s.station_id AND w.measure_type = m.measure_type
GROUP BY s.station_id, m.measure_type
"""


def _day(ymd: Column) -> Column:
    """The date of a number yyyyMMdd; NULL if no calendar has it."""
    text = F.lpad(ymd.cast("string"), 8, "0")
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(F.length(ymd.cast("string")) <= 8, parts.try_cast("date"))


def station_yearly_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Coldest TMIN and hottest TMAX of each station and year; days that no calendar has don't count."""
    rows = read_table(spark, base, "weather_readings").where(_present() & F.col("measure_type").isin("TMIN", "TMAX"))
    date = _day(F.col("ymd"))
    of = lambda measure: F.when(F.col("measure_type") == measure, F.col("temperature"))
    return (
        rows.where(date.isNotNull())
        .groupBy("station_id", F.floor(F.col("ymd") / 10000).cast("int").alias("year"))
        .agg(F.min(of("TMIN")).alias("min_temperature"), F.max(of("TMAX")).alias("max_temperature"))
    )


STATION_YEARLY_EXTREMES_SQL = """
SELECT station_id, CAST(ymd // 10000 AS INT) AS year,
       min(temperature) FILTER (measure_type = 'TMIN') AS min_temperature,
       max(temperature) FILTER (measure_type = 'TMAX') AS max_temperature
FROM weather_readings
WHERE measure_type IN ('TMIN', 'TMAX') AND temperature IS NOT NULL AND temperature <> -9999
  AND try_strptime(CAST(ymd AS VARCHAR), '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""


def readings_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each rainfall reading with the latest earlier day on which its station read a maximum temperature.

    The highest of that day's readings counts. Days compare as numbers.
    """
    readings = read_table(spark, base, "weather_readings").where(_present())
    rain = readings.where("measure_type = 'PRCP'").select("station_id", "ymd", F.col("temperature").alias("rainfall"))
    heat = readings.where("measure_type = 'TMAX'").groupBy("station_id", "ymd").agg(F.max("temperature").alias("tmax"))
    found = latest_before(rain, heat, "station_id", "ymd", "tmax")
    return found.withColumnsRenamed({"last_time": "last_ymd", "last_value": "last_tmax"})


READINGS_AS_OF_SQL = """
WITH w AS (SELECT * FROM weather_readings WHERE temperature IS NOT NULL AND temperature <> -9999),
r AS (SELECT station_id, ymd, temperature AS rainfall FROM w WHERE measure_type = 'PRCP'),
t AS (SELECT station_id, ymd, max(temperature) AS tmax FROM w WHERE measure_type = 'TMAX' GROUP BY ALL)
SELECT r.station_id, r.ymd, r.rainfall, t.ymd AS last_ymd, t.tmax AS last_tmax
FROM r ASOF LEFT JOIN t ON r.station_id = t.station_id AND r.ymd > t.ymd
"""


def load_daily_weather(lines: DataFrame, out: str) -> DataFrame:
    """Load raw station lines (``value``) into one typed record per station and day.

    A line holds station, day (yyyyMMdd), measure and value, separated by
    commas; later fields are ignored. Days have their lowest TMIN and the
    highest value of every other measure, in tenths as delivered. Records go to
    ``out/daily``; lines without a real day, a known measure or a value go
    unchanged to ``out/quarantine``. Both replace an earlier run. Returns the
    records, read back.
    """
    fields = {"station_id": (0, "string"), "ymd": (1, "int"), "measure": (2, "string"), "temperature": (3, "double")}
    typed = extract_fields(lines, ",", fields, keep_line=True)
    typed = typed.withColumns({"day": _day(F.col("ymd")), "measure": F.upper(F.trim("measure"))})
    usable = F.coalesce(
        F.col("day").isNotNull() & F.col("measure").isin(*STANDARD_MEASURES) & _present() & ~F.isnan("temperature"), F.lit(False)
    )
    of = lambda measure: F.when(F.col("measure") == measure, F.col("temperature"))
    highest = [F.max(of(m)).alias(m.lower()) for m in ("TAVG", "PRCP", "SNWD")]
    daily = typed.where(usable).groupBy("station_id", "day").agg(F.max(of("TMAX")).alias("tmax"), F.min(of("TMIN")).alias("tmin"), *highest)
    typed.where(~usable).select("value").write.mode("overwrite").text(f"{out}/quarantine")
    daily.write.mode("overwrite").parquet(f"{out}/daily")
    return lines.sparkSession.read.parquet(f"{out}/daily")


STATION_DAILY_WEATHER_SQL = """
SELECT station_id, CAST(strptime(CAST(ymd AS VARCHAR), '%Y%m%d') AS DATE) AS day,
       max(temperature) FILTER (m = 'TMAX') AS tmax, min(temperature) FILTER (m = 'TMIN') AS tmin,
       max(temperature) FILTER (m = 'TAVG') AS tavg, max(temperature) FILTER (m = 'PRCP') AS prcp,
       max(temperature) FILTER (m = 'SNWD') AS snwd
FROM (SELECT *, upper(trim(measure_type)) AS m FROM weather_readings)
WHERE m IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD') AND temperature IS NOT NULL AND temperature <> -9999
  AND try_strptime(CAST(ymd AS VARCHAR), '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""
