"""Input preparation for the reserve forecast: station log parsing, daily
area temperatures, reserve extracts and forecast documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.functions import parse_any_date, parse_log_date, parse_roc_month, plain_decimal, row_mean
from loomkit.operators.cleaning import tag

BLOCK = 24          # hourly lines per station block
MISSING_MARK = "X"  # the logs' own mark for a missing reading
TEN_MW_UNIT = "萬瓩"  # ten-thousand-kW unit of the oldest reserve extract (10 MW)


def parse_station_blocks(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """One reading per complete block of ``block`` lines (at most 63) of a file.

    A block counts only if all its line numbers are present; its first line
    is split on commas (no quoting) after trimming, giving field 2 as the
    station, field 3 as the time text and the last field as the temperature
    text.  Grouping by (file, block) is a partial aggregation over tiny
    groups, so no file has to fit in one task."""
    # One bit per line position of the block: a block is complete when all
    # bits are set.  Duplicated lines set the same bit, and the aggregate
    # combines map-side (no distinct-count expansion).
    bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(line_no % {int(block)} AS INT))")
    grouped = lines.groupBy("file_name", F.floor(F.col("line_no") / block).alias("_blk")).agg(
        F.bit_or(bit).alias("_bits"),
        F.min("line_no").alias("line_no"),
        F.min_by("line", "line_no").alias("_line"))
    first_line = F.col("line_no") == F.col("_blk") * block
    complete = grouped.where((F.col("_bits") == F.lit((1 << block) - 1)) & first_line)
    parts = F.split(F.regexp_replace("_line", r"^\s+|\s+$", ""), ",")
    return complete.select(
        "file_name", F.col("line_no").cast("int"),
        F.try_element_at(parts, F.lit(3)).alias("station"),
        F.try_element_at(parts, F.lit(4)).alias("observed_at"),
        F.try_element_at(parts, F.lit(-1)).alias("temp_text"))


def reading_status(temp_text) -> F.Column:
    return (F.when(temp_text == MISSING_MARK, F.lit("missing"))
             .when(plain_decimal(temp_text).isNull(), F.lit("unreadable"))
             .otherwise(F.lit("usable")))


def usable_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of known non-remote stations with a plain decimal
    temperature, distinct on (station, time, temperature) so reissued files
    count once; with the station's area and the observation date."""
    local = stations.where(~F.col("remote")).select(
        F.col("station_name").alias("station"), "grid_id")
    ok = readings.where(F.col("temp_text") != MISSING_MARK).select(
        "station", "observed_at", plain_decimal("temp_text").alias("temperature"))
    ok = ok.where(F.col("temperature").isNotNull()).distinct()
    return ok.join(local, "station").withColumn("obs_date", parse_log_date("observed_at"))


def daily_area_temperature(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return daily_observed_mean(usable_readings(readings, stations))


def daily_observed_mean(usable: DataFrame) -> DataFrame:
    return usable.groupBy("grid_id", "obs_date").agg(
        F.avg("temperature").alias("mean_temp"), F.count(F.lit(1)).alias("readings"))


def station_quality(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station name: blocks, and how many were missing, unreadable or
    usable; ``remote`` from the station list (null when unknown)."""
    status = reading_status(F.col("temp_text"))
    counts = readings.groupBy("station").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(status == "missing").alias("missing"),
        F.count_if(status == "unreadable").alias("unreadable"),
        F.count_if(status == "usable").alias("usable"))
    flags = stations.select(F.col("station_name").alias("station"), "remote")
    return counts.join(flags, "station", "left").select(
        "station", "remote", "blocks", "missing", "unreadable", "usable")


def tag_reserve(readings: DataFrame) -> DataFrame:
    """Reserve rows with ``day`` and ``reserve_mw``; unparseable dates are
    quarantined, whatever their value; other rows with a null value are dropped."""
    day = parse_any_date("day_text")
    mw = F.when(F.col("unit") == TEN_MW_UNIT, F.col("reserve") * 10.0).otherwise(F.col("reserve"))
    rows = readings.where(F.col("reserve").isNotNull() | day.isNull()).select(
        "grid_id", day.alias("day"), mw.alias("reserve_mw"), "loaded_at", "day_text")
    return tag(rows, F.when(F.col("day").isNull(), F.lit("unparseable_day")))


def latest_per_day(rows: DataFrame) -> DataFrame:
    """One value per (grid_id, day): the row with the latest ``loaded_at``
    (ties to the larger value).  Exact copies need no separate pass."""
    return rows.groupBy("grid_id", "day").agg(
        F.max_by("reserve_mw", F.struct("loaded_at", "reserve_mw")).alias("reserve_mw"),
        F.max("loaded_at").alias("loaded_at"))


def daily_reserve(readings: DataFrame) -> DataFrame:
    return daily_from_tagged(tag_reserve(readings))


def daily_from_tagged(tagged: DataFrame) -> DataFrame:
    clean = tagged.where(F.col("status") == "clean")
    return latest_per_day(clean).select("grid_id", "day", "reserve_mw")


_DAILY = T.ArrayType(T.StructType([T.StructField("dataDate", T.StringType()),
                                   T.StructField("temperature", T.StringType())]))
_ELEMENT = T.StructType([T.StructField("daily", _DAILY)])
FORECAST_SCHEMA = T.StructType([T.StructField("cwbdata", T.StructType([
    T.StructField("resources", T.StructType([T.StructField("resource", T.StructType([
        T.StructField("data", T.StructType([T.StructField("agrWeatherForecasts", T.StructType([
            T.StructField("weatherForecasts", T.StructType([T.StructField("location", T.ArrayType(
                T.StructType([T.StructField("locationName", T.StringType()),
                              T.StructField("weatherElements", T.StructType([
                                  T.StructField("MaxT", _ELEMENT),
                                  T.StructField("MinT", _ELEMENT)]))])))]))]))]))]))]))]))])
LOCATION_PATH = "cwbdata.resources.resource.data.agrWeatherForecasts.weatherForecasts.location"


def tag_forecasts(docs: DataFrame) -> DataFrame:
    """Parse forecast documents once with the declared nested schema;
    bodies that are not exactly one JSON document are quarantined.  Each body is
    read as the only element of a list, so text after the document is an error."""
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(FORECAST_SCHEMA),
                         {"mode": "PERMISSIVE"})
    parsed = docs.select("grid_id", "issued_at", "body", listed.alias("listed"))
    doc = F.when(F.size("listed") == 1, F.col("listed")[0])
    parsed = parsed.withColumn("doc", doc).drop("listed")
    return tag(parsed, F.when(F.col("doc").isNull(), F.lit("malformed_json")))


def flatten_forecasts(docs: DataFrame) -> DataFrame:
    """One temperature per (area, issue, location, element, day), distinct."""
    return flatten_parsed(tag_forecasts(docs))


def flatten_parsed(tagged: DataFrame) -> DataFrame:
    """The same from documents that :func:`tag_forecasts` has parsed."""
    ok = tagged.where(F.col("status") == "clean")
    loc = ok.select("grid_id", "issued_at", F.explode(f"doc.{LOCATION_PATH}").alias("loc"))
    elements = F.array(
        F.struct(F.lit("MaxT").alias("element"), F.col("loc.weatherElements.MaxT.daily").alias("daily")),
        F.struct(F.lit("MinT").alias("element"), F.col("loc.weatherElements.MinT.daily").alias("daily")))
    per_el = loc.select("grid_id", "issued_at", F.col("loc.locationName").alias("location_name"),
                        F.explode(elements).alias("el"))
    items = per_el.select("grid_id", "issued_at", "location_name", F.col("el.element").alias("element"),
                          F.explode("el.daily").alias("it"))
    return items.select(
        "grid_id", "issued_at", "location_name", "element",
        F.try_to_date("it.dataDate", "yyyy-MM-dd").alias("forecast_date"),
        plain_decimal("it.temperature").alias("temperature")).distinct()


def forecast_daily_mean(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("temperature").isNotNull()).groupBy(
        "grid_id", "issued_at", "forecast_date").agg(
        F.avg("temperature").alias("mean_temp"), F.count(F.lit(1)).alias("values"))


CITIES = [f"city_{i}" for i in range(1, 7)]


def roc_monthly_table(wide: DataFrame, period: str, city_cols: list[str], keys: Sequence[str] = (),
                      min_roc_year: int = 108) -> DataFrame:
    """Monthly city temperatures keyed by Minguo month text such as ``109年 1月``:
    Gregorian year and month, the mean across the city columns with the sum and number
    of the values behind it, and only Minguo years from ``min_roc_year``.  Rows that name
    no single month, such as yearly means, are left out; rows equal in keys, month and
    cities count once."""
    year, month = parse_roc_month(F.col(period))
    out = wide.select(*keys, year.alias("year"), month.alias("month"), *city_cols).where(
        F.col("month").between(1, 12) & (F.col("year") >= min_roc_year + 1911)).distinct()
    values = F.filter(F.array(*city_cols), lambda x: x.isNotNull() & ~F.isnan(x))
    return out.withColumns({
        "mean_temp": row_mean(*city_cols), "month_start": F.make_date("year", "month", F.lit(1)),
        "city_total": F.aggregate(values, F.lit(0.0), lambda total, x: total + x), "city_values": F.size(values)})
