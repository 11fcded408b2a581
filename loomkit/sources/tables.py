"""Raw input tables, each read with a declared schema.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reading with a declared schema (never inference) keeps column types stable
across extracts and lets Spark prune columns and push filters into the scan.
Timestamps are zoneless (``TIMESTAMP_NTZ``): the sources carry wall-clock
times with no zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_B, _DT, _TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "basket_orders": _schema(
        ("order_id", _L), ("user_id", _L), ("eval_set", _S), ("order_number", _I),
        ("order_dow", _I), ("order_hour_of_day", _I), ("days_since_prior_order", _D)),
    "prior_lines": _schema(
        ("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I), ("reordered", _I)),
    "train_lines": _schema(
        ("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I), ("reordered", _I)),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("aisle_id", _I), ("department_id", _I)),
    "weather_stations": _schema(
        ("station_code", _S), ("station_name", _S), ("grid_id", _L), ("remote", _B),
        ("elevation_m", _D)),
    "station_log_lines": _schema(("file_name", _S), ("line_no", _I), ("line", _S)),
    "reserve_readings": _schema(
        ("grid_id", _L), ("day_text", _S), ("reserve", _D), ("unit", _S), ("loaded_at", _TS)),
    "temp_forecasts": _schema(("grid_id", _L), ("issued_at", _TS), ("body", _S)),
    "price_bars": _schema(
        ("symbol", _S), ("seq", _L), ("bar_date", _DT), ("open", _D), ("high", _D),
        ("low", _D), ("close", _D), ("dataset", _S), ("received_at", _TS)),
    "index_closes": _schema(
        ("index_code", _S), ("trade_date", _DT), ("close", _D), ("adj_close", _D)),
    "meter_readings": _schema(
        ("household_id", _L), ("measure", _S), ("reading_time", _TS), ("value", _D)),
    "bid_results": _schema(
        ("household_id", _L), ("bid_time", _TS), ("action", _S), ("target_price", _D),
        ("target_volume", _D), ("trade_price", _D), ("trade_volume", _D), ("status", _S)),
    "category_weights": _schema(
        ("field", _S), ("product_id", _L), ("aisle_id", _L), ("department_id", _L),
        ("col_no", _I), ("weight", _D)),
    "model_weights": _schema(("tensor", _S), ("row_no", _I), ("col_no", _I), ("weight", _D)),
    "sarima_parameters": _schema(
        ("grid_id", _L), ("ar_1", _D), ("ar_2", _D), ("ar_3", _D), ("ar_4", _D),
        ("ma_1", _D), ("ma_2", _D), ("seasonal_ma", _D)),
    "city_month_temperatures": _schema(
        ("grid_id", _L), ("month_text", _S), *[(f"city_{i}", _D) for i in range(1, 7)]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
