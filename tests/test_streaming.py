"""Streams equal their batch jobs, across a stop and restart mid-way."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from loomkit.plans.bidding import queries as bidding
from loomkit.plans.forecast import queries as forecast
from loomkit.plans.forecast import upsert
from loomkit.plans.trading import queries as trading
from loomkit.sources import read_table
from loomkit.streaming import jobs
from tests.conftest import rows_of


def _stage_chunks(src_dir: str, table: str, n_chunks: int, order_by: str) -> list[str]:
    """Split a table into ``n_chunks`` Parquet files in arrival order."""
    out = tempfile.mkdtemp(prefix=f"loomkit-test-{table}-")
    con = duckdb.connect()
    path = os.path.join(src_dir, f"{table}.parquet")
    n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    size = n // n_chunks + 1
    files = []
    for i in range(n_chunks):
        f = os.path.join(out, f"chunk-{i:03d}.parquet")
        con.execute(f"""COPY (SELECT * EXCLUDE (_rn, file_row_number) FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS _rn
                        FROM read_parquet('{path}', file_row_number = true)) WHERE _rn > {i * size} AND _rn <= {(i + 1) * size}
                        ORDER BY _rn) TO '{f}' (FORMAT parquet)""")
        files.append(f)
    return files


def _run_in_two_parts(spark, files, start, stage_dir):
    """First half of the files, stop; then the rest, restart on the same
    checkpoint."""
    work = tempfile.mkdtemp(prefix="loomkit-test-stream-")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(stage_dir, os.path.basename(f)))
    start(spark, stage_dir, sink, ckpt, files_per_batch=1).awaitTermination()
    for f in files[half:]:
        os.link(f, os.path.join(stage_dir, os.path.basename(f)))
    start(spark, stage_dir, sink, ckpt, files_per_batch=2).awaitTermination()
    return sink


def test_meter_balance_stream_equals_batch(spark, sf_small):
    files = _stage_chunks(sf_small, "meter_readings", 6, "file_row_number")
    stage = tempfile.mkdtemp(prefix="loomkit-test-stage-")
    sink = _run_in_two_parts(spark, files, jobs.start_meter_balance, stage)
    got = rows_of(jobs.meter_balance_table(spark, sink))
    want = rows_of(bidding.hourly_energy_balance(spark, sf_small))
    assert got == want


def test_bar_ingest_stream_equals_batch(spark, sf_small):
    files = _stage_chunks(sf_small, "price_bars", 6, "received_at, file_row_number")
    stage = tempfile.mkdtemp(prefix="loomkit-test-stage-")
    sink = _run_in_two_parts(spark, files, jobs.start_bar_ingest, stage)
    got = rows_of(jobs.bar_table(spark, sink))
    want = rows_of(trading.ingest_price_bars(spark, sf_small))
    assert got == want


def test_reserve_upsert_resumes_and_is_idempotent(spark, sf_small):
    readings = read_table(spark, sf_small, "reserve_readings")
    table = tempfile.mkdtemp(prefix="loomkit-test-upsert-")
    partial = upsert.merge_extracts(spark, readings, table, stop_after=1)
    assert partial.count() > 0
    final = upsert.merge_extracts(spark, readings, table)
    want = rows_of(forecast.ingest_reserve_series(spark, sf_small))
    assert rows_of(final.drop("loaded_at")) == want
    first_extract = readings.selectExpr("CAST(min(to_date(loaded_at)) AS string)").first()[0]
    again = upsert.merge_again(spark, readings, table, first_extract)
    assert rows_of(again) == rows_of(final)
    from loomkit.plans.forecast import sql
    from tests.conftest import assert_same
    assert_same(final, sf_small, sql.RESERVE_SERIES_UPSERT_SQL)


@pytest.mark.parametrize("arrival", ["received_at, file_row_number", "dataset DESC, received_at, file_row_number"])
def test_trade_actions_stream_equals_batch(spark, sf_small, arrival):
    """In order of arrival, and with no testing bar until after the restart."""
    from loomkit.operators import lstm
    from loomkit.plans.trading import bars as bx
    from loomkit.plans.trading import queries as tq
    from loomkit.streaming import trader

    params = lstm.init_params(seed=7)
    bars = bx.distinct_bars(read_table(spark, sf_small, "price_bars"))
    want = rows_of(tq.actions_with_model(spark, bars, params))
    files = _stage_chunks(sf_small, "price_bars", 5, arrival)
    stage = tempfile.mkdtemp(prefix="loomkit-test-stage-")

    def start(spark, source, sink, ckpt, files_per_batch=None):
        stream = jobs.file_stream(spark, "price_bars", source, files_per_batch)
        return trader.start(spark, stream, params, sink, ckpt)

    sink = _run_in_two_parts(spark, files, start, stage)
    got = rows_of(spark.read.parquet(sink))
    assert got == want
    assert sum(want.values()) > 0


def test_reserve_upsert_keeps_each_extract_and_late_older_ones(spark):
    rows = spark.createDataFrame(
        [(1, "2020-01-01", 1.0, "MW", "2022-01-05 00:00:00"), (1, "2020-01-02", 2.0, "MW", "2022-01-05 00:00:00"),
         (1, "2020-01-02", 3.0, "MW", "2022-02-05 00:00:00"), (1, "2020-01-03", 9.0, "MW", "2021-12-05 00:00:00")],
        "grid_id long, day_text string, reserve double, unit string, loaded_at string").withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    table = tempfile.mkdtemp(prefix="loomkit-test-upsert-")
    values = lambda df: {r["day"].isoformat(): r["reserve_mw"] for r in df.collect()}
    on_time = rows.where("loaded_at > '2022-01-01'")
    assert values(upsert.merge_extracts(spark, on_time, table, stop_after=1)) == {
        "2020-01-01": 1.0, "2020-01-02": 2.0}
    assert values(upsert.merge_extracts(spark, on_time, table)) == {"2020-01-01": 1.0, "2020-01-02": 3.0}
    for _ in range(2):  # the older extract arrives late and stays after another restart
        assert values(upsert.merge_extracts(spark, rows, table)) == {
            "2020-01-01": 1.0, "2020-01-02": 3.0, "2020-01-03": 9.0}


@pytest.mark.parametrize("table, start, result", [
    ("meter_readings", jobs.start_meter_balance, jobs.meter_balance_table),
    ("price_bars", jobs.start_bar_ingest, jobs.bar_table)])
def test_stream_of_an_empty_table(spark, tmp_path, sf_tiny, table, start, result):
    read_table(spark, sf_tiny, table).limit(0).write.parquet(f"{tmp_path}/in")
    start(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    got = result(spark, f"{tmp_path}/out")
    assert got.count() == 0 and len(got.columns) >= 5


def _accuracy_stream(spark, work, data_dir, files_per_batch=None):
    from loomkit.streaming import forecast_accuracy
    forecast_accuracy.start_forecast_accuracy(
        spark, f"{work}/temp_forecasts", f"{work}/station_log_lines", read_table(spark, data_dir, "weather_stations"),
        f"{work}/table", f"{work}/state", files_per_batch).awaitTermination()
    return forecast_accuracy.accuracy_table(spark, f"{work}/table")


def test_forecast_accuracy_stream_takes_any_order_and_repeats(spark, tmp_path, sf_tiny):
    from loomkit.plans.forecast import sql
    from tests.conftest import assert_same
    tables = {"temp_forecasts": "hash(issued_at, grid_id)", "station_log_lines": "hash(line_no, file_name)"}
    files = {t: _stage_chunks(sf_tiny, t, 4, order) for t, order in tables.items()}
    for part in ([0, 1], [2, 3]):
        for table, chunks in files.items():
            os.makedirs(tmp_path / table, exist_ok=True)
            for i in part:
                os.link(chunks[i], tmp_path / table / f"{i}.parquet")
            if part == [2, 3]:  # the first file is sent again
                os.link(chunks[0], tmp_path / table / "again.parquet")
        got = _accuracy_stream(spark, tmp_path, sf_tiny, files_per_batch=2)
    assert_same(got, sf_tiny, sql.TEMPERATURE_ACCURACY_SQL)
    assert got.count() > 0


def test_forecast_accuracy_stream_of_empty_tables(spark, tmp_path, sf_tiny):
    for table in ("temp_forecasts", "station_log_lines"):
        read_table(spark, sf_tiny, table).limit(0).write.parquet(f"{tmp_path}/{table}")
    assert _accuracy_stream(spark, tmp_path, sf_tiny).count() == 0
