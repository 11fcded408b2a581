"""Readers and writers: write made-up files, read them back."""

import csv
import json
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.plans.forecast import prep
from loomkit.sources import sinks, text


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="loomkit-test-io-")


def test_numbered_lines_and_blocks(spark):
    d = _tmp()
    # Made-up station log: two complete blocks and a cut-short third one.
    lines = [f"{h + 1},K1,Stn{b},2020/1/1 {h + 1:02d}:00,1000,50,{20 + h / 10:.1f}"
             for b in range(3) for h in range(24)][:60]
    with open(os.path.join(d, "obs_1_20200101.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    numbered = text.read_numbered_lines(spark, d)
    assert numbered.count() == 60
    assert numbered.agg(F.max("line_no")).first()[0] == 59
    blocks = prep.parse_station_blocks(numbered).orderBy("line_no").collect()
    assert [b["line_no"] for b in blocks] == [0, 24]
    assert blocks[1]["station"] == "Stn1" and blocks[0]["temp_text"] == "20.0"


def test_one_file_read_by_many_tasks_keeps_its_line_numbers(spark):
    d = _tmp()
    for name, lines in (("a/log.txt", 5000), ("b/log.txt", 700), ("empty.txt", 0)):
        os.makedirs(os.path.dirname(os.path.join(d, name)), exist_ok=True)
        with open(os.path.join(d, name), "w", newline="") as fh:
            fh.writelines(f"{name} {i}" + "x" * (i % 50) + ("\r\n" if i % 3 else "\n") for i in range(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        numbered = text.read_numbered_lines(spark, d)
        rows = numbered.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5700 and not any(r["line"].endswith("\r") for r in rows)
    assert all(int(r["line"].split(" ")[1].rstrip("x")) == r["line_no"] for r in rows)


def test_price_files_keep_names_and_values(spark):
    d = _tmp() + "/files"
    # Made-up symbols that file names can't hold as they are.
    names = ["", " a", "a ", "A", "a", "007", "x/y=1,2", "~%7E*+.", "股票", "..", "null"]
    rows = [(s, "training", i, 0.1 + i, None if i == 1 else 1e-17, -0.0, 1e22 / 3) for s in names for i in range(3)]
    rows.append(("a", "", 9, None, None, None, None))
    kinds = "symbol string, dataset string, seq long, open double, high double, low double, close double"
    sinks.write_price_files(spark.createDataFrame(rows, kinds), d)
    back = text.read_price_files(spark, d).collect()
    want = [(*r[:2], 0 if r[2] == 9 else r[2], *r[3:]) for r in rows]
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, want))
    sinks.write_price_files(spark.createDataFrame([], kinds), d + "-none")
    assert text.read_price_files(spark, d + "-none").count() == 0


def test_csv_table_and_big5_series(spark):
    d = _tmp()
    path = os.path.join(d, "orders.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["order_id", "user_id", "eval_set"])
        w.writerows([[1, 10, "prior"], [2, 10, "train"]])
    schema = T.StructType([T.StructField("order_id", T.LongType()),
                           T.StructField("user_id", T.LongType()),
                           T.StructField("eval_set", T.StringType())])
    got = text.read_csv_table(spark, path, schema).orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [(1, 10, "prior"), (2, 10, "train")]
    big5 = os.path.join(d, "reserve.csv")
    with open(big5, "w", encoding="big5") as fh:
        fh.write("日期,備載容量\n2021/3/1,2800.5\n2021-03-02 00:00:00,2900\n")
    series = text.read_dated_series(spark, big5, "日期", "備載容量").orderBy("day").collect()
    assert [(r["day"], r["value"]) for r in series] == [(date(2021, 3, 1), 2800.5),
                                                       (date(2021, 3, 2), 2900.0)]


def test_price_bar_files_and_json(spark):
    d = _tmp()
    with open(os.path.join(d, "ABC.csv"), "w") as fh:
        fh.write("10,11,9,10.5\n10.5,12,10,11\n")
    bars = text.read_price_bar_files(spark, d).orderBy("seq").collect()
    assert [(b["symbol"], b["seq"], b["close"]) for b in bars] == [("ABC", 0, 10.5), ("ABC", 1, 11.0)]
    j = _tmp()
    with open(os.path.join(j, "f.json"), "w") as fh:
        json.dump({"a": [1, 2]}, fh)
    docs = text.read_json_documents(spark, j).collect()
    assert json.loads(docs[0]["body"]) == {"a": [1, 2]}


def test_writers_round_trip(spark):
    d = _tmp()
    series = spark.createDataFrame([(1, date(2021, 3, 23), 2817.9), (1, date(2021, 3, 24), 2900.2)],
                                   "grid_id long, day date, reserve_mw double")
    sinks.write_series_csv(series, f"{d}/series", key_cols=["grid_id"])
    back = spark.read.option("header", True).csv(f"{d}/series/grid_id=1").orderBy("date").collect()
    assert [(r["date"], r["operating_reserve(MW)"]) for r in back] == [("20210323", "2817"),
                                                                      ("20210324", "2900")]
    acts = spark.createDataFrame([("S", 2, -1), ("S", 0, 1), ("S", 1, 0)],
                                 "symbol string, seq long, action int")
    sinks.write_actions_csv(acts, f"{d}/acts")
    files = [f for f in os.listdir(f"{d}/acts/symbol=S") if f.endswith(".csv")]
    content = "".join(open(f"{d}/acts/symbol=S/{f}").read() for f in sorted(files))
    assert content.split() == ["1", "0", "-1"]
    baskets = spark.createDataFrame([(2, "None"), (1, "3 5")], "order_id long, products string")
    sinks.write_baskets_csv(baskets, f"{d}/baskets")
    back = spark.read.option("header", True).csv(f"{d}/baskets").orderBy("order_id").collect()
    assert [(r["order_id"], r["products"]) for r in back] == [("1", "3 5"), ("2", "None")]


def test_bid_files_hold_all_households_in_order(spark):
    # Made-up bids of 40 households.
    rows = [(h, f"2024-05-30 {t:02d}:00:00", "buy", 2.5, 1.0) for h in range(40) for t in (3, 1)]
    bids = spark.createDataFrame(rows, "household_id long, time string, action string, target_price double, "
                                       "target_volume double").withColumn("time", F.col("time").cast("timestamp_ntz"))
    path = _tmp() + "/bids"
    sinks.write_bids_csv(bids, path)
    found = []
    for name in sorted(x for x in os.listdir(path) if x.endswith(".csv")):
        with open(os.path.join(path, name)) as f:
            found += [(int(r["household_id"]), r["time"]) for r in csv.DictReader(f)]
    assert found == sorted((h, t) for h, t, *_ in rows)


def test_written_halves_hold_the_features(spark, sf_tiny):
    from loomkit.plans.basket import queries
    (file, *_) = queries.split_training_halves(spark, sf_tiny).inputFiles()
    written = spark.read.parquet(file.split("/half=")[0])
    assert set(queries.training_rows(spark, sf_tiny).columns) | {"half", "position"} == set(written.columns)
