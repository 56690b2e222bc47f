"""First-arrival streaming deduplication on invented export files."""

from __future__ import annotations

import datetime as dt
import os

from surveystar.streaming.monitors import first_arrivals, new_keys, run_available


def test_first_arrival_wins_across_and_within_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    t1, t2 = dt.datetime(2025, 6, 1, 6), dt.datetime(2025, 6, 2, 6)
    # invented exports: b.csv and a.csv land at the same time, c.csv later
    exports = {
        "b": [(1, "b.csv", t1), (2, "b.csv", t1)],
        "a": [(1, "a.csv", t1), (3, "a.csv", t1), (3, "a.csv", t1)],
        "c": [(2, "c.csv", t2), (4, "c.csv", t2)],
    }
    for i, (name, rows) in enumerate(sorted(exports.items())):
        path = str(landing / name)
        spark.createDataFrame(rows, "ResponseId long, source_file string, landed_at timestamp") \
            .coalesce(1).write.parquet(path)
        stamp = (t1 if name != "c" else t2).timestamp() + i
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (stamp, stamp))
    stream = (spark.readStream.schema("ResponseId long, source_file string, landed_at timestamp")
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
              .option("maxFilesPerTrigger", 2).parquet(str(landing)))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    new_keys(first_arrivals(stream), out, checkpoint)
    got = sorted((r["ResponseId"], r["source_file"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a.csv"), (2, "b.csv"), (3, "a.csv"), (4, "c.csv")]


def test_a_respondent_is_new_only_once(spark, tmp_path):
    landing = tmp_path / "landing"
    # invented exports, one per micro-batch; respondent 1 answers in all of them
    for day in (1, 2, 3):
        path = str(landing / f"{day}")
        landed = dt.datetime(2025, 6, day, 6)
        spark.createDataFrame([(1, f"{day}.csv", landed), (10 + day, f"{day}.csv", landed)],
                              "ResponseId long, source_file string, landed_at timestamp").coalesce(1).write.parquet(path)
    stream = (spark.readStream.schema("ResponseId long, source_file string, landed_at timestamp")
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
              .option("maxFilesPerTrigger", 1).parquet(str(landing)))
    out = str(tmp_path / "out")
    run_available(first_arrivals(stream), out, str(tmp_path / "checkpoint"), "update")
    assert sorted(r["ResponseId"] for r in spark.read.parquet(out).collect()) == [1, 11, 12, 13]


def test_a_small_state_takes_few_partitions(spark, tmp_path):
    # one invented export
    landing, checkpoint = str(tmp_path / "landing"), tmp_path / "checkpoint"
    spark.createDataFrame([(i % 5, "a.csv") for i in range(20)], "ResponseId long, source_file string").write.parquet(landing)
    counts = spark.readStream.schema("ResponseId long, source_file string").parquet(landing).groupBy("ResponseId").count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run_available(counts, str(tmp_path / "out"), str(checkpoint), "complete", partitions=3)
    assert sorted(p.name for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == [(i, 4) for i in range(5)]
