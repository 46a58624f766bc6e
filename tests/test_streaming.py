"""Streams over several micro-batches, stopped and restarted, equal the batch jobs."""

import datetime as dt
import json
import random
from collections import Counter
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vigil.operators import log_ops
from vigil.operators.ratelimit import rate_limit_flags
from vigil.sources import ingest
from vigil.streaming import jobs

LOG_DDL = (
    "id bigint, client_id string, prediction_id string, ts timestamp, model_name string, features string, "
    "prediction string, confidence double, metadata string, date_partition string"
)


@pytest.fixture(scope="module")
def log_files(spark):
    """Four Parquet files of a made-up prediction log, in arrival order."""
    base = dt.datetime(2025, 6, 1)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    rows = []
    for i in range(400):
        client = "hot" if i % 2 else f"t{i % 5}"
        ts = base + dt.timedelta(seconds=7 * i)
        if i % 97 == 0:
            ts -= dt.timedelta(days=2)  # a late row
        features = "not json" if i % 53 == 0 else json.dumps({"age": 20 + i % 50, "region": "north"})
        prediction = json.dumps({"class": ["approved", "denied", None][i % 3], "probability": 0.7})
        conf = None if i % 11 == 0 else 0.9
        pid = None if i % 13 == 0 else f"p{i}"
        model = None if i % 41 == 0 else f"m{i % 3}"
        rows.append((i, client, pid, ts, model, features, prediction, conf, None, ts.date().isoformat()))
    for part in range(4):
        chunk = rows[part * 100 : (part + 1) * 100]
        spark.createDataFrame(chunk, LOG_DDL).coalesce(1).write.parquet(f"{folder}/part={part}")
    return folder, spark.createDataFrame(rows, LOG_DDL)


def _by_id(df):
    def norm(v):
        return tuple(sorted(v.items())) if isinstance(v, dict) else v

    return {r["id"]: tuple(norm(v) for v in r) for r in df.collect()}


def _stream(spark, folder, schema):
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _run_twice(start):
    for _ in range(2):
        start().awaitTermination()


def test_ingest_stream_equals_batch(spark, log_files):
    folder, batch = log_files
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda: jobs.start_ingest(_stream(spark, folder, batch.schema), f"{out}/log", f"{out}/q", f"{out}/ck"))
    streamed = jobs.read_ingested(spark, f"{out}/log")
    expected = ingest.ingest_predictions(batch).log.select(*ingest.LOG_COLUMNS)
    assert streamed.count() == expected.count() == streamed.select("id").distinct().count()
    assert _by_id(streamed) == _by_id(expected)
    assert spark.read.parquet(f"{out}/q").count() == ingest.ingest_predictions(batch).quarantine.count()


def test_written_ingest_is_ranged_by_raw_rows(spark, log_files):
    _, batch = log_files
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingested"
    ingest.write_ingested(batch, path, 3)
    expected = ingest.ingest_predictions(batch)
    assert _by_id(ingest.read_ingested_log(spark, path)) == _by_id(expected.log.select(*ingest.LOG_COLUMNS))
    assert _by_id(ingest.read_quarantine(spark, path)) == _by_id(expected.quarantine)


def test_ingest_stream_keeps_no_batch_in_memory(spark, log_files, monkeypatch):
    folder, batch = log_files
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kept = []
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: kept.append(df) or df)
    jobs.start_ingest(_stream(spark, folder, batch.schema), f"{out}/log", f"{out}/q", f"{out}/ck").awaitTermination()
    assert not kept
    assert _by_id(spark.read.parquet(f"{out}/q").drop("batch")) == _by_id(ingest.ingest_predictions(batch).quarantine)


def test_usage_meter_stream_equals_batch(spark, log_files):
    folder, batch = log_files
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda: jobs.start_usage_meter(_stream(spark, folder, batch.schema), f"{out}/c", f"{out}/ck"))
    got = {r["client_id"]: (r["calls"], r["last_ts"]) for r in jobs.read_usage(spark, f"{out}/c").collect()}
    want = {r["client_id"]: (r["c"], r["t"]) for r in batch.groupBy("client_id").agg(F.count("*").alias("c"), F.max("ts").alias("t")).collect()}
    assert got == want
    assert max(got.values())[0] == max(r["usage_after"] for r in log_ops.meter_usage(batch).collect())


def test_daily_activity_stream_equals_batch(spark, log_files):
    folder, batch = log_files
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda: jobs.start_daily_activity(_stream(spark, folder, batch.schema), f"{out}/c", f"{out}/ck"))
    got = Counter(map(tuple, jobs.read_daily_activity(spark, f"{out}/c").collect()))
    cls = F.lower(F.get_json_object("prediction", "$.class"))
    pos = cls.isNotNull() & ~cls.isin("denied", "no", "rejected", "negative", "low risk")
    want = batch.groupBy("client_id", "model_name", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.when(pos, 1).otherwise(0)).cast("bigint").alias("positive")
    )
    assert got == Counter(map(tuple, want.collect()))


def test_rate_limit_stream_equals_batch_for_in_order_arrival(spark, log_files):
    _, batch = log_files
    ordered = batch.filter(F.col("id") % 97 != 0)  # drop the late rows: streams need in-order arrival
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    rows = sorted(ordered.collect(), key=lambda r: (r["ts"], r["id"]))
    shuffle = random.Random(1).shuffle
    for part in range(4):
        chunk = list(rows[part * 90 : (part + 1) * 90] if part < 3 else rows[270:])
        shuffle(chunk)  # in order across micro-batches, any order within one
        spark.createDataFrame(chunk, LOG_DDL).coalesce(1).write.parquet(f"{folder}/part={part}")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda: jobs.start_rate_limit(_stream(spark, folder, batch.schema), f"{out}/f", f"{out}/ck", limit=3, window_seconds=60))
    got = {r["id"]: (r["ts"], r["window_start"], r["allowed"]) for r in spark.read.parquet(f"{out}/f").collect()}
    flags = rate_limit_flags(ordered, limit=3, window_seconds=60).collect()
    want = {r["id"]: (r["ts"], r["window_start"], r["allowed"]) for r in flags}
    assert got == want
    assert os.path.isdir(f"{out}/ck")
