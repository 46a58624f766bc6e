"""Counters read from a compacted change log are those of the whole log."""

import datetime as dt
from uuid import uuid4

import pytest

from vigil.session import output_path
from vigil.streaming.compaction import SCHEMA, UsageLog

T0 = dt.datetime(2025, 1, 1)


def add(spark, log, name, counts):
    rows = [(client, n, T0 + dt.timedelta(days=int(name))) for client, n in counts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{log.path}/batch={name}")


def counters(log):
    return {r["client_id"]: tuple(r)[1:] for r in log.read().collect()}


def totals(log):
    return {client: (row[3], row[4]) for client, row in counters(log).items()}


def test_compaction_changes_no_counter_and_loses_no_batch(spark, monkeypatch):
    log = UsageLog(spark, output_path(spark, "tests", uuid4().hex))
    assert counters(log) == {} and log.compact(lambda name: True) == 0
    for name, counts in {"01": {"a": 1, "b": 5}, "02": {"a": 2}, "03": {"a": 4, "c": 7}}.items():
        add(spark, log, name, counts)
    before = totals(log)
    assert log.compact(lambda name: name < "03") == 2
    assert totals(log) == before
    assert counters(log)["a"][:4] == (3, 4, 1, 7) and counters(log)["b"][:4] == (5, 0, 0, 5) and counters(log)["c"][:4] == (0, 7, 1, 7)
    assert log.compact(lambda name: name < "03") == 0 and totals(log) == before

    # An old batch that arrives while others are folded stays in the tail.
    replace = log.stored.replace

    def late(tables):
        add(spark, log, "00", {"a": 100})
        return replace(tables)

    monkeypatch.setattr(log.stored, "replace", late)
    log.compact(lambda name: True)
    assert counters(log)["a"][:4] == (7, 100, 1, 107)

    # A stop before the switch leaves the log as it was.
    def stopped(tables):
        raise RuntimeError("stopped")

    monkeypatch.setattr(log.stored, "replace", stopped)
    with pytest.raises(RuntimeError):
        log.compact(lambda name: True)
    assert counters(log)["a"][:4] == (7, 100, 1, 107)
