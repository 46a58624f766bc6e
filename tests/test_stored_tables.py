"""Tables replaced together: all or none; erased tenants and usage counters stay as they are in a second run."""

import os
from uuid import uuid4

import pytest

from vigil.operators.erasure import TENANT_TABLES
from vigil.plans import governance_jobs
from vigil.session import output_path
from vigil.sources.stored import StoredTables


@pytest.fixture
def store(spark):
    return StoredTables(spark, output_path(spark, "tests", uuid4().hex))


def values(df):
    return sorted(r[0] for r in df.collect())


def test_tables_are_switched_together(spark, store):
    assert store.read("a") is None and store.names() == []
    store.replace({"a": spark.range(3), "b": spark.range(5)})
    before = store.read("a")
    store.replace({"a": store.read("a").where("id > 0")})
    assert values(store.read("a")) == [1, 2] and store.read("b").count() == 5
    assert values(before) == [0, 1, 2]  # readers of the old table aren't disturbed


def test_a_stop_before_the_switch_changes_nothing(spark, store):
    store.replace({"a": spark.range(3), "b": spark.range(3)})
    broken = spark.range(2).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        store.replace({"a": spark.range(1), "b": broken})
    # A switch that was cut off while it was written has no mark of success.
    cut_off = spark.createDataFrame([("a", "nowhere")], "name string, folder string")
    cut_off.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.path}/switches/000000009")
    assert store.read("a").count() == store.read("b").count() == 3
    store.replace({"a": spark.range(1)})
    assert store.read("a").count() == 1 and store.read("b").count() == 3


def test_of_two_jobs_at_a_time_the_second_changes_nothing(spark, store, monkeypatch):
    store.replace({"a": spark.range(3)})
    other, seen = StoredTables(spark, store.path), []
    read = store._last_switch

    def slow():
        seen.append(1)
        if len(seen) == 2:
            other.replace({"b": spark.range(2)})
        return read()

    monkeypatch.setattr(store, "_last_switch", slow)
    with pytest.raises(RuntimeError, match="another job"):
        store.replace({"a": spark.range(1)})
    assert store.read("a").count() == 3 and store.read("b").count() == 2


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_no_table_holds_an_erased_tenant(spark, store, folder, request):
    path = request.getfixturevalue(folder)
    tables = {name: spark.read.parquet(os.path.join(path, f"{name}.parquet")) for name in TENANT_TABLES}
    closed = tables["tenants"].where("NOT is_active").select("client_id").limit(40).cache()
    first = {r["table_name"]: r for r in governance_jobs.erase(store, tables, closed).collect()}
    assert first["tenants"]["deleted"] == closed.distinct().count() > 0
    stored = {name: store.read(name) for name in TENANT_TABLES}
    for name, df in stored.items():
        assert df.columns == tables[name].columns
        assert df.join(closed, "client_id", "left_semi").count() == 0
        assert first[name]["deleted"] + first[name]["kept"] == tables[name].count()
        assert df.count() == first[name]["kept"]
    kept = [c for c, kind in tables["tenants"].dtypes if not kind.startswith("map")]
    assert stored["tenants"].select(kept).exceptAll(tables["tenants"].select(kept)).count() == 0
    second = governance_jobs.erase(store, stored, closed).collect()
    assert {r["deleted"] for r in second} == {0}


def test_usage_counters_are_written_back_once(spark, store):
    tenants = spark.createDataFrame([("a", 7, "x"), ("b", None, None), ("c", None, "z"), ("d", 2, "w")], "client_id string, usage_count int, plan string")
    log = spark.createDataFrame([("a",)] * 9 + [("b",)] + [("A",)] * 3, "client_id string")
    first = {tuple(r) for r in governance_jobs.sync_usage(store, tenants, log).collect()}
    assert first == {("a", 7, 9, 9), ("b", None, 1, 1), ("c", None, 0, None), ("d", 2, 0, 2)}
    stored = store.read("tenants")
    assert {tuple(r) for r in stored.collect()} == {("a", 9, "x"), ("b", 1, None), ("c", None, "z"), ("d", 2, "w")}
    second = governance_jobs.sync_usage(store, stored, log).collect()
    assert all(r["stored_count"] == r["usage_count"] for r in second)
