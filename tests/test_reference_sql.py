"""Every job that has reference SQL must equal it on the small tables and the odd ones."""

import importlib

import pytest

from oracle import compare, duck

FAMILIES = ("log", "screening", "performance", "fairness", "governance", "compliance", "drift", "stream")


def _pairs():
    out = []
    for fam in FAMILIES:
        jobs = importlib.import_module(f"vigil.plans.{fam}_jobs")
        sqls = importlib.import_module(f"vigil.plans.{fam}_sql")
        for attr in sorted(dir(sqls)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    out.append((fam, name, attr))
    return out


PAIRS = _pairs()


def test_every_family_has_reference_sql():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("fam,name,attr", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_reference_sql_small(spark, small_dir, fam, name, attr):
    jobs = importlib.import_module(f"vigil.plans.{fam}_jobs")
    sql = getattr(importlib.import_module(f"vigil.plans.{fam}_sql"), attr)
    ok, msg = compare(getattr(jobs, name)(spark, small_dir), duck(small_dir), sql)
    assert ok, msg


@pytest.mark.parametrize("fam,name,attr", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_reference_sql_odd(spark, odd_dir, fam, name, attr):
    jobs = importlib.import_module(f"vigil.plans.{fam}_jobs")
    sql = getattr(importlib.import_module(f"vigil.plans.{fam}_sql"), attr)
    ok, msg = compare(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), sql)
    assert ok, msg


def test_ks_statistic_matches_sql(spark, small_dir):
    from vigil.plans import drift_jobs, drift_sql

    df = drift_jobs.ks_two_sample(spark, small_dir).select("feature", "n", "m", "statistic")
    ok, msg = compare(df, duck(small_dir), drift_sql.KS_STATISTIC_SQL)
    assert ok, msg
