"""Hard negatives compared with all inner products; the curve's order; bounds from zone maps."""

import itertools
import math

import numpy as np
import pytest

from vigil.llm import hard_negatives as mining
from vigil.llm.hard_negatives import curve_keys, hard_negatives, score_bounds

SCHEMA = "vec_id long, label int, embedding array<float>, score string, block string"


def all_pairs(rows):
    rows = [(v, label, [math.floor(256 * float(np.float32(x))) for x in e]) for v, label, e in rows if label is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    size, wanted = max(len(e) for _, _, e in rows), []
    matrix = np.array([e + [0] * (size - len(e)) for _, _, e in rows])
    for i, (anchor, label, _) in enumerate(rows):
        if anchor % 10:
            continue
        scores = (matrix @ matrix[i]).tolist()
        order = sorted(range(len(rows)), key=lambda k: (-scores[k], rows[k][0]))
        for p in [k for k in order if rows[k][1] == label and k != i][:5]:
            inside = [k for k in order if rows[k][1] != label and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]][:5]
            wanted += [(anchor, rows[p][0], n, rows[k][0], scores[p], scores[k]) for n, k in enumerate(inside, 1)]
    return sorted(wanted)


@pytest.mark.parametrize("spread", [1.0, 0.1])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, spread):
    """Close groups let zone maps rule blocks out; wide ones don't."""
    monkeypatch.setattr(mining, "BLOCK", 16)
    monkeypatch.setattr(mining, "ANCHORS", 7)
    monkeypatch.setattr(mining, "ZONES", 5)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 6] + spread * rng.normal(size=8)).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 3, rows[i][2]) for i in range(0, 40, 2)]  # equal vectors, so equal scores
    rows += [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [None] * 8), (2030, 1, [math.nan] * 8), (2040, 1, [math.inf] * 8), (2050, 9, rows[0][2]), (2060, 1, [3.0]), (2070, 1, [0.0] * 8)]
    found = hard_negatives(spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 2), (5, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = curve_keys(points, bits)
    walk = points[sorted(range(len(points)), key=keys.__getitem__)]
    assert len(set(keys)) == len(points)
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_block():
    rng = np.random.default_rng(1)
    anchors, block = rng.integers(-50, 50, (9, 6)), rng.integers(-50, 50, (30, 6))
    least, greatest = score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (greatest[:, 0] >= scores.max(axis=1)).all()
