"""Rasch estimates against a brute-force solver; model quality on held-out students."""

import numpy as np
import pytest

from scoremart import tables
from scoremart.operators import catalog, rasch


def _brute_force(resp):
    """Alternating exact maximisation on the driver, run to tight convergence."""
    si, sid = np.unique(resp[:, 0], return_inverse=True)
    ai, aid = np.unique(resp[:, 1], return_inverse=True)
    y = resp[:, 2].astype(float)
    th, b = np.zeros(len(si)), np.zeros(len(ai))
    for _ in range(20000):
        for _ in range(30):
            p = 1 / (1 + np.exp(-(th[sid] - b[aid])))
            th += np.bincount(sid, y - p, len(si)) / np.bincount(sid, p * (1 - p), len(si))
        p = 1 / (1 + np.exp(-(th[sid] - b[aid])))
        step = np.bincount(aid, p - y, len(ai)) / np.bincount(aid, p * (1 - p), len(ai))
        b += step
        b -= b.mean()
        if np.abs(step).max() < 1e-12:
            break
    return dict(zip(ai.tolist(), b.tolist()))


def test_rasch_matches_brute_force(spark, workdir):
    # Made-up responses: 300 students, 12 assessments, known difficulties.
    rng = np.random.default_rng(7)
    theta = rng.normal(0, 1, 300)
    diff = np.linspace(-1.5, 1.5, 12)
    rows = []
    for s in range(300):
        for a in range(12):
            if rng.random() < 0.8:
                y = rng.random() < 1 / (1 + np.exp(-(theta[s] - diff[a])))
                score = 60.0 if y else 20.0
                rows.append((100 + a, 1000 + s, score))
    # A student who passes everything and an assessment nobody passes.
    rows += [(100 + a, 5000, 90.0) for a in range(12)]
    rows += [(999, 1000 + s, 10.0) for s in range(20)]
    subs = spark.createDataFrame(rows, "id_assessment long, id_student long, score double")
    catalog = spark.createDataFrame([(a,) for a in [*range(100, 112), 999]],
                                    "id_assessment long")
    got = {r.id_assessment: r for r in rasch.item_difficulty(subs, catalog, workdir).collect()}
    assert 999 not in got
    kept = rasch.drop_extremes(rasch.responses(subs, catalog), f"{workdir}/check")
    resp = np.array([(r.id_student, r.id_assessment, r.y) for r in kept.collect()])
    assert 5000 not in set(resp[:, 0])
    expected = _brute_force(resp)
    assert set(got) == set(expected)
    for a, b in expected.items():
        assert abs(got[a].difficulty - b) < 1e-6
    assert abs(sum(r.difficulty for r in got.values())) < 1e-9


@pytest.fixture(scope="module")
def sf001(spark, data_root):
    d = f"{data_root}/sf0.01"
    return (tables.submissions(spark, d), tables.assessments(spark, d),
            tables.enrolments(spark, d))
