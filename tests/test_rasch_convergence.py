"""Item difficulties: long chains of removals are followed to their end, and a poor fit is an error."""

import os
import random

import pytest

from scoremart.operators import rasch

SCHEMA = "id_student long, id_assessment long, y int"


def test_removals_go_on_until_none_is_left(spark, workdir):
    # Each removed student leaves an assessment with equal results, which leaves the next student with one.
    chain = [(s, a, int(a == s)) for s in range(1, 7) for a in (s, s + 1)]
    assert rasch.drop_extremes(spark.createDataFrame(chain, SCHEMA), os.path.join(workdir, "chain")).isEmpty()


def test_a_fit_that_does_not_converge_is_an_error(spark):
    rng = random.Random(1)
    rows = spark.createDataFrame([(s, a, int(rng.random() * 6 > a + s % 3)) for s in range(60) for a in range(4)], SCHEMA)
    mixed = rows.join(rasch._mixed(rows, "id_student"), "id_student", "left_semi")
    assert abs(sum(rasch.fit_difficulties(mixed).values())) < 1e-9
    with pytest.raises(ArithmeticError, match="did not converge"):
        rasch.fit_difficulties(mixed, max_iter=1)
