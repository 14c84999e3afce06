"""Rasch item difficulty by joint maximum likelihood.

Responses are pass (1) or fail (0) of each student's best attempt at each
catalogued assessment. The model is P(pass) = 1 / (1 + exp(-(theta_s - b_a))).

Students and assessments whose remaining responses are all passes or all
fails have no finite estimate; they are removed repeatedly until none is
left. The likelihood is then maximised over every theta and b with the b
averaging 0. The b vector is as small as the catalog; the thetas are as many
as the students and never leave the executors:

* responses are written to the work folder (cutting the lineage) and then
  hash-partitioned by student once, a layout kept for every pass;
* each Newton iteration is one pass: every task solves the thetas of its
  students exactly for the current b (vectorised Newton in numpy) and emits
  its share of the gradient and of the Hessian of the profile likelihood
  in b, as sparse (row, column, value) entries;
* Spark sums the entries per cell; the driver takes a Newton step on b
  (a system the size of the catalog) and broadcasts the new b.

The profile likelihood is concave in b, so Newton converges in a few passes.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.functions.scores import PASS_MARK
from scoremart.operators.catalog import best_valid_scores
from scoremart.operators.joins import broadcast_if_small

_ENTRY_SCHEMA = "row int, col int, value double"


def responses(submissions: DataFrame, catalog: DataFrame,
              pass_mark: float = PASS_MARK) -> DataFrame:
    """One row per (student, catalogued assessment) with a best valid score: y = pass."""
    known = broadcast_if_small(catalog.select("id_assessment").distinct())
    best = best_valid_scores(submissions).where(F.col("best_score").isNotNull())
    return (best.join(known, "id_assessment", "left_semi")
            .select("id_student", "id_assessment",
                    (F.col("best_score") >= pass_mark).cast("int").alias("y")))


def _mixed(df: DataFrame, key: str) -> DataFrame:
    """Keys whose responses include both a pass and a fail."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
            .where((F.col("s") > 0) & (F.col("s") < F.col("n"))).select(key))


def drop_extremes(resp: DataFrame, scratch: str) -> DataFrame:
    """Remove students and assessments with all-equal responses until none remain.

    The responses and each round's survivors are written to ``scratch`` (a
    fresh folder per round), so rounds neither recompute the responses nor
    stack lineage; row counts come from the written files.
    """
    spark = resp.sparkSession
    resp.write.mode("overwrite").parquet(f"{scratch}/round-000")
    current = spark.read.parquet(f"{scratch}/round-000")
    before = current.count()
    for round_no in itertools.count(1):  # ends, as every other round removes rows
        kept = current.join(_mixed(current, "id_student"), "id_student", "left_semi")
        kept = kept.join(broadcast_if_small(_mixed(kept, "id_assessment")), "id_assessment",
                         "left_semi")
        path = f"{scratch}/round-{round_no:03d}"
        kept.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        after = current.count()
        if after == before:
            return current
        before = after


def _solve_thetas(codes: np.ndarray, y: np.ndarray, b_of_row: np.ndarray,
                  n_students: int, iters: int = 100) -> np.ndarray:
    """Per-student theta maximising the likelihood for fixed b (vectorised 1-D Newton)."""
    n = np.bincount(codes, minlength=n_students).astype(float)
    s = np.bincount(codes, weights=y, minlength=n_students)
    frac = np.clip(s / n, 1e-3, 1 - 1e-3)
    mean_b = np.bincount(codes, weights=b_of_row, minlength=n_students) / n
    theta = np.log(frac / (1 - frac)) + mean_b
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(theta[codes] - b_of_row)))
        grad = s - np.bincount(codes, weights=p, minlength=n_students)
        info = np.bincount(codes, weights=p * (1 - p), minlength=n_students)
        step = np.clip(grad / np.maximum(info, 1e-12), -2.0, 2.0)
        theta += step
        if np.max(np.abs(step)) < 1e-12:
            return theta
    if np.max(np.abs(step)) > 1e-6:  # smaller steps are rounding noise
        raise ArithmeticError(f"student abilities did not converge in {iters} steps")
    return theta


def _profile_terms(b_index: dict[int, int], b: np.ndarray):
    """Function for mapInPandas: per partition, gradient and Hessian entries of the profile."""
    def terms(batches):
        frames = [pdf for pdf in batches]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        if pdf.empty:
            return
        codes, _ = pd.factorize(pdf["id_student"], sort=False)
        item = pdf["id_assessment"].map(b_index).to_numpy(dtype=np.int64)
        y = pdf["y"].to_numpy(dtype=float)
        n_students = int(codes.max()) + 1
        theta = _solve_thetas(codes, y, b[item], n_students)
        p = 1.0 / (1.0 + np.exp(-(theta[codes] - b[item])))
        w = p * (1 - p)
        k = len(b)
        grad = np.bincount(item, weights=p - y, minlength=k)
        diag = np.bincount(item, weights=w, minlength=k)
        s = np.bincount(codes, weights=w, minlength=n_students)
        # Correction term: sum over students of w w^T / s, built from all
        # (row, row) pairs of each student at once and folded into k x k.
        order = np.argsort(codes, kind="stable")
        sizes = np.bincount(codes, minlength=n_students)
        starts = np.cumsum(sizes) - sizes
        group_of_pos = codes[order]
        partners = sizes[group_of_pos]
        left = np.repeat(np.arange(len(order)), partners)
        offsets = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        right = starts[group_of_pos[left]] + offsets
        li, ri = order[left], order[right]
        pair_vals = -w[li] * w[ri] / s[codes[li]]
        cells = np.bincount(item[li] * k + item[ri], weights=pair_vals, minlength=k * k)
        nz = np.flatnonzero(cells)
        out_rows = np.concatenate([np.arange(k), np.arange(k), nz // k])
        out_cols = np.concatenate([np.full(k, -1), np.arange(k), nz % k])
        out_vals = np.concatenate([grad, diag, cells[nz]])
        yield pd.DataFrame({"row": out_rows.astype(np.int32), "col": out_cols.astype(np.int32),
                            "value": out_vals})
    return terms


def fit_difficulties(resp: DataFrame, tol: float = 1e-6, max_iter: int = 50) -> dict[int, float]:
    """Joint maximum-likelihood b per assessment (mean 0) over prepared responses.

    Raises ``ArithmeticError`` if the last of ``max_iter`` steps is still above ``tol``.
    """
    stats = (resp.groupBy("id_assessment")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
             .orderBy("id_assessment").collect())
    ids = [int(r["id_assessment"]) for r in stats]
    if not ids:
        return {}
    k = len(ids)
    index = {a: i for i, a in enumerate(ids)}
    # Every student's responses must sit in one task: hash-partition once and
    # keep that layout for all passes (recomputed from the written responses
    # if an executor is lost).
    resp = resp.repartition("id_student").persist(StorageLevel.MEMORY_AND_DISK)
    frac = np.array([min(max(r["s"] / r["n"], 1e-3), 1 - 1e-3) for r in stats])
    b = -np.log(frac / (1 - frac))
    b -= b.mean()
    for _ in range(max_iter):
        entries = (resp.mapInPandas(_profile_terms(index, b), _ENTRY_SCHEMA)
                   .groupBy("row", "col").agg(F.sum("value").alias("value")).collect())
        grad = np.zeros(k)
        neg_hess = np.zeros((k, k))
        for e in entries:
            if e["col"] < 0:
                grad[e["row"]] = e["value"]
            else:
                neg_hess[e["row"], e["col"]] += e["value"]
        # The profile likelihood is flat along b + c; fix that direction.
        system = neg_hess + np.ones((k, k)) / k
        step = np.linalg.solve(system, grad)
        step -= step.mean()
        biggest = np.max(np.abs(step))
        if biggest > 1.0:
            step *= 1.0 / biggest
        b = b + step
        b -= b.mean()
        if biggest < tol:
            break
    else:
        raise ArithmeticError(f"difficulties did not converge in {max_iter} steps")
    resp.unpersist()
    return {a: float(b[i]) for a, i in index.items()}


def item_difficulty(submissions: DataFrame, catalog: DataFrame, scratch: str,
                    pass_mark: float = PASS_MARK) -> DataFrame:
    """Difficulty on the logit scale per assessment that survives the extreme-score removal."""
    spark = submissions.sparkSession
    kept = drop_extremes(responses(submissions, catalog, pass_mark), f"{scratch}/responses")
    difficulty = fit_difficulties(kept)
    counts = kept.groupBy("id_assessment").agg(F.count(F.lit(1)).alias("responses"),
                                               F.sum("y").cast("long").alias("passes"))
    b = spark.createDataFrame(list(difficulty.items()), "id_assessment long, difficulty double")
    return counts.join(broadcast_if_small(b), "id_assessment")
