"""Score predicates and derived values.

Two notions of a valid score coexist on purpose. Mean scores and pass rates
use positive scores (0 is dropped, values above 100 are kept); difficulty
ratings and score distributions use the closed range 0 to 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS_MARK = 40.0
# Label cut-offs on the unrounded mean: below 50 is Hard, below 70 is Medium.
DIFFICULTY_CUTOFFS = (50.0, 70.0)
DIFFICULTY_LABELS = ("Hard", "Medium", "Easy")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(score: str | Column = "score") -> Column:
    """Non-NULL and above 0; scores above 100 stay."""
    s = _col(score)
    return s.isNotNull() & (s > 0)


def is_valid(score: str | Column = "score", lo: float = 0.0, hi: float = 100.0) -> Column:
    """Non-NULL and within [lo, hi], both ends included."""
    s = _col(score)
    return s.isNotNull() & s.between(lo, hi)


def is_passing(score: str | Column = "score", pass_mark: float = PASS_MARK) -> Column:
    """A score that counts as a pass: non-NULL and at least the pass mark."""
    s = _col(score)
    return s.isNotNull() & (s >= pass_mark)


def round_half_up(x: str | Column, places: int = 2) -> Column:
    """Round the value's shortest decimal form, halves away from zero."""
    return F.round(_col(x), places)


def difficulty_label(mean: str | Column, cutoffs=DIFFICULTY_CUTOFFS,
                     labels=DIFFICULTY_LABELS) -> Column:
    """Hard / Medium / Easy from an unrounded mean."""
    m = _col(mean)
    low, high = cutoffs
    return (F.when(m < low, F.lit(labels[0]))
            .when(m < high, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def percentage(part: str | Column, whole: str | Column) -> Column:
    """part * 100 / whole as a double; NULL when whole is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def score_band(score: str | Column, width: int = 10, top: float = 100.0) -> Column:
    """Lower bound of the score's band; the top score joins the last band."""
    s = _col(score)
    band = (F.floor(s / width) * width).cast("int")
    return F.when(s >= top, F.lit(int(top) - width)).otherwise(band)
