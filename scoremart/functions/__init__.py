"""Column expressions shared by the jobs; all are built-in Spark functions."""

from scoremart.functions.scores import (
    difficulty_label, is_passing, is_positive, is_valid, percentage, round_half_up, score_band,
)
from scoremart.functions.text import base_name, canonical_code
from scoremart.functions.time import delay_hours, hour_start, utc_date
