"""Fixed layouts of the three mart tables and their load rules.

Codes and labels are limited to 10 characters, as in the warehouse DDL.
Student and assessment ids are 64-bit; counts are stored as 32-bit
integers, and a value outside the 32-bit range fails the load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

CODE_MAX_LEN = 10


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class MartSpec:
    """Target table name, stored layout, fields a row must have, and text length limits."""
    table: str
    schema: StructType
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


MEAN_SCORES = MartSpec(
    table="student_mean_scores",
    schema=_schema(("id_student", LongType()), ("code_module", StringType()),
                   ("code_presentation", StringType()), ("mean_score", DoubleType()),
                   ("num_assessments", IntegerType())),
    required=("id_student", "mean_score"),
    max_length={"code_module": CODE_MAX_LEN, "code_presentation": CODE_MAX_LEN},
)

PASS_RATES = MartSpec(
    table="module_pass_rates",
    schema=_schema(("code_module", StringType()), ("code_presentation", StringType()),
                   ("total_students", IntegerType()), ("passed_students", IntegerType()),
                   ("pass_rate", DoubleType())),
    required=("code_module", "pass_rate"),
    max_length={"code_module": CODE_MAX_LEN, "code_presentation": CODE_MAX_LEN},
)

ASSESSMENT_DIFFICULTY = MartSpec(
    table="assessment_difficulty",
    schema=_schema(("id_assessment", LongType()), ("avg_score", DoubleType()),
                   ("score_stddev", DoubleType()), ("num_submissions", IntegerType()),
                   ("difficulty_level", StringType())),
    required=("id_assessment", "avg_score"),
    max_length={"difficulty_level": CODE_MAX_LEN},
)

MARTS = (MEAN_SCORES, PASS_RATES, ASSESSMENT_DIFFICULTY)
