"""Form validation as row checks: defaults for untouched fields, limits, violations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A form field: default for an untouched (null) entry, inclusive limits, and an
    optional step counted from ``low``."""

    name: str
    default: int
    low: int
    high: int
    step: int | None = None

    def within(self, value: Column) -> Column:
        ok = value.between(self.low, self.high)
        if self.step:
            ok = ok & (F.pmod(value - F.lit(self.low), F.lit(self.step)) == 0)
        return ok


# Form limits of the student scoring form: every score 0-100, default 50.
STUDENT_FORM = (
    Field("Attendance", 50, 0, 100),
    Field("Assignment_Scores", 50, 0, 100),
    Field("Midterm_Scores", 50, 0, 100),
)

# Form limits of the house pricing form: Size 500-3500 in steps of 50, Bedrooms 1-5,
# Age 0-30; defaults are the lowest values.
HOUSE_FORM = (
    Field("Size", 500, 500, 3500, 50),
    Field("Bedrooms", 1, 1, 5),
    Field("Age", 0, 0, 30),
)


def validate_forms(forms: DataFrame, fields: Sequence[Field], key: str = "form_id") -> DataFrame:
    """One row per form: key, the fields after defaults, valid, violations.

    Repeated submissions are exact copies and count once.
    """
    filled = forms.dropDuplicates([key]).select(
        key, *[F.coalesce(F.col(f.name), F.lit(f.default)).cast("bigint").alias(f.name) for f in fields]
    )
    violations = F.filter(
        F.array(*[F.when(~f.within(F.col(f.name)), F.lit(f.name)) for f in fields]), lambda x: x.isNotNull()
    )
    return filled.withColumn("violations", violations).select(
        key, *[f.name for f in fields], (F.size("violations") == 0).alias("valid"), "violations"
    )
