"""Grade rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oenolab.schema import BAD_ANSWER, EXCELLENT, GOOD_ANSWER, INVALID_GRADE, LABEL, POOR


def grade_col(name: str = LABEL) -> Column:
    return F.col(name)


def is_valid_grade(grade: Column | None = None) -> Column:
    """True when a grade is present, not empty and not the invalid ``'1'``.

    Matching is exact: ``' 1'`` and ``'excellent'`` are valid texts.  The
    result is never NULL, so it can be negated safely.
    """
    g = grade_col() if grade is None else grade
    return F.coalesce(g.isNotNull() & (g != F.lit("")) & (g != F.lit(INVALID_GRADE)), F.lit(False))


def is_missing_grade(grade: Column | None = None) -> Column:
    """True for a NULL or empty grade."""
    g = grade_col() if grade is None else grade
    return g.isNull() | (g == F.lit(""))


def is_binary_grade(grade: Column | None = None) -> Column:
    """True when the grade is exactly ``'Excellent'`` or ``'Poor'``."""
    g = grade_col() if grade is None else grade
    return F.coalesce(g.isin(EXCELLENT, POOR), F.lit(False))


def repaired_grade(grade: Column | None = None) -> Column:
    """Rewrite the invalid grade ``'1'`` to ``'Excellent'``; keep all else."""
    g = grade_col() if grade is None else grade
    return F.when(g == F.lit(INVALID_GRADE), F.lit(EXCELLENT)).otherwise(g)


def display_answer(label: Column) -> Column:
    """``'Good'`` for an Excellent prediction, ``'Bad'`` for Poor, else NULL."""
    return F.when(label == F.lit(EXCELLENT), F.lit(GOOD_ANSWER)).when(
        label == F.lit(POOR), F.lit(BAD_ANSWER)
    )


def label_at(labels: Column, index: Column) -> Column:
    """The label at a 0-based index (a prediction), NULL when out of range."""
    return F.get(labels, index.cast("int"))
