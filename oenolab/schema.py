"""Column names, grade values and table schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven lab measurements, in the order every table, vector and report uses.
FEATURES: tuple[str, ...] = (
    "fixedacidity",
    "volatileacidity",
    "citricacid",
    "residualsugar",
    "chlorides",
    "freesulfurdioxide",
    "totalsulfurdioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# The grade column and the grade values the lab uses.
LABEL = "quality"
EXCELLENT = "Excellent"
POOR = "Poor"
INVALID_GRADE = "1"

# Answers shown to scoring clients for the two grades.
GOOD_ANSWER = "Good"
BAD_ANSWER = "Bad"

# The twelve column names joined by ';': the header line of a landed file.
HEADER_LINE = ";".join(FEATURES + (LABEL,))

# The four acidity and sugar features of the exploration pair plots.
PAIR_FEATURES: tuple[str, ...] = FEATURES[:4]

LABELLED_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType(), True) for name in FEATURES]
    + [T.StructField(LABEL, T.StringType(), True)]
)

FEATURE_SCHEMA = T.StructType([T.StructField(name, T.DoubleType(), True) for name in FEATURES])
