"""Normalisation of raw currency code text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_currency_code(text: Column | str) -> Column:
    """Three-character currency code from raw extract text.

    Numeric text (digits once '.' and '-' are removed, and a valid number)
    becomes its integer part toward zero, zero-padded to at least three digits
    with the sign first: 36 -> 036, 840.0 -> 840, -5 -> -05, 1234 -> 1234.
    Other text keeps its first three characters (EURO -> EUR, 1.2.3 -> 1.2).
    Empty text and null give null.
    """
    col = F.col(text) if isinstance(text, str) else text
    numeric = col.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    # The text's own digits, so that no code is rounded or too long for a number type.
    digits = F.regexp_replace(F.regexp_extract(col, r"^-?([0-9]*)", 1), r"^0+(?=[0-9])", "")
    magnitude = F.when(digits == "", "0").otherwise(digits)
    below = col.startswith("-") & (magnitude != "0")
    # lpad would cut longer text, so pad only what is short.
    positive = F.when(F.length(magnitude) < 3, F.lpad(magnitude, 3, "0")).otherwise(magnitude)
    negative = F.concat(
        F.lit("-"), F.when(F.length(magnitude) < 2, F.lpad(magnitude, 2, "0")).otherwise(magnitude)
    )
    padded = F.when(below, negative).otherwise(positive)
    return (
        F.when(col.isNull() | (col == ""), F.lit(None).cast("string"))
        .when(numeric, padded)
        .otherwise(F.substring(col, 1, 3))
    )
