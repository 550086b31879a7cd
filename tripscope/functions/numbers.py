"""Numeric text handling shared by the CSV and message paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# A JSON-style number or numeric text: also allows an exponent.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def decimal_text_to_double(text: Column) -> Column:
    """The value of decimal text as a double; null when the text is not a plain decimal."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero; null when the result does not fit 32 bits."""
    return F.when(
        (value > F.lit(-2147483649.0)) & (value < F.lit(2147483648.0)), value.cast("int")
    )


def shortest_double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, always with a
    digit after the point (``30.0``), as Python's ``repr`` writes floats.

    Spark's double-to-string cast already yields the shortest round-trip digits;
    its scientific form for very large or small magnitudes is written out by moving
    the point as far as the exponent says.
    """
    text = value.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.rtrim(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), F.lit("0"))
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substr(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substr(digits, exponent + 2)
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    plain = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)
