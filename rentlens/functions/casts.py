"""Lenient conversion of dirty values to 32-bit integers.

The raw crawl stores rents as posted text ('1450.75', ' 980 ', '$1,395', '1e4', 'call')
and measures with stray NaN and out-of-range values. A plain cast raises on such values
when ANSI mode is on and silently wraps or zeroes them when it is off. The rule here is
the same in both modes: read the value as a decimal number (surrounding white space
ignored, exponent allowed), truncate toward zero, and give NULL when it is not a number
or falls outside the signed 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal with 11 integer digits holds every value a 32-bit integer can take plus one
# more digit, so anything that overflows it is out of range anyway. A cast rounds to the
# 27 fraction digits, so longer texts are truncated digit by digit.
_TEXT_NUMBER = T.DecimalType(38, 27)


def lenient_int(column: str | Column, data_type: T.DataType) -> Column:
    """Return `column` converted to int under the lenient rule, given its input type.

    Stays a built-in expression (try_cast), so it runs inside whole-stage codegen.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, T.StringType):
        number = c.try_cast(_TEXT_NUMBER)
        # Floor and ceiling are exact, while a cast of so many digits to int may round up.
        whole = F.when(number < 0, F.ceil(number)).otherwise(F.floor(number))
        exact = F.when(F.length(c) > _TEXT_NUMBER.scale, _whole_digits(c)).otherwise(whole.cast("decimal(12,0)"))
        return F.when(number.isNotNull(), exact).try_cast(T.IntegerType())
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # try_cast already maps NaN and infinities to NULL; truncation is toward zero.
        return c.try_cast(T.IntegerType())
    return c.try_cast(T.IntegerType())


def _whole_digits(number: Column) -> Column:
    """The digits before the decimal point of a number written out, once its exponent has moved the point."""
    mantissa = F.regexp_extract(number, r"[0-9.]+", 0)
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    leading = F.ltrim(digits, F.lit("0"))
    point = F.length(F.substring_index(mantissa, ".", 1)) + exponent - (F.length(digits) - F.length(leading))
    whole = F.when((point > 0) & (leading != ""), F.left(F.rpad(leading, F.least(point, F.lit(12)), F.lit("0")), F.least(point, F.lit(12))))
    sign = F.when(number.rlike(r"^[^0-9.]*-"), -1).otherwise(1)
    return F.coalesce(whole.try_cast("decimal(12,0)"), F.lit(0)) * sign
