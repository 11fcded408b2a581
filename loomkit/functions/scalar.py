"""Scalar column functions.

Each returns a ``Column`` built from Spark's own expressions, so it stays inside
whole-stage code generation and can be pushed down or folded by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "day_part", "plain_decimal", "parse_log_date", "parse_any_date", "day_of_week",
    "minmax_scale", "minmax_unscale", "sigmoid", "softplus", "classify", "trade_signal",
    "parse_roc_month", "row_mean", "nan_to_null", "safe_div",
]

# A plain decimal: optional sign, digits, then optionally a point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_part(hour: Column | str) -> Column:
    """Hours 6 to 12 give 0, 13 to 17 give 1, anything else (null too) gives 2."""
    h = _c(hour)
    return (F.when(h.between(6, 12), 0).when(h.between(13, 17), 1).otherwise(2)).cast("int")


def nan_to_null(x: Column | str) -> Column:
    x = _c(x)
    return F.when(F.isnan(x), None).otherwise(x)


def plain_decimal(text: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal, else null
    (``X``, ``NaN``, empty, ``/``, ``--`` and unit suffixes all give null)."""
    t = F.trim(_c(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_log_date(text: Column | str) -> Column:
    """Date from log time text ``yyyy/M/d HH:mm``: the part before the first
    space, read as year/month/day."""
    return F.try_to_date(F.substring_index(_c(text), " ", 1), "yyyy/M/d")


def parse_any_date(text: Column | str) -> Column:
    """Date from ``yyyy/M/d``, ``yyyy-MM-dd`` or ``yyyy-MM-dd 00:00:00`` text;
    null when the text fits none of them."""
    t = F.trim(_c(text))
    midnight = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2}) 00:00:00$", 1)
    return (F.when(t.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"), F.try_to_date(t, "yyyy/M/d"))
             .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
             .when(midnight != "", F.try_to_date(midnight, "yyyy-MM-dd")))


def day_of_week(day: Column | str) -> Column:
    """Monday is 0, Sunday is 6."""
    return F.weekday(_c(day)).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def minmax_scale(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``(x - lo) / (hi - lo)``; a zero range gives 0; null stays null."""
    x, lo, hi = _c(x), _c(lo), _c(hi)
    return F.when(x.isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_unscale(s: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``s * (hi - lo) + lo``, the inverse of :func:`minmax_scale`."""
    s, lo, hi = _c(s), _c(lo), _c(hi)
    return s * (hi - lo) + lo


def sigmoid(z: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(z)))


def softplus(z: Column | str) -> Column:
    """``ln(1 + exp(z))`` without overflow."""
    z = _c(z)
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def classify(z: Column | str, threshold: float = 0.7) -> Column:
    """1 when the sigmoid of the logit is strictly above ``threshold``, else 0."""
    return (sigmoid(z) > F.lit(threshold)).cast("int")


def trade_signal(change: Column | str, sell: float = 0.014, buy: float = -0.0115) -> Column:
    """Contrarian signal from a predicted relative change: a rise of at least
    ``sell`` means sell (0), a fall to ``buy`` or below means buy (1), else
    null.  NaN counts as no signal."""
    c = nan_to_null(_c(change))
    return F.when(c >= sell, F.lit(0)).when(c <= buy, F.lit(1)).cast("int")


def parse_roc_month(text: Column | str) -> tuple[Column, Column]:
    """(Gregorian year, month) from Minguo month text such as ``108年 1月``
    (Minguo year + 1911 is the Gregorian year)."""
    t = _c(text)
    year = F.regexp_extract(t, r"(\d+)\s*年", 1).try_cast("int") + F.lit(1911)
    month = F.regexp_extract(t, r"(\d+)\s*月", 1).try_cast("int")
    return year, month


def row_mean(*cols: Column | str) -> Column:
    """Mean across columns skipping nulls and NaN; null when all are missing."""
    vals = F.array_compact(F.array(*[nan_to_null(_c(c)) for c in cols]))
    total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
    return F.try_divide(total, F.size(vals))
