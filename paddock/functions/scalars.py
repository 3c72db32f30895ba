"""Scalar column functions.

All of these build Catalyst expressions, so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# A number as the feeds deliver it: optional sign, digits, optional fraction.
_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: ColumnLike) -> Column:
    """Remove surrounding white space (space, tab, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_int(c: ColumnLike) -> Column:
    """Text to int under the feeds' lenient rule.

    Surrounding white space is ignored; a signed integer gives itself; a
    decimal number is truncated toward zero ("12.5" -> 12, "-0.5" -> 0);
    anything else ("", "R", "N/A") and values outside the int range give
    NULL, never an error.
    """
    text = trim_space(c)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.rlike("[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(text.rlike(_NUMBER_PATTERN), whole.try_cast("int"))


def strict_date(c: ColumnLike) -> Column:
    """Text to date only in the form yyyy-mm-dd naming a real day, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def race_key(name: ColumnLike, round_: ColumnLike, season: ColumnLike) -> Column:
    """Text race id: each run of spaces in the name becomes one '_', then the
    round and season are appended as delivered. NULL if any part is NULL.

    Only the space character counts; tabs and other white space are kept.
    """
    return F.concat(F.regexp_replace(_col(name), " +", "_"), _col(round_), _col(season))


def full_name(first: ColumnLike, second: ColumnLike) -> Column:
    """``first + ' ' + second``; NULL when either part is NULL (no skipping)."""
    return F.concat(_col(first), F.lit(" "), _col(second))


def position_score(position: ColumnLike) -> Column:
    """Score of a finishing position: 10 for a win down to 1 for tenth."""
    return F.lit(11) - _col(position)


def flag_when(predicate: Column, value: ColumnLike | None = None) -> Column:
    """``value`` (default true) where the predicate holds, else NULL, for
    count and any style aggregates."""
    return F.when(predicate, F.lit(True) if value is None else _col(value))


class StructRef:
    """A named struct column whose fields are reached lazily: ``StructRef("r").Location.lat``.

    Built on attribute access, so modules can name struct aliases at import
    time without an active session.
    """

    def __init__(self, name: str):
        self._name = name

    def __getattr__(self, field: str) -> Column:
        if field.startswith("_"):
            raise AttributeError(field)
        return F.col(self._name)[field]

    def __getitem__(self, field: str) -> Column:
        return F.col(self._name)[field]

    def column(self) -> Column:
        return F.col(self._name)


def round_half_up_ratio(total: ColumnLike, count: ColumnLike, scale: int = 2) -> Column:
    """Exact ``total / count`` rounded half-up (away from zero) to ``scale`` decimals.

    Works on the integer sum and count, so 1999/200 gives 10.0 rather than
    the 9.99 a binary double suggests. NULL when count is 0 or NULL.
    """
    s = _col(total).cast("long")
    n = _col(count).cast("long")
    factor = 10**scale
    numerator = F.abs(s) * F.lit(2 * factor) + n
    denominator = n * F.lit(2)
    # exact integer floor division: subtract the remainder first
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    signed = F.when(s < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed.cast("double") / F.lit(float(factor)))


def lap_time_ms(c: ColumnLike) -> Column:
    """A session or lap time text ``m:ss.fff`` (or ``ss.fff``) in milliseconds;
    NULL for anything else, including ''."""
    text = _col(c)
    pattern = r"^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$"
    minutes = F.coalesce(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("int"), F.lit(0))
    seconds = F.regexp_extract(text, pattern, 2).cast("int")
    millis = F.regexp_extract(text, pattern, 3).cast("int")
    return F.when(text.rlike(pattern), (minutes * 60 + seconds) * 1000 + millis)


def date_parts(c: ColumnLike) -> Column:
    """A date (or yyyy-mm-dd text) as a struct of zero-padded year, month, day text."""
    d = F.to_date(_col(c))
    return F.struct(
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    )
