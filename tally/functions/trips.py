"""Column expressions for trip records: usable birth years, gender codes and start-time parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import strip_whitespace

# Ages are reported as of this year.
AS_OF_YEAR = 2018


def usable_year(birth_year: Column | str = "birth_year") -> Column:
    """The birth year as an int when the trimmed text is a whole number, else NULL."""
    c = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    return strip_whitespace(c).try_cast("int")


def gender_value(gender: Column | str = "gender") -> Column:
    """The gender code read as a number after trimming, so '1', '1.0' and '01' are all 1.0."""
    c = F.col(gender) if isinstance(gender, str) else gender
    text = strip_whitespace(c)
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def gender_code(gender: Column | str = "gender") -> Column:
    """The gender code as an int; NULL when missing, non-numeric or not whole."""
    v = gender_value(gender)
    return F.when(v == F.floor(v), v.try_cast("int"))


def start_day(starttime: Column | str = "starttime") -> Column:
    """Text before the first space (the whole text when there is none)."""
    c = F.col(starttime) if isinstance(starttime, str) else starttime
    return F.substring_index(c, " ", 1)


def start_time_of_day(starttime: Column | str = "starttime") -> Column:
    """Text after the first space, cut before the first '+'; empty when there is no space.
    The offset is dropped, not applied: no time-zone conversion happens."""
    c = F.col(starttime) if isinstance(starttime, str) else starttime
    pos = F.instr(c, " ")
    after = F.when(pos > 0, F.substr(c, pos + 1)).otherwise(F.lit(""))
    return F.substring_index(after, "+", 1)


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))
