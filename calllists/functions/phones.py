"""Phone-book predicates and phone string cleaning.

A phone-book row may be dialed when it is not flagged inactive (a NULL flag
means active) and its number is not blank. Trailing spaces are ignored in the
blank test, as the operational database compares strings; leading spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from calllists.rules import MIN_PHONE_DIGITS

PRIMARY = "primary"
SECONDARY = "secondary"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_number(number: Column | str = "number") -> Column:
    """Number is not NULL and not empty once trailing spaces are removed."""
    n = _col(number)
    return n.isNotNull() & (F.rtrim(n) != F.lit(""))


def is_usable_phone(is_inactive: Column | str = "is_inactive", number: Column | str = "number") -> Column:
    """Active (NULL counts as active) and with a non-blank number."""
    return (F.coalesce(_col(is_inactive), F.lit(0)) != F.lit(1)) & has_number(number)


def is_usable_phone_strict(is_inactive: Column | str = "is_inactive", number: Column | str = "number") -> Column:
    """As ``is_usable_phone`` but a NULL inactive flag fails."""
    flag = _col(is_inactive)
    return flag.isNotNull() & (flag != F.lit(1)) & has_number(number)


def phone_class(is_primary: Column | str = "is_primary") -> Column:
    """'primary' for 1, 'secondary' for 0 or NULL, NULL (no class) otherwise."""
    flag = F.coalesce(_col(is_primary), F.lit(0))
    return F.when(flag == 1, F.lit(PRIMARY)).when(flag == 0, F.lit(SECONDARY))


def phone_class_strict(is_primary: Column | str = "is_primary") -> Column:
    """'primary' for exactly 1, 'secondary' for exactly 0; NULL fails."""
    flag = _col(is_primary)
    return F.when(flag == 1, F.lit(PRIMARY)).when(flag == 0, F.lit(SECONDARY))


def class_order(cls: Column | str = "phone_class") -> Column:
    """Sort position of a phone class in a mailing row: primary phones come first."""
    return F.when(_col(cls) == PRIMARY, F.lit(0)).otherwise(F.lit(1))


def compose_phone(area_code: Column | str = "area_code", number: Column | str = "number") -> Column:
    """Area code followed by number; a NULL part counts as empty, nothing is cleaned."""
    return F.concat_ws("", _col(area_code), _col(number))


def clean_phone(phone: Column | str, min_digits: int = MIN_PHONE_DIGITS) -> Column:
    """ASCII digits of ``phone``; '' when NULL or shorter than ``min_digits``."""
    digits = F.regexp_replace(_col(phone), "[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits).otherwise(F.lit(""))
