"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(s: str | Column) -> Column:
    """Keep only the ASCII digits of ``s`` and read them as an int.

    Signs, separators and decimal points are removed too, so ``' 1,00,000 '`` is
    100000 and ``'-12.50'`` is 1250.  NULL when no digit is left or the number
    does not fit in an int.
    """
    digits = F.regexp_replace(_col(s), "[^0-9]", "")
    # Leading zeros are dropped before the length check so that the cast can never overflow.
    trimmed = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    fits = (F.length(trimmed) < 10) | ((F.length(trimmed) == 10) & (trimmed <= F.lit(str(_INT_MAX))))
    return F.when((F.length(trimmed) > 0) & fits, trimmed.try_cast("int"))


def field(parts: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array, NULL past its end."""
    return F.get(parts, i)


def label(*parts: str | Column, sep: str = "-") -> Column:
    """Join parts with ``sep``; a missing part counts as empty text, so the separator stays."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit("")) for p in parts])


# Unicode white space: tab, line feed, vertical tab, form feed, carriage return, file/group/record/unit
# separators, space, next line, no-break space, Ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_space(s: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(_col(s), STRIP_PATTERN, "")


def contains_token(s: str | Column, token: str) -> Column:
    """Case-sensitive substring test."""
    return _col(s).contains(token)


def lower_contains(s: str | Column, word: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(_col(s)).contains(word.lower())
