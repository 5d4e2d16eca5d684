"""Text rules of link dumps and result files, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's ``str.isspace`` defines it: Java's Unicode White_Space
# class plus the four information separators U+001C to U+001F.
WHITESPACE = r"[\s\x1c-\x1f]"
WHITESPACE_RUN = r"(?U)" + WHITESPACE + "+"

# A decimal number as Python's float() reads it: optional sign, digits with an
# optional point and exponent, underscores only between digits; or inf,
# infinity, nan in any case.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER = (
    r"^[+-]?(?:(?:" + _DIGITS + r")(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:[eE][+-]?" + _DIGITS + r")?$"
    r"|^[+-]?(?i:inf|infinity|nan)$"
)

# An integer argument: optional sign and digits, blanks around allowed.
INTEGER = r"(?U)^" + WHITESPACE + r"*[+-]?[0-9]+" + WHITESPACE + r"*$"

# Host of an IRI token '<scheme://host/...>': text after '://' up to '/' or '>'.
HOST = r"^<[A-Za-z][A-Za-z0-9+.\-]*://([^/>]*)"


def tokens(value: Column, limit: int = -1) -> Column:
    """Split on runs of Unicode whitespace. Leading whitespace gives an empty
    first token and trailing whitespace an empty last one. ``limit`` bounds
    the array when only the first tokens are needed."""
    return F.split(value, WHITESPACE_RUN, limit)


def strip_whitespace(value: Column) -> Column:
    """Remove surrounding Unicode whitespace (``str.strip`` semantics)."""
    return F.regexp_replace(value, r"(?U)^" + WHITESPACE + r"+|" + WHITESPACE + r"+$", "")


def to_number(text: Column) -> Column:
    """The float a text holds, or null when it is not a number."""
    stripped = strip_whitespace(text)
    return F.when(stripped.rlike(NUMBER), F.regexp_replace(stripped, "_", "").try_cast("double"))


def to_integer(text: Column) -> Column:
    """The integer a text holds (sign and digits, blanks around), else null."""
    return F.when(text.rlike(INTEGER), F.trim(strip_whitespace(text)).try_cast("int"))


def host(token: Column) -> Column:
    """Lower-cased host of an IRI token, null for any other token."""
    is_iri = token.rlike(HOST) & token.endswith(">")
    return F.when(is_iri, F.lower(F.regexp_extract(token, HOST, 1)))
