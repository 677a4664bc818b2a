"""Column expressions for cleaning text, parsing dates, timestamps and money.

All are built-in Spark expressions, so they run inside whole-stage code generation. ANSI mode
stays on: anything that may fail to parse goes through a ``try_*`` function and becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by the "spaces and tabs" trim used for names, cities and codes.
SPACE_AND_TAB = " \t"
# Anything that is not an ASCII letter is dropped before category spellings are matched.
NON_LETTER = r"[^A-Za-z]"
# A leading rupee prefix in any case, with the spaces that follow it.
RUPEE_PREFIX = r"(?i)^Rs\.\s*"
# yyyy-MM-dd HH:mm:ss, whole seconds, as written in the rental files.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove spaces and tabs at both ends."""
    return F.trim(col_of(c), F.lit(SPACE_AND_TAB))


def title_words(c: Column | str) -> Column:
    """Trim spaces and tabs, then upper-case the first character of each space-separated word."""
    return F.initcap(trim_ws(c))


def letters_upper(c: Column | str) -> Column:
    """Keep only ASCII letters, upper-cased: the form category spellings are matched in."""
    return F.upper(F.regexp_replace(col_of(c), NON_LETTER, ""))


def first_match(value: Column, rules: Sequence[tuple[str, str]], default: Column | None = None) -> Column:
    """The label of the first regular expression that matches, else ``default`` (NULL)."""
    expr = default if default is not None else F.lit(None).cast("string")
    for pattern, label in reversed(list(rules)):
        expr = F.when(value.rlike(pattern), F.lit(label)).otherwise(expr)
    return expr


def standardise_category(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Strip non-letters, upper-case, and map through ordered (pattern, label) rules."""
    return first_match(letters_upper(c), rules)


def extract_token(c: Column | str, pattern: str, group: int = 1) -> Column:
    """A regular-expression capture; empty string when nothing matches."""
    return F.regexp_extract(col_of(c), pattern, group)


def parse_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trim, drop a leading 'Rs.' in any case and all commas, then read as a decimal."""
    text = F.regexp_replace(F.regexp_replace(F.trim(col_of(c)), RUPEE_PREFIX, ""), ",", "")
    return text.try_cast(f"decimal({precision},{scale})")


def parse_date(c: Column | str, formats: Sequence[str]) -> Column:
    """The first format that parses wins; impossible dates and other text become NULL."""
    value = col_of(c)
    parsed = [F.try_to_date(value, fmt) for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def parse_timestamp_ntz(c: Column | str) -> Column:
    """Parse trimmed 'yyyy-MM-dd HH:mm:ss' text to a timestamp without time zone.

    Blank, NULL, malformed and impossible values (month 13, hour 25, 30 February) are NULL.
    One pattern test checks the shape; the fields are then fixed-position substrings, and
    ``try_make_timestamp_ntz`` rejects impossible dates. The result does not depend on the
    session time zone.
    """
    text = F.trim(col_of(c))
    parts = [F.substring(text, pos, n).cast("int") for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(text.rlike(TIMESTAMP_TEXT), F.try_make_timestamp_ntz(*parts))


def conform(c: Column | str, kind: T.DataType) -> Column:
    """Text as a value of a type, NULL where it does not convert.

    Dates are yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss; spaces around numbers do not matter, and
    text stays as it is.
    """
    if isinstance(kind, T.StringType):
        return col_of(c)
    if isinstance(kind, T.DateType):
        return parse_date(c, ["yyyy-MM-dd"])
    if isinstance(kind, T.TimestampNTZType):
        return parse_timestamp_ntz(c)
    return F.trim(col_of(c)).try_cast(kind)


def conform_types(text: DataFrame, schema: T.StructType) -> DataFrame:
    """A table of text columns with the columns and types of a schema."""
    return text.select(*[conform(field.name, field.dataType).alias(field.name) for field in schema])


def unconverted_counts(schema: T.StructType) -> list[Column]:
    """Aggregates over the text table, named as its columns: filled values that ``conform`` cannot read."""
    return [F.count_if(~is_blank(field.name) & conform(field.name, field.dataType).isNull()).alias(field.name) for field in schema]


def is_blank(c: Column | str) -> Column:
    """NULL or empty after trimming spaces."""
    value = col_of(c)
    return value.isNull() | (F.trim(value) == "")


def date_key(c: Column | str) -> Column:
    """yyyyMMdd integer key of a date or timestamp without time zone; NULL stays NULL.
    Built from the calendar fields, so no time-zone conversion is involved."""
    v = col_of(c)
    return (F.year(v) * 10000 + F.month(v) * 100 + F.dayofmonth(v)).cast("int")


def month_label(c: Column | str) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(col_of(c), "yyyy-MM")
