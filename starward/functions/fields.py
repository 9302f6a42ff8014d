"""Expressions over the text fields of the daily drops: splitting, validating and typing.

All of them are native Catalyst expressions (regular expressions run in the JVM), so line parsing
stays inside whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted email addresses: word characters, dots or hyphens; '@'; dotted labels or '[' and three
# numbers; an ending of 2 to 4 ASCII letters or 1 to 3 digits; an optional ']'. \w is a Unicode
# letter, Unicode decimal digit or underscore, and the text must end right after the pattern.
EMAIL_PATTERN = (
    r"^([\p{L}\p{Nd}_.-]+)@((\[[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.)|(([\p{L}\p{Nd}_-]+\.)+))"
    r"([a-zA-Z]{2,4}|[0-9]{1,3})(\]?)\z"
)

# Visit time of day: hour 0-23 in one or two digits, two-digit minutes, optional two-digit seconds.
VISIT_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"

# Visit ids: 1 to 18 ASCII digits, leading zeros allowed.
VISIT_ID_PATTERN = r"^[0-9]{1,18}\z"

# Visit charge: optional minus, optional dollar sign, digits, optional 1 to 4 decimals.
VISIT_CHARGE_PATTERN = r"^-?\$?[0-9]+(\.[0-9]{1,4})?\z"

# One comma-separated field under standard CSV quoting, preceded by its comma (the line gets a
# leading comma, so every match consumes at least one character and empty fields are kept).
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*)?|[^,"][^,]*|)'
_CSV_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def email_ok(email: Column | str) -> Column:
    """True when the whole email text, untrimmed, matches the accepted address pattern; null is false."""
    return F.coalesce(_c(email).rlike(EMAIL_PATTERN), F.lit(False))


def split_plain(line: Column | str) -> Column:
    """Split a line at every comma, with no quoting; trailing empty fields are kept."""
    return F.split(_c(line), ",", -1)


def split_quoted(line: Column | str) -> Column:
    """Split a line into fields under standard CSV quoting.

    A field that starts with a double quote runs to the next lone double quote (``""`` stands for
    one quote) and loses its enclosing quotes; text after the closing quote is kept; an unclosed
    quote runs to the end of the line. Quotes inside an unquoted field are ordinary characters.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        tokens,
        lambda t: F.when(
            t.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(t, _CSV_QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(t, _CSV_QUOTED, 2),
            ),
        ).otherwise(t),
    )


def field_named(values: Column, names: Column, name: str) -> Column:
    """The value whose header name is ``name``; null when the header lacks it."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def visit_time_ok(text: Column | str) -> Column:
    return F.coalesce(F.trim(_c(text)).rlike(VISIT_TIME_PATTERN), F.lit(False))


def visit_id_ok(text: Column | str) -> Column:
    return F.coalesce(F.trim(_c(text)).rlike(VISIT_ID_PATTERN), F.lit(False))


def visit_charge_ok(text: Column | str) -> Column:
    return F.coalesce(F.trim(_c(text)).rlike(VISIT_CHARGE_PATTERN), F.lit(False))


def visit_timestamp(business_date: Column | str, time_text: Column | str) -> Column:
    """Business date plus a valid ``H:mm[:ss]`` time of day."""
    return F.concat(_c(business_date).cast("string"), F.lit(" "), F.trim(_c(time_text))).try_cast("timestamp_ntz")


def id_value(text: Column | str) -> Column:
    """A valid id text as bigint; leading zeros are ignored."""
    return F.trim(_c(text)).try_cast("bigint")


def money_value(text: Column | str) -> Column:
    """A valid charge text as ``decimal(19,4)``, with the dollar sign removed."""
    return F.replace(F.trim(_c(text)), F.lit("$"), F.lit("")).try_cast("decimal(19,4)")
