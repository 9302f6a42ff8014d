"""Text expressions: combined names and fixed-width cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a null part counts as empty text, so the space stays.

    Plain ``concat`` would give null and ``concat_ws`` would drop the space.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def cut(col: Column | str, width: int) -> Column:
    """Keep the first ``width`` Unicode code points; no trimming, folding or normalisation."""
    col = F.col(col) if isinstance(col, str) else col
    return F.substring(col, 1, width)


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and other blanks stay)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.trim(col)


def strip_bom(col: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, "^﻿", "")
