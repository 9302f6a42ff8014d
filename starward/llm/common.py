"""Shared pieces of the corpus jobs: stored intermediate tables and the word rule.

Words are runs of characters other than the six ASCII white-space characters. ``bytes.split()``
and ``bytes.strip()`` follow exactly that rule, so Python helpers work on UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starward.session import stored as stored

#: The ASCII white-space characters that separate words.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(name: str) -> Column:
    """The text column ``name`` as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.encode(F.col(f"`{name}`"), "utf-8"), F.lit(b""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_small(df: DataFrame, small: DataFrame, on: Column, how: str = "inner", most_rows: int = 50_000) -> DataFrame:
    """Join a stored table that is small as a rule: broadcast only if its row count says so."""
    return df.join(F.broadcast(small) if small.count() <= most_rows else small, on, how)


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int, shift: int = 0, out: str = "v") -> DataFrame:
    """The rows whose vector can be used, with ``out``: its entries as whole numbers, ``floor(scale * c) + shift``.

    Left out are null and empty vectors, those with null or non-finite entries, and those of another
    length than the most common one.
    """
    x = F.col(f"`{vector_col}`")
    finite = F.forall(x, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))  # NaN is above infinity
    whole = F.transform(x, lambda c: (F.floor(c.cast("double") * scale) + shift).cast("long"))
    rows = vectors.filter(finite & (F.size(x) > 0)).withColumn(out, whole)
    common = rows.groupBy(F.size(out).alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.filter(F.size(out) == (common["dims"] if common else 0))
