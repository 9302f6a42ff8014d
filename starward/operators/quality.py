"""Constraint checks that Parquet does not enforce: foreign keys, primary keys, not-null columns.

Each check returns the offending rows (or counts) as a DataFrame so that a load can report them
before it writes, instead of failing half way.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphans(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    condition: Column | None = None,
) -> DataFrame:
    """Child rows whose non-null ``child_key`` has no parent row; null keys pass.

    A left anti join: the parent side is reduced to its distinct keys first, and when it is small
    the planner broadcasts it, so a skewed child key never gathers in one task.
    """
    live = child.filter(F.col(child_key).isNotNull())
    if condition is None:
        parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
        return live.join(parents, live[child_key] == parents["_parent_key"], "left_anti")
    return live.join(parent, (live[child_key] == parent[parent_key]) & condition, "left_anti")


def reference_orphans(
    child: DataFrame,
    child_id: str,
    references: Sequence[tuple[str, str, DataFrame, str]],
) -> DataFrame:
    """One row per child row and reference whose id has no parent.

    ``references`` lists ``(reference name, child column, parent frame, parent column)``. The child
    is read once and joined with each parent's distinct ids; small parents are broadcast, so a
    frequent id never gathers in one task. Null ids pass.
    Columns: ``child_id``, ``reference``, ``missing_id``.
    """
    rows = child.select(child_id, *[F.col(col).cast("bigint").alias(f"_id{i}") for i, (_, col, _, _) in enumerate(references)])
    missing = []
    for i, (name, _, parent, parent_col) in enumerate(references):
        known = parent.select(F.col(parent_col).cast("bigint").alias(f"_known{i}")).distinct()
        rows = rows.join(known, F.col(f"_id{i}") == F.col(f"_known{i}"), "left")
        lost = F.col(f"_id{i}").isNotNull() & F.col(f"_known{i}").isNull()
        missing.append(F.when(lost, F.struct(F.lit(name).alias("reference"), F.col(f"_id{i}").alias("missing_id"))))
    return rows.select(child_id, F.explode(F.array_compact(F.array(*missing))).alias("_r")).select(child_id, "_r.reference", "_r.missing_id")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Keys that occur in more than one row, with their row count (partial aggregation first)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def null_counts(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    column_name: str = "column_name",
) -> DataFrame:
    """Per group and listed column, how many rows are null, with the group's row count.

    One aggregation with a ``count_if`` per column, then unpivoted, so zero counts appear too.
    """
    agg = df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns],
    )
    stacked = F.array(*[F.struct(F.lit(c).alias(column_name), F.col(f"_n_{c}").alias("nulls")) for c in columns])
    return agg.select(*group_by, "rows", F.explode(stacked).alias("_c")).select(
        *group_by, F.col(f"_c.{column_name}"), F.col("_c.nulls"), "rows"
    )


def split_valid(df: DataFrame, ok: Column) -> tuple[DataFrame, DataFrame]:
    """Route every row, unchanged, to exactly one of (valid, invalid); a null flag is invalid."""
    flag = F.coalesce(ok, F.lit(False))
    return df.filter(flag), df.filter(~flag)


def dependency_profile(df: DataFrame, group_by: str, columns: Sequence[str]) -> DataFrame:
    """How far each column decides each other one, per ``group_by`` value and ordered pair of ``columns``.

    ``rows`` hold both values; ``repeated`` of them share their decider value with another row;
    ``contradictions`` is the fewest rows to remove so that equal decider values always go with
    equal dependent ones: all but the most frequent partner of each value. Pairs of values are
    counted once and serve both directions, so a value that a third of all rows hold is combined
    before it travels. Values are compared exactly, as text.
    """
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y")) for a, b in combinations(columns, 2)]
    met = df.select(group_by, F.explode(F.array(*pairs)).alias("p")).filter("p.x IS NOT NULL AND p.y IS NOT NULL")
    together = met.groupBy(group_by, "p").agg(F.count(F.lit(1)).alias("n"))
    ways = F.array(*[F.struct(F.col(f"p.{a}").alias("decider"), F.col(f"p.{b}").alias("dependent"), F.col(f"p.{x}").alias("value")) for a, b, x in ("abx", "bay")])
    values = together.select(group_by, "n", F.explode(ways).alias("w")).groupBy(group_by, "w").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    found = values.groupBy(group_by, "w.decider", "w.dependent").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated"), F.sum(F.col("n") - F.col("most")).alias("contradictions")
    )
    names = F.array(*[F.struct(F.lit(a).alias("decider"), F.lit(b).alias("dependent")) for a in columns for b in columns if a != b])
    asked = df.select(group_by).distinct().select(group_by, F.explode(names).alias("w")).select(group_by, "w.*")
    return asked.join(found, [group_by, "decider", "dependent"], "left").fillna(0, ["rows", "repeated", "contradictions"])
