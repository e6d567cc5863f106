"""Columns that a new day's dumps add, remove, move or retype.

A dump is read by its own header, without a declared schema, and its types are
inferred from its values. So a column that the catalogue does not know yet is
seen before a load drops it, and one that changed its type before a load turns
its values to NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.cleaning import inferred_type, type_evidence
from reelhouse.sources import dumps, specs


def header_profile(dump: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, position (from 1) and type of each column of a
    dump read by its header. Repeated header lines are left out; a field that
    is the NULL marker or empty says nothing about the type.

    All columns are counted side by side in one aggregate, so the dump is read
    once and each task sends on a single row."""
    quoted = [F.col(f"`{c.replace('`', '``')}`") for c in dump.columns]
    body = dump.where(~quoted[0].eqNullSafe(F.lit(dump.columns[0])))
    counts = body.agg(*[type_evidence(c.cast("string")).alias(f"c{i}") for i, c in enumerate(quoted)])

    def described(i: int, name: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
                        inferred_type(F.col(f"c{i}")).alias("type"))

    columns = F.array(*[described(i, name) for i, name in enumerate(dump.columns)])
    return counts.select(F.lit(table_name).alias("table_name"), F.explode(columns).alias("c")).select("table_name", "c.*")


def schema_drift(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column of either side, with its position and type
    on both and what became of it: ``added``, ``removed``, ``moved``,
    ``retyped``, ``moved and retyped`` or ``none``. Names are compared exactly.
    A table that one side lacks has all its columns added or removed."""
    def side(tables: dict[str, DataFrame], name: str) -> DataFrame:
        profiles = reduce(DataFrame.unionByName, [header_profile(dump, table) for table, dump in tables.items()])
        return profiles.select("table_name", "column_name", F.col("position").alias(f"{name}_position"),
                               F.col("type").alias(f"{name}_type"))

    both = side(old, "old").join(side(new, "new"), ["table_name", "column_name"], "full_outer")
    moved = F.col("old_position") != F.col("new_position")
    retyped = F.col("old_type") != F.col("new_type")
    drift = (F.when(F.col("old_position").isNull(), "added").when(F.col("new_position").isNull(), "removed")
             .when(moved & retyped, "moved and retyped").when(moved, "moved").when(retyped, "retyped").otherwise("none"))
    return both.select("table_name", "column_name", "old_position", "new_position", "old_type", "new_type",
                       drift.alias("drift"))


def dump_schema_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drift from the older to the newer dumps kept in one snapshot folder."""
    def side(suffix: str) -> dict[str, DataFrame]:
        return {s.name: dumps.read_by_header(spark, raw_dir, f"{s.name}{suffix}") for s in specs.CATALOGUE}

    return schema_drift(side("_raw"), side("_next"))
