"""Column-level frame operations used by the gold loads.

* ``replace_columns``  rewrite named columns in place (order, other columns and
  rows unchanged), in one projection.
* ``derive_column``    add a column computed from another, keeping the source.
* ``select_columns``   keep, order and rename exactly the listed columns; a
  missing column fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_columns(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rewrite existing columns in place; no rule may name a missing column."""
    missing = [c for c in rules if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the frame: {missing}")
    return df.withColumns(dict(rules))


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add (or replace) ``name`` computed from other columns, which are kept."""
    return df.withColumn(name, expr)


def select_columns(df: DataFrame, columns: list[str] | Mapping[str, str]) -> DataFrame:
    """Exactly these columns, in this order; a mapping renames source -> target."""
    pairs = columns.items() if isinstance(columns, Mapping) else [(c, c) for c in columns]
    missing = [s for s, _ in pairs if s not in df.columns]
    if missing:
        raise ValueError(f"columns not in the frame: {missing}")
    return df.select(*[F.col(f"`{s}`").alias(t) for s, t in pairs])
