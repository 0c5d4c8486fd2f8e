"""A many-to-one join that stays eligible for Spark's skew join optimization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, attributes: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``attributes``, which must be unique on ``key``, using null-safe equality.

    AQE broadcasts ``attributes`` if it is small at runtime. Otherwise it splits skewed partitions
    of ``rows`` across tasks, but only if both sides are shuffled exclusively for this join. Plain
    equality would share the shuffle of an upstream or downstream aggregation on the same key,
    leaving a hot key in a single task. Null-safe equality prevents that reuse.
    """
    key_cols = [key] if isinstance(key, str) else key
    aliases = {name: f"_lookup_{name}" for name in key_cols}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(attributes.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
