"""The slope of a least-squares fit with one effect per unit and one per period.

Units can be millions, periods are few (months, say). The mean of each unit is taken
out first, which removes its effect. What is left to solve has one row and column per
period, and Spark sums it up over all units. Units seen in the same periods add the
same to that matrix, so each such set of periods is counted first and expanded once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this share of the squares of x, what the effects leave of x is rounding error.
NOTHING_LEFT = 1e-12


def _solve(sums: pd.DataFrame) -> tuple[int, float | None]:
    """Number of observations and slope from the sums of one group."""
    whole = sums[sums["a"].isna()].iloc[0]
    cells = sums[sums["a"].notna()]
    periods, at = np.unique(np.concatenate([cells["a"], cells["b"]]), return_inverse=True)
    first, second = np.split(at, 2)
    matrix, x, y = np.zeros((len(periods), len(periods))), np.zeros(len(periods)), np.zeros(len(periods))
    np.add.at(matrix, (first, second), cells["weight"].to_numpy())
    np.add.at(x, first, cells["x"].to_numpy())
    np.add.at(y, first, cells["y"].to_numpy())
    effects = np.linalg.pinv(matrix, rcond=1e-10, hermitian=True) @ x
    left = whole["x"] - x @ effects
    slope = (whole["y"] - y @ effects) / left if left > NOTHING_LEFT * whole["weight"] else None
    return int(whole["n"]), slope


def two_way_slope(df: DataFrame, group: str, unit: str, period: str, x: str, y: str) -> DataFrame:
    """Fit y = unit effect + period effect + slope * x in each ``group`` by least squares.

    ``df`` has at most one row per group, unit and period, without NULLs in ``period``, ``x`` and ``y``.
    Returns one row per group (NULL is a group): ``group``, ``n`` (rows fitted) and ``slope``, which is NULL
    where the effects explain all of x, as with a single unit or constant x.
    """
    seen = F.sort_array(F.collect_list(F.struct(F.col(period).alias("p"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))))
    units = df.groupBy(group, unit).agg(
        seen.alias("seen"), F.avg(x).cast("double").alias("mean_x"), F.avg(y).cast("double").alias("mean_y")
    ).checkpoint()
    rows = units.select(group, "mean_x", "mean_y", F.explode("seen").alias("s"))
    dx, dy = F.col("s.x") - F.col("mean_x"), F.col("s.y") - F.col("mean_y")
    count = F.count(F.lit(1))

    def sums(a: Column, b: Column, weight: Column, of_x: Column, of_y: Column, n: Column) -> list[Column]:
        named = {"a": a.cast("string"), "b": b.cast("string"), "weight": weight, "x": of_x, "y": of_y}
        return [F.col(group), *[c.cast("double").alias(k) if k in ("weight", "x", "y") else c.alias(k) for k, c in named.items()], n.cast("long").alias("n")]

    none, zero = F.lit(None), F.lit(0.0)
    whole = rows.groupBy(group).agg(
        F.sum(F.col("s.x") ** 2).alias("w"), F.sum(dx * dx).alias("sx"), F.sum(dx * dy).alias("sy"), count.alias("c")
    )
    single = rows.groupBy(group, F.col("s.p").alias("p")).agg(count.alias("c"), F.sum(dx).alias("sx"), F.sum(dy).alias("sy"))
    together = units.groupBy(group, F.col("seen.p").alias("ps")).agg(count.alias("c"))
    pairs = (
        together.select(group, "ps", (-F.col("c") / F.size("ps")).alias("w"), F.explode("ps").alias("p"))
        .select(group, "w", "p", F.explode("ps").alias("q"))
        .groupBy(group, "p", "q")
        .agg(F.sum("w").alias("w"))
    )
    parts = (
        whole.select(*sums(none, none, F.col("w"), F.col("sx"), F.col("sy"), F.col("c")))
        .unionByName(single.select(*sums(F.col("p"), F.col("p"), F.col("c"), F.col("sx"), F.col("sy"), F.lit(0))))
        .unionByName(pairs.select(*sums(F.col("p"), F.col("q"), F.col("w"), zero, zero, F.lit(0))))
    )

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        n, slope = _solve(part)
        return pd.DataFrame({group: [part[group].iloc[0]], "n": [n], "slope": pd.Series([slope], dtype=object)})

    # A group has as many rows here as there are pairs of periods.
    kind = df.schema[group].dataType.simpleString()
    return parts.groupBy(group).applyInPandas(fit, f"`{group}` {kind}, n long, slope double")
