"""How long it takes until something happens, when for some it has not happened yet.

Leaving out those who still wait makes waits look short. The Kaplan-Meier estimator
counts them for as long as they have been seen waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(waits: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The share still waiting after each length at which a wait ended.

    ``waits``: ``length`` and ``ended`` (false: still open at that length), and the columns
    ``by`` that separate groups. Returns ``by``, ``length``, ``at_risk`` (waits at least that long), ``events``
    (waits that ended then) and ``survival``.

    Waits are counted by length first. The windows below hold one row per distinct length,
    so lengths should be whole units such as days.
    """
    by = by or []
    lengths = waits.groupBy(*by, "length").agg(F.count(F.lit(1)).alias("leaving"), F.count_if("ended").alias("events"))
    upwards = Window.partitionBy(*by).orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    downwards = Window.partitionBy(*by).orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        lengths.withColumn("at_risk", F.sum("leaving").over(downwards))
        .where("events > 0")
        .withColumn("survival", F.product(1 - F.col("events") / F.col("at_risk")).over(upwards))
        .select(*by, "length", "at_risk", "events", "survival")
    )
