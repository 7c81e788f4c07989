"""How far coverage jumps at the age at which Medicare begins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators.versions import latest_by_key
from panelcraft.plans import codes
from panelcraft.plans.quality import VERSION_ORDER
from panelcraft.session import cut_lineage

YOUNGEST, OLDEST = 55, 74
OUTCOMES = ["hcovany", "hinscaid", "hinscare"]


def medicare_age_step(persons: DataFrame) -> DataFrame:
    """Per survey year, the jump at age 65 in percent insured, on Medicaid and on Medicare.

    Current records aged 55 to 74 give one straight line over age below 65 and one from
    65 on; the jump is the gap between them at 65, so gradual drift with age does not
    count.  Both lines, and with them the errors clustered by household, follow from five
    sums per household and side.  Returns ``year, outcome, n, pct_pt_step, std_error``; both
    figures are NULL unless each side has two different ages.  Sizes below 1e-9 are 0.
    """
    needed = persons.select("rec_id", *VERSION_ORDER, "year", "serial", "age", *OUTCOMES)
    members = latest_by_key(needed, "rec_id", VERSION_ORDER).where(F.col("age").between(YOUNGEST, OLDEST))
    x = F.col("age") - codes.SENIOR_AGE
    y = F.when(F.col("code") == codes.HAS_PROGRAM, 1).otherwise(0)
    sums = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    key = ["year", "outcome", "old"]
    households = cut_lineage(
        members.unpivot(["year", "serial", "age"], OUTCOMES, "outcome", "code")
        .where(F.col("code").isin(codes.NO_PROGRAM, codes.HAS_PROGRAM))
        .groupBy("year", "outcome", (x >= 0).alias("old"), "serial")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    )

    n, sx, sy, sxx, sxy = (F.col(f"all_{name}") for name in sums)
    # Whole numbers, so a side with a single age has exactly no spread.
    spread = n * sxx - sx * sx
    sides = (
        households.groupBy(*key)
        .agg(*[F.sum(name).alias(f"all_{name}") for name in sums])
        .withColumn("slope", F.try_divide(n * sxy - sx * sy, spread))
        .withColumn("at_step", F.try_divide(sxx * sy - sx * sxy, spread))
        # A person at x moves the line's height at 65 by (base + tilt * x) times their error.
        .withColumn("base", F.try_divide(sxx, spread))
        .withColumn("tilt", F.try_divide(-sx, spread))
    )
    height, slope = F.col("at_step"), F.col("slope")
    part = F.col("base") * (F.col("y") - height * F.col("n") - slope * F.col("x")) + F.col("tilt") * (
        F.col("xy") - height * F.col("x") - slope * F.col("xx")
    )
    sign = F.when(F.col("old"), 1).otherwise(-1)
    errors = (
        households.join(sides, key)
        .groupBy("year", "outcome", "serial")
        .agg(F.sum(sign * part).alias("part"))
        .groupBy("year", "outcome")
        .agg((100 * F.sqrt(F.sum(F.col("part") ** 2))).alias("error"))
    )
    steps = sides.groupBy("year", "outcome").agg(
        F.sum("all_n").alias("n"), F.count("at_step").alias("lines"), (100 * F.sum(sign * height)).alias("step")
    )

    def figure(name):
        rounded = F.when(F.abs(name) < 1e-9, 0.0).otherwise(F.col(name))
        return F.when(F.col("lines") == 2, rounded)

    return steps.join(errors, ["year", "outcome"]).select(
        "year", "outcome", "n", figure("step").alias("pct_pt_step"), figure("error").alias("std_error")
    )
