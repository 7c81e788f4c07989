"""Coverage that a model of the years before the reforms expects in later years."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions import indicator
from panelcraft.operators.logistic import ridge_logistic
from panelcraft.plans import codes
from panelcraft.session import cut_lineage
from panelcraft.sources.store import write_table

COEFFICIENTS = "expected_coverage_coefficients"
RESULT_SCHEMA = "statefip int, year int, n long, pct_actual double, pct_expected double, pct_gap double"


def person_patterns(persons: DataFrame) -> DataFrame:
    """Persons and insured persons per state, year and combination of traits.

    Persons with a missing trait, state or coverage code are left out.  There are at
    most 128 combinations in a state and year, however many persons.
    """
    age = F.col("age")
    traits = {
        "male": F.col("sex") == codes.MALE,
        "white": F.col("race") == codes.WHITE,
        "married": F.col("marst") < codes.MARRIED_BELOW,
        "college": F.col("educ") == codes.COLLEGE_FOUR_YEARS,
        "young_adult": (age >= 19) & (age < 26),
        "senior": age >= codes.SENIOR_AGE,
        "low_income": F.col("inctot") < codes.LOW_INCOME_BELOW,
    }
    known = persons.where(F.col("hcovany").isin(codes.UNINSURED, codes.INSURED)).dropna(
        subset=["statefip", "sex", "race", "marst", "educ", "age", "inctot"]
    )
    return (
        known.select("statefip", "year", "hcovany", *[indicator(test).alias(name) for name, test in traits.items()])
        .groupBy("statefip", "year", *traits)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("hcovany") == codes.INSURED).alias("hits"))
    )


def expected_coverage_after_2010(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Percent insured of each later state-year beside what its people's traits predict.

    The chance of being insured is fitted on the years to 2010, on seven traits and
    the state; the coefficients are stored under ``folder``.  A positive gap means
    more coverage than the same people would have had before.  There is no row if the
    fitted years lack insured or uninsured persons.
    """
    patterns = cut_lineage(person_patterns(persons))
    traits = [c for c in patterns.columns if c not in ("statefip", "year", "n", "hits")]
    early = patterns.where(F.col("year") <= codes.REFORM_AFTER_YEAR)
    counts = early.groupBy("statefip", *traits).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    fit = ridge_logistic(cut_lineage(counts), traits, "statefip")
    if fit is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    write_table(fit.coefficients().coalesce(1), os.path.join(folder, COEFFICIENTS))
    later = fit.with_chance(patterns.where(F.col("year") > codes.REFORM_AFTER_YEAR))
    cells = later.groupBy("statefip", "year").agg(
        F.sum("n").alias("n"),
        (100.0 * F.sum("hits") / F.sum("n")).alias("pct_actual"),
        (100.0 * F.sum(F.col("n") * F.col("chance")) / F.sum("n")).alias("pct_expected"),
    )
    return cells.withColumn("pct_gap", F.col("pct_actual") - F.col("pct_expected"))
