"""How the coverage of young adults moved against that of slightly older adults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.plans import codes
from panelcraft.session import cut_lineage

YOUNGEST, YOUNG_BELOW, OLDEST = 19, 26, 34
BASE_YEAR = 2010


def young_adult_event_study(persons: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Yearly effect on coverage of being 19 to 25 rather than 26 to 34.

    Least squares on person rows of 100 if insured, else 0, on being young, being
    young in each year but the base year, and one effect per state and year.  Such an
    effect belongs to one year, so within its year the gap between the age groups is a
    ratio of two sums over states, and the year's estimate is its gap minus that of the
    base year.  Only counts per state, year and age group are needed; they hold the
    whole regression.

    Standard errors are clustered by state: what a state adds to the error of a year's
    gap and of the base year's gap is taken together before it is squared.  Returns
    ``year, n, estimate, std_error``; both figures are NULL where either year lacks a
    state with both age groups, and the error also with a single state.
    """
    age = F.col("age")
    young = age < YOUNG_BELOW
    hit = F.col("hcovany") == codes.INSURED
    counts = (
        persons.where(
            age.between(YOUNGEST, OLDEST)
            & F.col("hcovany").isin(codes.UNINSURED, codes.INSURED)
            & F.col("statefip").isNotNull()
        )
        .groupBy("statefip", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(young).alias("n_young"),
            F.count_if(hit).alias("hits"),
            F.count_if(hit & young).alias("hits_young"),
        )
    )
    # Squares and products of the deviations from the state-year's means.
    cells = cut_lineage(counts).select(
        "statefip",
        "year",
        "n",
        (F.col("n_young") * (F.col("n") - F.col("n_young")) / F.col("n")).alias("xx"),
        (100.0 * (F.col("hits_young") - F.col("n_young") * F.col("hits") / F.col("n"))).alias("xy"),
    )
    year = Window.partitionBy("year")
    gaps = cells.withColumn("all_xx", F.sum("xx").over(year)).withColumn(
        "gap", F.try_divide(F.sum("xy").over(year), F.col("all_xx"))
    )
    # A state's part of the error in its year's gap.
    parts = gaps.withColumn("part", F.try_divide(F.col("xy") - F.col("gap") * F.col("xx"), F.col("all_xx")))
    years = parts.groupBy("year").agg(F.sum("n").alias("n"), F.first("gap").alias("gap"))
    base = F.col("year") == base_year
    base_parts = parts.where(base).select("statefip", F.col("part").alias("base_part"))
    base_part = F.coalesce("base_part", F.lit(0.0))
    squares = (
        parts.where(~base)
        .join(base_parts, "statefip", "left")
        .groupBy("year")
        .agg(F.sum((F.col("part") - base_part) ** 2).alias("squares"), F.sum(base_part**2).alias("met"))
    )
    whole = parts.agg(
        F.count_distinct("statefip").alias("states"),
        F.max(F.when(base, F.col("gap"))).alias("gap"),
        F.sum(F.when(base, F.col("part") ** 2)).alias("squares"),
    ).first()
    estimate = F.col("gap") - F.lit(whole["gap"]).cast("double")
    # States with rows in the base year only have a part of the error too.
    alone = F.greatest(F.lit(whole["squares"]).cast("double") - F.col("met"), F.lit(0.0))
    states = whole["states"]
    factor = F.lit(states / (states - 1) if states > 1 else None).cast("double")
    error = F.when(estimate.isNotNull(), F.sqrt(factor * (F.col("squares") + alone)))
    return years.where(~base).join(squares, "year").select(
        "year", "n", estimate.alias("estimate"), error.alias("std_error")
    )
