"""State-level coverage: 2008-2018 change, map values, convergence, regions.

Each analysis aggregates the person rows to (state, year) cells first, so the
data that is windowed, joined to the state lookup or fitted has one row per
cell, whatever the number of persons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions import ratio
from panelcraft.operators.joins import sized_join
from panelcraft.operators.regression import (
    grouped_trend,
    grouped_trend_band,
    linear_trend,
    trend_band,
)
from panelcraft.plans import codes


def state_year_coverage_counts(persons: DataFrame) -> DataFrame:
    """Rows per (statefip, year, raw hcovany), NULLs as their own groups."""
    return persons.groupBy("statefip", "year", "hcovany").agg(
        F.count(F.lit(1)).alias("n")
    )


def state_coverage_change(
    persons: DataFrame, start_year: int = codes.START_YEAR, end_year: int = codes.END_YEAR
) -> DataFrame:
    """Percent insured per state in the start and end years, with the state's
    end-minus-start change on both rows.

    A cell exists only with at least one insured row; states without an
    end-year cell are dropped, and a missing start-year cell gives a NULL
    change.  The year filter reaches the Parquet scan.
    """
    cells = (
        persons.where(F.col("year").isin(start_year, end_year))
        .groupBy("statefip", "year")
        .agg(
            F.count(F.lit(1)).alias("tot_n"),
            F.count_if(F.col("hcovany") == codes.INSURED).alias("sub_n"),
        )
        .where(F.col("sub_n") > 0)
        .select(
            F.col("statefip").alias("fips"),
            "year",
            (ratio(F.col("sub_n"), F.col("tot_n")) * 100.0).alias("pct_tot"),
        )
    )
    w = Window.partitionBy("fips")
    at_end = F.max(F.when(F.col("year") == end_year, F.col("pct_tot"))).over(w)
    at_start = F.max(F.when(F.col("year") == start_year, F.col("pct_tot"))).over(w)
    has_end = F.max((F.col("year") == end_year).cast("int")).over(w)
    return (
        cells.select("fips", "year", "pct_tot", (at_end - at_start).alias("pct_diff"),
                     has_end.alias("has_end"))
        .where(F.col("has_end") == 1)
        .drop("has_end")
    )


def state_map_values(
    change: DataFrame, start_year: int = codes.START_YEAR, end_year: int = codes.END_YEAR
) -> DataFrame:
    """One row per state of ``state_coverage_change``: start, end and change."""
    return change.groupBy("fips").agg(
        F.max(F.when(F.col("year") == start_year, F.col("pct_tot"))).alias("pct_start"),
        F.max(F.when(F.col("year") == end_year, F.col("pct_tot"))).alias("pct_end"),
        F.max("pct_diff").alias("pct_diff"),
    )


def convergence_points(
    change: DataFrame, start_year: int = codes.START_YEAR
) -> DataFrame:
    """One point per state: x = start-year percent insured, y = its change."""
    return change.where(F.col("year") == start_year).select(
        F.col("pct_tot").alias("x"), F.col("pct_diff").alias("y")
    )


def state_convergence(change: DataFrame) -> DataFrame:
    """Least-squares line of the change on the start level, one point per state."""
    return linear_trend(convergence_points(change), "x", "y")


def convergence_band(spark: SparkSession, change: DataFrame, points: int = 80) -> DataFrame:
    """Fitted convergence line with its 95% band for the mean."""
    return trend_band(spark, convergence_points(change), "x", "y", points=points)


def coverage_by_region_year(
    persons: DataFrame, state_codes: DataFrame, years: list[int] | None = None
) -> DataFrame:
    """Percent insured per census region and year (only ``years`` when given;
    that filter reaches the Parquet scan).

    Persons are counted per (statefip, year) first; only those cell counts
    meet the state lookup, in an inner join that leaves out NULL and unknown
    codes.
    """
    if years is not None:
        persons = persons.where(F.col("year").isin(*years))
    cells = persons.groupBy("statefip", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("hcovany") == codes.INSURED).alias("n_insured"),
    )
    regions = state_codes.select("statefip", "census_region")
    joined = sized_join(cells, regions, "statefip", "inner")
    agg = joined.groupBy("census_region", "year").agg(
        F.sum("n").alias("n"), F.sum("n_insured").alias("n_insured")
    )
    return agg.where(F.col("n") > 0).select(
        "census_region",
        "year",
        "n",
        "n_insured",
        (ratio(F.col("n_insured"), F.col("n")) * 100.0).alias("pct_insured"),
    )


def unknown_state_codes(persons: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Rows per (statefip, year) whose code is NULL or missing from the lookup."""
    cells = persons.groupBy("statefip", "year").agg(F.count(F.lit(1)).alias("n"))
    known = state_codes.select("statefip").distinct()
    return sized_join(cells, known, "statefip", "left_anti")


def trim_text(column: str):
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def labelled_state_map(map_values: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Map values with the state's abbreviation and trimmed name; NULL labels
    where the code is NULL or unknown."""
    labels = state_codes.select(
        F.col("statefip").alias("fips"),
        "state_abbr",
        trim_text("state_name").alias("state_name"),
    )
    joined = sized_join(map_values, labels, "fips", "left")
    return joined.select(
        "fips", "state_abbr", "state_name", "pct_start", "pct_end", "pct_diff"
    )


def weighted_coverage_by_state_year(persons: DataFrame) -> DataFrame:
    """Person-weighted percent insured per (statefip, year).

    Rows without a weight are left out of both sums; ``n_weighted`` counts
    the rows used.  Beside it, the unweighted percent over the same rows
    shows how much the sample design moves the estimate.
    """
    weighted = F.col("perwt").isNotNull()
    ins = F.col("hcovany") == codes.INSURED
    agg = persons.where(weighted).groupBy("statefip", "year").agg(
        F.count(F.lit(1)).alias("n_weighted"),
        F.sum("perwt").alias("weight_total"),
        F.sum(F.when(ins, F.col("perwt")).otherwise(F.lit(0.0))).alias("weight_insured"),
        F.count_if(ins).alias("n_insured"),
    )
    return agg.select(
        "statefip",
        "year",
        "n_weighted",
        (ratio(F.col("weight_insured"), F.col("weight_total")) * 100.0).alias(
            "pct_insured_weighted"
        ),
        (ratio(F.col("n_insured"), F.col("n_weighted")) * 100.0).alias("pct_insured"),
    )


def age_band() -> Column:
    """Age band label from ``codes.AGE_BANDS``; NULL for a NULL age."""
    age = F.col("age")
    result = F.lit(None).cast("string")
    for label, low, high in reversed(codes.AGE_BANDS):
        test = age >= low if high is None else age.between(low, high)
        result = F.when(test, F.lit(label)).otherwise(result)
    return F.when(age.isNotNull(), result)


def coverage_by_state_age_band(persons: DataFrame) -> DataFrame:
    """Percent insured per (statefip, year, age band), every person row
    counted; NULL coverage rows count in ``n`` only."""
    ins = F.col("hcovany") == codes.INSURED
    agg = persons.groupBy("statefip", "year", age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ins).alias("n_insured")
    )
    return agg.select(
        "statefip",
        "year",
        "age_band",
        "n",
        "n_insured",
        (ratio(F.col("n_insured"), F.col("n")) * 100.0).alias("pct_insured"),
    )


def _state_year_percent(persons: DataFrame) -> DataFrame:
    """``fips, year, pct_tot``: percent insured per state and year, for the
    cells with an insured person."""
    return (
        persons.groupBy("statefip", "year")
        .agg(
            F.count(F.lit(1)).alias("tot_n"),
            F.count_if(F.col("hcovany") == codes.INSURED).alias("sub_n"),
        )
        .where(F.col("sub_n") > 0)
        .select(
            F.col("statefip").alias("fips"),
            "year",
            (ratio(F.col("sub_n"), F.col("tot_n")) * 100.0).alias("pct_tot"),
        )
    )


def state_coverage_trend(persons: DataFrame) -> DataFrame:
    """Per state: the least-squares yearly trend of percent insured over every
    survey year with an insured person, in percentage points per year, with
    its standard error, the number of years and the first and last year.

    Where the maps compare two years, the trend uses them all.  The persons
    are reduced to one row per (state, year) before the per-state fit.
    """
    trend = grouped_trend(_state_year_percent(persons), ["fips"], "year", "pct_tot")
    return trend.select(
        "fips",
        F.col("n").alias("n_years"),
        "first_year",
        "last_year",
        F.col("slope").alias("pct_points_per_year"),
        "slope_std_error",
    )


def state_program_overlap(persons: DataFrame) -> DataFrame:
    """Per state and year with insured persons: the insured, those reporting
    both Medicaid and Medicare, and their percent of the insured, to see
    where dual coverage concentrates.  One aggregate over the person rows."""
    insured = F.col("hcovany") == codes.INSURED
    both = (
        insured
        & (F.col("hinscaid") == codes.HAS_PROGRAM)
        & (F.col("hinscare") == codes.HAS_PROGRAM)
    )
    agg = persons.groupBy("statefip", "year").agg(
        F.count_if(insured).alias("n_insured"), F.count_if(both).alias("n_both")
    )
    return agg.where(F.col("n_insured") > 0).select(
        F.col("statefip").alias("fips"),
        "year",
        "n_insured",
        "n_both",
        (ratio(F.col("n_both"), F.col("n_insured")) * 100.0).alias("pct_both"),
    )


def region_coverage_change(
    persons: DataFrame,
    state_codes: DataFrame,
    start_year: int = codes.START_YEAR,
    end_year: int = codes.END_YEAR,
) -> DataFrame:
    """One row per census region: percent insured in the start and end years
    and the change between them (NULL when either year has no persons), the
    regional counterpart of the state maps."""
    by_year = coverage_by_region_year(persons, state_codes, [start_year, end_year])

    def at(year):
        return F.max(F.when(F.col("year") == year, F.col("pct_insured")))

    agg = by_year.groupBy("census_region").agg(
        at(start_year).alias("pct_start"), at(end_year).alias("pct_end")
    )
    return agg.select(
        "census_region",
        "pct_start",
        "pct_end",
        (F.col("pct_end") - F.col("pct_start")).alias("pct_diff"),
    )


def coverage_gap_by_race_state(persons: DataFrame) -> DataFrame:
    """Per state and year: percent insured among persons coded white and
    among persons with another race code, and the white-minus-other gap.
    Persons with no race code are in neither group; a group with no persons
    has a NULL percent and the gap is then NULL."""
    white = F.col("race") == codes.WHITE
    other = F.col("race") != codes.WHITE
    insured = F.col("hcovany") == codes.INSURED
    agg = persons.groupBy("statefip", "year").agg(
        F.count_if(white).alias("n_white"),
        F.count_if(white & insured).alias("n_white_insured"),
        F.count_if(other).alias("n_other"),
        F.count_if(other & insured).alias("n_other_insured"),
    )
    pct_white = ratio(F.col("n_white_insured"), F.col("n_white")) * 100.0
    pct_other = ratio(F.col("n_other_insured"), F.col("n_other")) * 100.0
    return agg.select(
        F.col("statefip").alias("fips"),
        "year",
        "n_white",
        "n_other",
        pct_white.alias("pct_white_insured"),
        pct_other.alias("pct_other_insured"),
        (pct_white - pct_other).alias("gap"),
    )


def state_trend_band(persons: DataFrame, level: float = 0.95) -> DataFrame:
    """Per state and survey year with an insured person: percent insured,
    the state's fitted yearly trend there and its confidence band for the
    mean (95% by default), the per-state counterpart of the national
    convergence band."""
    band = grouped_trend_band(_state_year_percent(persons), ["fips"], "year", "pct_tot", level)
    return band.select(
        "fips", "year", "pct_tot", F.col("fit").alias("fitted"), "lower", "upper"
    )


def state_trend_outliers(persons: DataFrame, level: float = 0.95) -> DataFrame:
    """State-years whose percent insured lies outside their state's
    prediction band (95% by default): cells worth checking in the extract.
    The band comes from the trend of the state's other years, of which it
    needs three.  ``residual`` is percent minus that trend."""
    band = grouped_trend_band(
        _state_year_percent(persons), ["fips"], "year", "pct_tot", level, leave_out=True
    )
    outside = (F.col("pct_tot") < F.col("lower")) | (F.col("pct_tot") > F.col("upper"))
    return band.where(outside).select(
        "fips",
        "year",
        "pct_tot",
        F.col("fit").alias("fitted"),
        (F.col("pct_tot") - F.col("fit")).alias("residual"),
        "lower",
        "upper",
    )
