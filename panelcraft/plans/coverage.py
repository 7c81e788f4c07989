"""National coverage analyses: counts, shares and changes per survey year.

Every analysis here reads a *coverage cell table* rather than the person rows:
``coverage_cells(persons)`` counts persons once per combination of year, age,
the three coverage codes and a white / non-white flag.  That table's size
depends only on the code domains (at most a few tens of thousands of rows),
never on the number of persons, so one scan with map-side partial
aggregation feeds any number of analyses, and each analysis is a small
aggregate over it.  Counting a cell table is exactly counting person rows:
every person row falls in one cell, NULL codes forming their own cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import classify, indicator, label_codes, ratio, recode
from panelcraft.functions.shares import weighted_count_mean
from panelcraft.operators.series import group_lag, percent_change
from panelcraft.plans import codes

CELL_KEYS = ["year", "age", "hcovany", "hinscaid", "hinscare", "white"]


def coverage_cells(persons: DataFrame) -> DataFrame:
    """Person counts per (year, age, hcovany, hinscaid, hinscare, white).

    ``white`` is true for race 1, false for other codes and NULL for a NULL
    race.  Column ``n`` is the number of person rows, repeats included.
    """
    return persons.groupBy(
        "year",
        "age",
        "hcovany",
        "hinscaid",
        "hinscare",
        (F.col("race") == codes.WHITE).alias("white"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _rows(predicate: Column | None = None) -> Column:
    """Aggregate over cells: number of person rows meeting the predicate."""
    if predicate is None:
        return F.sum("n")
    return F.coalesce(F.sum(F.when(predicate, F.col("n"))), F.lit(0).cast("long"))


def _ins():
    return F.col("hcovany") == codes.INSURED


def _other_only():
    return (
        (F.col("hcovany") == codes.INSURED)
        & (F.col("hinscare") == codes.NO_PROGRAM)
        & (F.col("hinscaid") == codes.NO_PROGRAM)
    )


def other_coverage_flag(persons: DataFrame) -> DataFrame:
    """Every person row plus ``healthcare_other``: 1 for insured persons with
    neither Medicaid nor Medicare, 0 when one of those tests fails, NULL when
    none fails but one is unknown."""
    return persons.withColumn("healthcare_other", indicator(_other_only()))


def sample_size_by_year(cells: DataFrame) -> DataFrame:
    """Sample size and mean age per year; the mean is NULL when an age is."""
    return cells.groupBy("year").agg(
        weighted_count_mean(F.col("age"), F.col("n")).alias("avg_age"),
        _rows().alias("n"),
    )


def coverage_counts(cells: DataFrame) -> DataFrame:
    """Rows per (year, raw hcovany), status recoded after counting: 1 becomes
    '3', other codes '2', NULL stays NULL."""
    counted = cells.groupBy("year", "hcovany").agg(_rows().alias("n"))
    return counted.select(
        "year",
        recode(
            F.col("hcovany"),
            codes.UNINSURED,
            F.lit(codes.FIGURE_UNINSURED),
            F.lit(codes.FIGURE_INSURED),
        ).alias("hcovany"),
        "n",
    )


def coverage_counts_labeled(cells: DataFrame) -> DataFrame:
    """``coverage_counts`` with the figure's display label of each status."""
    counts = coverage_counts(cells)
    label = label_codes(F.col("hcovany"), codes.FIGURE_LABELS)
    return counts.select("year", "hcovany", label.alias("coverage_label"), "n")


def coverage_change(cells: DataFrame) -> DataFrame:
    """Yearly insured / uninsured counts, their share of the year, and the
    change of both from the status's previous year present."""
    counts = coverage_counts(cells)
    status = label_codes(F.col("hcovany"), codes.STATUS_NAMES)
    year_total = F.sum("n").over(Window.partitionBy("year"))
    base = counts.select(
        "year", status.alias("hcovany"), "n", year_total.alias("total_n")
    ).withColumn("pct_of_total", ratio(F.col("n"), F.col("total_n")))
    prev_n = group_lag("n", ["hcovany"], "year")
    prev_share = group_lag("pct_of_total", ["hcovany"], "year")
    return base.select(
        "year",
        "hcovany",
        "n",
        (F.col("n") - prev_n).alias("n_change"),
        percent_change("n", prev_n).alias("pct_n_change"),
        "total_n",
        "pct_of_total",
        (F.col("pct_of_total") - prev_share).alias("pct_of_total_change"),
    )


def _program_share(cells: DataFrame, program: str, count_name: str, share_name: str):
    agg = cells.groupBy("year").agg(
        _rows(_ins()).alias("n"),
        _rows(F.col(program) == codes.HAS_PROGRAM).alias(count_name),
    )
    return agg.where((F.col("n") > 0) & (F.col(count_name) > 0)).select(
        "year",
        "n",
        count_name,
        ratio(F.col(count_name), F.col("n")).alias(share_name),
    )


def medicaid_share(cells: DataFrame) -> DataFrame:
    """Medicaid reporters (whatever their hcovany) over insured rows, per year."""
    return _program_share(cells, "hinscaid", "n_medicaid", "pct_medicaid_hcovany")


def medicare_share(cells: DataFrame) -> DataFrame:
    """Medicare reporters (whatever their hcovany) over insured rows, per year."""
    return _program_share(cells, "hinscare", "n_medicare", "pct_medicare_hcovany")


def other_coverage_counts(cells: DataFrame) -> DataFrame:
    """Rows per (year, healthcare_other flag), NULL flag its own value."""
    return cells.groupBy(
        "year", indicator(_other_only()).alias("healthcare_other")
    ).agg(_rows().alias("n_other"))


def other_share(cells: DataFrame) -> DataFrame:
    """Insured rows with neither program over insured rows, per year."""
    agg = cells.groupBy("year").agg(
        _rows(_ins()).alias("n"), _rows(_other_only()).alias("n_other")
    )
    return agg.where((F.col("n") > 0) & (F.col("n_other") > 0)).select(
        "year", "n", "n_other", ratio(F.col("n_other"), F.col("n")).alias("pct_other_hcovany")
    )


def coverage_composition(cells: DataFrame) -> DataFrame:
    """Medicaid, Medicare and other shares of the insured, for years having all
    three.  People with both programs count in both program shares."""
    agg = cells.groupBy("year").agg(
        _rows(_ins()).alias("n"),
        _rows(F.col("hinscaid") == codes.HAS_PROGRAM).alias("n_medicaid"),
        _rows(F.col("hinscare") == codes.HAS_PROGRAM).alias("n_medicare"),
        _rows(_other_only()).alias("n_other"),
    )
    keep = (
        (F.col("n") > 0)
        & (F.col("n_medicaid") > 0)
        & (F.col("n_medicare") > 0)
        & (F.col("n_other") > 0)
    )
    return agg.where(keep).select(
        "year",
        ratio(F.col("n_medicaid"), F.col("n")).alias("pct_medicaid_hcovany"),
        ratio(F.col("n_medicare"), F.col("n")).alias("pct_medicare_hcovany"),
        ratio(F.col("n_other"), F.col("n")).alias("pct_other_hcovany"),
    )


def _senior():
    return F.col("age") >= codes.SENIOR_AGE


def senior_share(cells: DataFrame) -> DataFrame:
    """Percent of rows aged 65 or more per year (NULL ages in the denominator)."""
    agg = cells.groupBy("year").agg(
        _rows().alias("total"), _rows(_senior()).alias("seniors")
    )
    return agg.where(F.col("seniors") > 0).select(
        "year", (ratio(F.col("seniors"), F.col("total")) * 100.0).alias("pct_over_65")
    )


def senior_coverage(cells: DataFrame) -> DataFrame:
    """Percent insured among rows aged 65 or more, beside the senior share."""
    agg = cells.groupBy("year").agg(
        _rows().alias("total"),
        _rows(_senior()).alias("seniors"),
        _rows(_senior() & _ins()).alias("insured_seniors"),
    )
    return agg.where(F.col("insured_seniors") > 0).select(
        "year",
        (ratio(F.col("insured_seniors"), F.col("seniors")) * 100.0).alias(
            "pct_over_65_insured"
        ),
        (ratio(F.col("seniors"), F.col("total")) * 100.0).alias("pct_over_65"),
    )


def insurance_type() -> Column:
    """Exclusive insurance type: Uninsured unless insured, then Medicaid, then
    Medicare, then Other; an unknown code on the path taken gives NULL."""
    return classify(
        [
            (F.col("hcovany") != codes.INSURED, F.lit("Uninsured")),
            (F.col("hinscaid") == codes.HAS_PROGRAM, F.lit("Medicaid")),
            (F.col("hinscare") == codes.HAS_PROGRAM, F.lit("Medicare")),
        ],
        F.lit("Other"),
    )


def age_cutoff_mix(cells: DataFrame) -> DataFrame:
    """Insurance-type mix at ages 64 and 65, all years pooled."""
    ages = [codes.PRE_SENIOR_AGE, codes.SENIOR_AGE]
    return (
        cells.where(F.col("age").isin(ages))
        .groupBy(
            F.col("age").cast("string").alias("flag_col"),
            insurance_type().alias("insurance_type"),
        )
        .agg(_rows().alias("n"))
    )


def uninsured_by_age(
    cells: DataFrame, start_year: int = codes.START_YEAR, end_year: int = codes.END_YEAR
) -> DataFrame:
    """Uninsured rows per age in the end and start years, for ages having
    uninsured rows in both."""
    # Both conditions are on keys of the cells, so they reach the scan.
    chosen = F.col("year").isin(start_year, end_year) & (F.col("hcovany") == codes.UNINSURED)
    agg = cells.where(chosen).groupBy("age").agg(
        _rows(F.col("year") == end_year).alias(f"sum_no_care_{end_year}"),
        _rows(F.col("year") == start_year).alias(f"sum_no_care_{start_year}"),
    )
    return agg.where(
        (F.col(f"sum_no_care_{end_year}") > 0) & (F.col(f"sum_no_care_{start_year}") > 0)
    )


def _coverage_by_race(cells: DataFrame, white: bool) -> DataFrame:
    chosen = cells.where(F.col("white") == F.lit(white))
    agg = chosen.groupBy("year").agg(
        _rows(_ins()).alias("sub_n"), _rows().alias("total_n")
    )
    return agg.where(F.col("sub_n") > 0).select(
        "year",
        F.lit(codes.INSURED).alias("hcovany"),
        "sub_n",
        "total_n",
        ratio(F.col("sub_n"), F.col("total_n")).alias("frac_covered"),
    )


def coverage_white(cells: DataFrame) -> DataFrame:
    """Insured fraction per year among rows coded white."""
    return _coverage_by_race(cells, True)


def coverage_nonwhite(cells: DataFrame) -> DataFrame:
    """Insured fraction per year among rows with a non-white race code (NULL
    race excluded)."""
    return _coverage_by_race(cells, False)


def coverage_by_age(cells: DataFrame) -> DataFrame:
    """Percent insured at each single year of age, all years pooled."""
    agg = cells.groupBy("age").agg(
        _rows().alias("n"), _rows(_ins()).alias("n_insured")
    )
    return agg.select(
        "age",
        "n",
        "n_insured",
        (ratio(F.col("n_insured"), F.col("n")) * 100.0).alias("pct_insured"),
    )


def uninsured_by_age_year(cells: DataFrame) -> DataFrame:
    """Rows, uninsured rows and percent uninsured per (year, age)."""
    unins = F.col("hcovany") == codes.UNINSURED
    agg = cells.groupBy("year", "age").agg(
        _rows().alias("n"), _rows(unins).alias("n_uninsured")
    )
    return agg.select(
        "year",
        "age",
        "n",
        "n_uninsured",
        (ratio(F.col("n_uninsured"), F.col("n")) * 100.0).alias("pct_uninsured"),
    )


def program_overlap_by_year(cells: DataFrame) -> DataFrame:
    """Insured rows per (year, hinscaid, hinscare), with their percent of the
    year's insured rows; people with both programs form their own rows."""
    agg = (
        cells.where(_ins())
        .groupBy("year", "hinscaid", "hinscare")
        .agg(_rows().alias("n"))
    )
    year_insured = F.sum("n").over(Window.partitionBy("year"))
    return agg.select(
        "year",
        "hinscaid",
        "hinscare",
        "n",
        (ratio(F.col("n"), year_insured) * 100.0).alias("pct_of_insured"),
    )


# Results stored by the national figures job, by table name.
FIGURE_RESULTS = {
    "sample_size_by_year": sample_size_by_year,
    "coverage_counts": coverage_counts,
    "coverage_change": coverage_change,
    "medicaid_share": medicaid_share,
    "medicare_share": medicare_share,
    "other_coverage_counts": other_coverage_counts,
    "other_share": other_share,
    "coverage_composition": coverage_composition,
    "senior_share": senior_share,
    "senior_coverage": senior_coverage,
    "age_cutoff_mix": age_cutoff_mix,
    "uninsured_by_age": uninsured_by_age,
    "coverage_white": coverage_white,
    "coverage_nonwhite": coverage_nonwhite,
}


def income_band() -> Column:
    """Total-income band label; NULL income gives a NULL band, and persons
    to whom the question does not apply (children) form a band of their own."""
    inc = F.col("inctot")
    band = F.when(inc == codes.INCOME_NOT_APPLICABLE, F.lit("not applicable")).when(
        inc < codes.INCOME_BAND_EDGES[0], F.lit(codes.INCOME_BAND_LABELS[0])
    )
    for edge, label in zip(codes.INCOME_BAND_EDGES[1:], codes.INCOME_BAND_LABELS[1:-1]):
        band = band.when(inc < edge, F.lit(label))
    return band.when(inc.isNotNull(), F.lit(codes.INCOME_BAND_LABELS[-1]))


def coverage_by_income_band(persons: DataFrame) -> DataFrame:
    """Persons, insured persons and percent insured per survey year and
    total-income band (rows with no income form their own NULL band), to see
    at which incomes coverage changed.  One aggregate over the person rows."""
    agg = persons.groupBy("year", income_band().alias("income_band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_ins()).alias("n_insured")
    )
    return agg.select(
        "year",
        "income_band",
        "n",
        "n_insured",
        (ratio(F.col("n_insured"), F.col("n")) * 100.0).alias("pct_insured"),
    )


def coverage_by_program_age_year(cells: DataFrame) -> DataFrame:
    """Per survey year and single age with insured persons: the insured, and
    the percent of them reporting Medicaid, Medicare and both, to follow the
    switch between the programs at 65 year by year.  Program shares here are
    of the insured only, and an age with insured persons but no program
    users has 0 percent."""
    has_medicaid = F.col("hinscaid") == codes.HAS_PROGRAM
    has_medicare = F.col("hinscare") == codes.HAS_PROGRAM
    agg = cells.groupBy("year", "age").agg(
        _rows(_ins()).alias("n_insured"),
        _rows(_ins() & has_medicaid).alias("n_medicaid"),
        _rows(_ins() & has_medicare).alias("n_medicare"),
        _rows(_ins() & has_medicaid & has_medicare).alias("n_both"),
    )
    return agg.where(F.col("n_insured") > 0).select(
        "year",
        "age",
        "n_insured",
        (ratio(F.col("n_medicaid"), F.col("n_insured")) * 100.0).alias("pct_medicaid"),
        (ratio(F.col("n_medicare"), F.col("n_insured")) * 100.0).alias("pct_medicare"),
        (ratio(F.col("n_both"), F.col("n_insured")) * 100.0).alias("pct_both"),
    )
