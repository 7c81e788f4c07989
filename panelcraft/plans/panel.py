"""The state-by-year panel of coverage and its features.

All 25 columns come from **one** ``groupBy(statefip, year)`` of conditional
counts and strict means, followed by **one** window per state for the lags.
There is no join: a feature that a per-feature table would lack for a cell
(its numerator count is zero) is simply NULL in that cell.

Row rules kept from the per-feature definitions:

* a share is NULL when its numerator count is zero;
* share lags look back to the state's latest earlier year where that share
  is present, skipping years where it is absent;
* the income lag looks back over *all* cells of the state, including cells
  the panel later drops, and carries a NULL mean forward as NULL;
* the panel keeps only cells with at least one insured row, and that filter
  runs after the windows.

A NULL statefip is one state throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions import indicator, ratio, strict_mean
from panelcraft.operators.panel_checks import missing_periods
from panelcraft.operators.series import group_lag, lag_observed
from panelcraft.plans import codes

UNIT = "statefip"
TIME = "year"

# Column order of the assembled panel.
PANEL_COLUMNS = [
    "statefip",
    "year",
    "pct_covered_any_pct_pt_change",
    "pct_covered_any",
    "sample_size_n",
    "lag_pct_covered_any",
    "after_2010",
    "n_non_white",
    "pct_non_white",
    "avg_wt",
    "pct_married_simplified",
    "pct_is_19_26",
    "pct_is_22_26",
    "pct_male",
    "pct_college_4_yrs",
    "interaction_educ_22_26",
    "pct_65",
    "pct_medicaid_of_any",
    "lag_pct_medicaid_of_any",
    "pct_medicare_of_any",
    "lag_pct_medicare_of_any",
    "lag_avg_inc",
    "pct_inc_below_20k",
    "lag_pct_inc_below_20k",
    "interaction_lag_low_inc_medicaid",
]


def _pct(hits: str, total: str):
    """Percent where the numerator count is above zero, else NULL."""
    return F.when(F.col(hits) > 0, ratio(F.col(hits), F.col(total)) * 100.0)


def cell_counts(persons: DataFrame) -> DataFrame:
    """Conditional counts and strict means per (statefip, year), all cells."""
    age, ins = F.col("age"), F.col("hcovany") == codes.INSURED
    working = (age > codes.WORKING_AGE_ABOVE) & (age < codes.WORKING_AGE_BELOW)
    return persons.groupBy(UNIT, TIME).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ins).alias("n_insured"),
        F.count_if(F.col("race") == codes.WHITE).alias("n_white"),
        strict_mean("perwt").alias("avg_wt"),
        F.count_if(F.col("marst") < codes.MARRIED_BELOW).alias("n_married"),
        F.count_if((age >= 19) & (age < 26)).alias("n_19_25"),
        F.count_if((age >= 22) & (age < 26)).alias("n_22_25"),
        F.count_if(F.col("sex") == codes.MALE).alias("n_male"),
        F.count_if(F.col("educ") == codes.COLLEGE_FOUR_YEARS).alias("n_college"),
        F.count_if(age == codes.SENIOR_AGE).alias("n_65"),
        F.count_if(ins & (F.col("hinscaid") == codes.HAS_PROGRAM)).alias("n_medicaid"),
        F.count_if(ins & (F.col("hinscare") == codes.HAS_PROGRAM)).alias("n_medicare"),
        strict_mean("inctot").alias("avg_inc"),
        F.count_if(working).alias("n_working"),
        F.count_if(working & (F.col("inctot") < codes.LOW_INCOME_BELOW)).alias(
            "n_low_income"
        ),
    )


def cell_features(persons: DataFrame) -> DataFrame:
    """Every panel column for every (statefip, year) cell, before the panel's
    row filter.  Per-feature tables are row filters of this one."""
    return features_from_counts(cell_counts(persons))


def features_from_counts(counts: DataFrame) -> DataFrame:
    """Panel columns from per-cell counts and strict means (as produced by
    ``cell_counts``), lags computed in one window per state."""
    shares = counts.select(
        UNIT,
        TIME,
        F.col("n").alias("sample_size_n"),
        _pct("n_insured", "n").alias("pct_covered_any"),
        F.when(F.col("n_white") > 0, F.col("n") - F.col("n_white")).alias("n_non_white"),
        F.when(
            F.col("n_white") > 0, (1.0 - ratio(F.col("n_white"), F.col("n"))) * 100.0
        ).alias("pct_non_white"),
        "avg_wt",
        _pct("n_married", "n").alias("pct_married_simplified"),
        _pct("n_19_25", "n").alias("pct_is_19_26"),
        _pct("n_22_25", "n").alias("pct_is_22_26"),
        _pct("n_male", "n").alias("pct_male"),
        _pct("n_college", "n").alias("pct_college_4_yrs"),
        _pct("n_65", "n").alias("pct_65"),
        _pct("n_medicaid", "n_insured").alias("pct_medicaid_of_any"),
        _pct("n_medicare", "n_insured").alias("pct_medicare_of_any"),
        "avg_inc",
        _pct("n_low_income", "n_working").alias("pct_inc_below_20k"),
    )
    by = [UNIT]
    lagged = shares.select(
        "*",
        lag_observed("pct_covered_any", by, TIME).alias("lag_pct_covered_any"),
        lag_observed("pct_medicaid_of_any", by, TIME).alias("lag_pct_medicaid_of_any"),
        lag_observed("pct_medicare_of_any", by, TIME).alias("lag_pct_medicare_of_any"),
        lag_observed("pct_inc_below_20k", by, TIME).alias("lag_pct_inc_below_20k"),
        group_lag("avg_inc", by, TIME).alias("lag_avg_inc"),
    )
    return lagged.select(
        "*",
        (F.col("pct_covered_any") - F.col("lag_pct_covered_any")).alias(
            "pct_covered_any_pct_pt_change"
        ),
        indicator(F.col(TIME) > codes.REFORM_AFTER_YEAR).alias("after_2010"),
        (F.col("pct_is_22_26") * F.col("pct_college_4_yrs")).alias(
            "interaction_educ_22_26"
        ),
        (F.col("lag_pct_inc_below_20k") * F.col("pct_medicaid_of_any")).alias(
            "interaction_lag_low_inc_medicaid"
        ),
    )


def state_year_panel(persons: DataFrame) -> DataFrame:
    """The 25-column panel: one row per cell with at least one insured row."""
    return panel_from_counts(cell_counts(persons))


def panel_from_counts(counts: DataFrame) -> DataFrame:
    """The panel's rows and columns from per-cell counts and strict means."""
    return (
        features_from_counts(counts)
        .where(F.col("pct_covered_any").isNotNull())
        .select(*PANEL_COLUMNS)
    )


def _feature(persons: DataFrame, present: str, columns: list[str]) -> DataFrame:
    return (
        cell_features(persons)
        .where(F.col(present).isNotNull())
        .select(UNIT, TIME, *columns)
    )


def panel_coverage(persons: DataFrame) -> DataFrame:
    """Percent insured per cell, its lag and change, cell size, post-2010 flag."""
    return _feature(
        persons,
        "pct_covered_any",
        [
            "pct_covered_any_pct_pt_change",
            "pct_covered_any",
            "sample_size_n",
            "lag_pct_covered_any",
            "after_2010",
        ],
    )


def panel_non_white(persons: DataFrame) -> DataFrame:
    """Count and percent of rows not coded white (NULL race counts as non-white);
    cells without a white row have no row."""
    return _feature(persons, "pct_non_white", ["n_non_white", "pct_non_white"])


def panel_mean_weight(persons: DataFrame) -> DataFrame:
    """Strict mean person weight of every cell."""
    return cell_counts(persons).select(UNIT, TIME, "avg_wt")


def panel_married(persons: DataFrame) -> DataFrame:
    return _feature(persons, "pct_married_simplified", ["pct_married_simplified"])


def panel_age_19_25(persons: DataFrame) -> DataFrame:
    return _feature(persons, "pct_is_19_26", ["pct_is_19_26"])


def panel_age_22_25(persons: DataFrame) -> DataFrame:
    return _feature(persons, "pct_is_22_26", ["pct_is_22_26"])


def panel_male(persons: DataFrame) -> DataFrame:
    return _feature(persons, "pct_male", ["pct_male"])


def panel_college(persons: DataFrame) -> DataFrame:
    return _feature(persons, "pct_college_4_yrs", ["pct_college_4_yrs"])


def panel_age_65(persons: DataFrame) -> DataFrame:
    return _feature(persons, "pct_65", ["pct_65"])


def panel_medicaid(persons: DataFrame) -> DataFrame:
    return _feature(
        persons, "pct_medicaid_of_any", ["pct_medicaid_of_any", "lag_pct_medicaid_of_any"]
    )


def panel_medicare(persons: DataFrame) -> DataFrame:
    return _feature(
        persons, "pct_medicare_of_any", ["pct_medicare_of_any", "lag_pct_medicare_of_any"]
    )


def panel_lag_income(persons: DataFrame) -> DataFrame:
    """Previous cell's strict mean income, over all cells of the state."""
    return cell_features(persons).select(UNIT, TIME, "lag_avg_inc")


def panel_low_income(persons: DataFrame) -> DataFrame:
    return _feature(
        persons, "pct_inc_below_20k", ["pct_inc_below_20k", "lag_pct_inc_below_20k"]
    )


def panel_interactions(persons: DataFrame) -> DataFrame:
    """Interaction regressors for every panel cell."""
    return _feature(
        persons,
        "pct_covered_any",
        ["interaction_educ_22_26", "interaction_lag_low_inc_medicaid"],
    )


def panel_balance_report(persons: DataFrame) -> DataFrame:
    """``statefip, year, reason``: the survey years each state lacks in the
    panel, with ``reason`` ``no rows`` (no person sampled in that state and
    year) or ``no insured rows`` (persons sampled, none insured, so the cell
    has no percent insured and leaves the panel).  Years are those of the
    whole extract.  The fixed-effects models are fitted on an unbalanced
    panel; this says where and why.
    """
    cells = persons.groupBy(UNIT, TIME).agg(
        F.count_if(F.col("hcovany") == codes.INSURED).alias("n_insured")
    )
    gaps = missing_periods(cells, UNIT, TIME, F.col("n_insured") > 0)
    reason = F.when(F.col("reason") == "absent", F.lit("no rows")).otherwise(
        F.lit("no insured rows")
    )
    return gaps.select(UNIT, TIME, reason.alias("reason"))
