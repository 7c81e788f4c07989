"""The six two-way fixed-effects models of coverage change.

Each model regresses the yearly change in a state's percent insured on its
previous level and further program, income and demographic shares, with
state and year effects.  Each model has its own sample: the panel rows with
no NULL in that model's variables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.operators.distributions import significance_stars
from panelcraft.operators.regression import (
    FixedEffectsFit,
    compare_models,
    fit_statistics,
    fixed_effects,
    clustered_errors_many,
    fixed_effects_many,
    residuals_many,
)
from panelcraft.plans.panel import TIME, UNIT

RESPONSE = "pct_covered_any_pct_pt_change"

# Regressors of each model, in the order they are reported.
MODEL_SPECS = {
    "fe_baseline": ["lag_pct_covered_any"],
    "fe_public_programs": [
        "lag_pct_covered_any",
        "pct_medicaid_of_any",
        "pct_medicare_of_any",
    ],
    "fe_medicaid_income": [
        "lag_pct_covered_any",
        "pct_medicaid_of_any",
        "pct_inc_below_20k",
        "lag_avg_inc",
    ],
    "fe_medicare_age": ["lag_pct_covered_any", "pct_medicare_of_any", "pct_65"],
    "fe_programs_income": [
        "lag_pct_covered_any",
        "pct_medicaid_of_any",
        "pct_medicare_of_any",
        "pct_inc_below_20k",
        "lag_pct_inc_below_20k",
        "lag_avg_inc",
    ],
    "fe_full": [
        "lag_pct_covered_any",
        "pct_medicaid_of_any",
        "pct_medicare_of_any",
        "pct_inc_below_20k",
        "lag_pct_inc_below_20k",
        "lag_avg_inc",
        "pct_married_simplified",
        "pct_non_white",
        "avg_wt",
        "pct_65",
    ],
}

# Column labels of the models in the comparison table.
MODEL_LABELS = {
    "fe_baseline": "(1)",
    "fe_public_programs": "(2)",
    "fe_medicaid_income": "(3)",
    "fe_medicare_age": "(4)",
    "fe_programs_income": "(5)",
    "fe_full": "(6)",
}


def fit_model(panel: DataFrame, name: str) -> FixedEffectsFit:
    return fixed_effects(panel, RESPONSE, MODEL_SPECS[name], UNIT, TIME)


def fit_all(panel: DataFrame, weight: str | None = None) -> dict[str, FixedEffectsFit]:
    """Fit the six models, keyed by their table labels '(1)' .. '(6)'.

    All six are fitted in one pass over the panel: each row is tagged with
    the models whose sample holds it and every aggregate is keyed by the
    model, so the six fits cost the Spark jobs of one.  ``weight`` names a
    panel column to weight the state-year cells by.
    """
    fits = fixed_effects_many(panel, RESPONSE, MODEL_SPECS, UNIT, TIME, weight=weight)
    return {MODEL_LABELS[name]: fits[name] for name in MODEL_SPECS}


def model_coefficients(spark: SparkSession, panel: DataFrame, name: str) -> DataFrame:
    """Coefficient table of one model."""
    return fit_model(panel, name).coefficients(spark)


def model_fit_statistics(spark: SparkSession, panel: DataFrame) -> DataFrame:
    return fit_statistics(spark, fit_all(panel))


def model_residuals(panel: DataFrame) -> DataFrame:
    """Fitted values and residuals of every model on its own sample."""
    return residuals_many(fit_all(panel)).select(
        "model",
        F.col(UNIT).cast("int").alias(UNIT),
        F.col(TIME).cast("int").alias(TIME),
        "y",
        "fitted",
        "residual",
    )


def regression_table(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Estimates and standard errors of every regressor of the full model
    across the six models, then their n, R-squared, adjusted R-squared, F and
    residual degrees of freedom."""
    fits = fit_all(panel)
    columns = [f"model_{i}" for i in range(1, len(fits) + 1)]
    return compare_models(spark, fits, MODEL_SPECS["fe_full"], columns)


CLUSTERED_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("stars", T.StringType()),
        T.StructField("n_clusters", T.LongType()),
    ]
)


def model_clustered_errors(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """The six models with standard errors clustered by state: one row per
    model and regressor."""
    fits = fit_all(panel)
    robust = clustered_errors_many(fits, UNIT)
    rows = []
    for label, fit in fits.items():
        r = robust[label]
        for j, term in enumerate(fit.xs):
            rows.append(
                (
                    label,
                    term,
                    fit.estimate[j],
                    r["std_error"][j],
                    r["t_value"][j],
                    r["p_value"][j],
                    significance_stars(r["p_value"][j]),
                    r["n_clusters"],
                )
            )
    return spark.createDataFrame(rows, CLUSTERED_SCHEMA)


# Panel column holding each state-year cell's number of sampled persons.
CELL_SIZE = "sample_size_n"

WEIGHTED_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("stars", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def model_cell_weighted(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """The six models fitted by weighted least squares, each state-year cell
    weighted by its number of sampled persons, so that percentages from
    small cells count less: one row per model and regressor, with the
    model's observations and within R-squared."""
    rows = []
    for label, fit in fit_all(panel, weight=CELL_SIZE).items():
        for j, term in enumerate(fit.xs):
            rows.append(
                (
                    label,
                    term,
                    fit.estimate[j],
                    fit.std_error[j],
                    fit.t_value[j],
                    fit.p_value[j],
                    fit.stars[j],
                    fit.n_obs,
                    fit.r2,
                )
            )
    return spark.createDataFrame(rows, WEIGHTED_SCHEMA)
