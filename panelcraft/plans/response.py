"""Weights that let the persons whose coverage is known stand for everyone sampled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.joins import sized_join
from panelcraft.operators.versions import latest_by_key
from panelcraft.plans import codes
from panelcraft.plans.quality import VERSION_ORDER
from panelcraft.session import cut_lineage

MAX_STEPS = 200
#: Categories that each person belongs to; the weights meet the total of every one.
CATEGORIES = ["in_state", "sex_and_age", "in_race"]


def _year_factors(patterns: pd.DataFrame) -> pd.DataFrame:
    """Add ``factor``, which multiplies the weights of each pattern of categories.

    Newton steps on the logarithms of the categories' factors.  Near a solution the steps
    shrink to nothing.  Where no positive weights meet the totals, the factors run off to
    zero or infinity by steps that never shrink, and the result is NULL.
    """
    answered = patterns[patterns["respondents"] > 0].reset_index(drop=True)
    member = np.hstack([pd.get_dummies(answered[c]).to_numpy(float) for c in CATEGORIES])
    totals = np.concatenate([patterns.groupby(c)["everyone"].sum().to_numpy() for c in CATEGORIES])
    weight = answered["respondents"].to_numpy(float)
    logs, solved = np.zeros(len(totals)), False
    factor = np.ones(len(answered))
    for _ in range(MAX_STEPS):
        now = weight * factor
        missing = totals - member.T @ now
        scale = 1 / np.sqrt(member.T @ now)
        system = (member.T * now) @ member * np.outer(scale, scale)
        move = scale * np.linalg.lstsq(system, scale * missing, rcond=1e-13)[0]
        change = member @ move
        longest = np.abs(change).max()
        # Long steps overshoot, since the factors grow exponentially.
        logs += move * min(1.0, 2.0 / max(longest, 1e-300))
        if np.abs(member @ logs).max() > 300:
            break
        factor = np.exp(member @ logs)
        if longest < 1e-10:
            solved = bool((np.abs(totals - member.T @ (weight * factor)) <= 1e-9 * totals).all())
            break
    return answered.assign(factor=factor if solved else np.nan)[["year", *CATEGORIES, "factor"]]


def response_weights(persons: DataFrame) -> DataFrame:
    """Reweight respondents to the sampled population by state, sex and age band, and race.

    Current records with a positive weight.  Within a year, the respondents of each
    category sum to the weight of all its persons.  Persons in a category without any
    respondent are left out.  Returns a row per respondent, ``rec_id, year, perwt, weight``;
    ``weight`` is NULL in a year whose totals no positive weights meet.

    Only the totals per pattern of categories are solved for.  Their number is bounded by
    the codes, whatever the number of persons.
    """
    needed = persons.select("rec_id", *VERSION_ORDER, "year", "perwt", "statefip", "sex", "age", "race", "hcovany")
    current = latest_by_key(needed, "rec_id", VERSION_ORDER).where("perwt > 0")

    def named(column):
        return F.coalesce(column.cast("string"), F.lit("none"))

    age = F.col("age")
    band = F.when(age.isNotNull(), sum((age >= lowest).cast("int") for _, lowest, _ in codes.AGE_BANDS[1:]))
    people = cut_lineage(
        current.select(
            "rec_id",
            "year",
            "perwt",
            named(F.col("statefip")).alias("in_state"),
            F.concat_ws(":", named(F.col("sex")), named(band)).alias("sex_and_age"),
            named(F.col("race") == codes.WHITE).alias("in_race"),
            F.coalesce(F.col("hcovany").isin(codes.UNINSURED, codes.INSURED), F.lit(False)).alias("answered"),
        )
    )
    patterns = people.groupBy("year", *CATEGORIES).agg(
        F.sum("perwt").alias("everyone"), F.sum(F.when(F.col("answered"), F.col("perwt")).otherwise(0.0)).alias("respondents")
    )
    for category in CATEGORIES:
        heard = F.max("respondents").over(Window.partitionBy("year", category))
        patterns = patterns.withColumn(f"heard_{category}", heard > 0)
    kept = patterns.where(" AND ".join(f"heard_{c}" for c in CATEGORIES))
    kinds = ", ".join(f"{c} string" for c in CATEGORIES)
    factors = kept.groupBy("year").applyInPandas(_year_factors, f"year int, {kinds}, factor double")
    weighted = sized_join(people.where("answered"), factors, ["year", *CATEGORIES], "inner")
    weight = F.col("perwt") * F.when(~F.isnan("factor"), F.col("factor"))
    return weighted.select("rec_id", "year", "perwt", weight.alias("weight"))
