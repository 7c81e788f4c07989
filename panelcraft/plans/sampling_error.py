"""How far the sampling of households alone moves the study's findings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.shares import weighted_count_mean
from panelcraft.operators.regression import independent_columns
from panelcraft.plans import codes
from panelcraft.plans.models import MODEL_LABELS, MODEL_SPECS, RESPONSE
from panelcraft.plans.panel import TIME, UNIT, cell_counts, panel_from_counts

#: Households are dealt into so many groups; each replicate leaves one out.
GROUPS = 50
#: Number of the replicate that leaves nothing out.
WHOLE = -1
MEANS = ["avg_wt", "avg_inc"]
CONVERGENCE = ("convergence", "slope")


def _effects_model(panel: pd.DataFrame, terms: list[str]) -> list[float | None]:
    """Two-way fixed-effects slopes of one panel; None where a term is not identified."""
    rows = panel.dropna(subset=["state", *terms, RESPONSE])
    if rows.empty:
        return [None] * len(terms)
    effects = np.hstack([pd.get_dummies(rows[key]).to_numpy(float) for key in ("state", TIME)])
    values = rows[[*terms, RESPONSE]].to_numpy(float)
    centred = values - values.mean(axis=0)
    found, _, rank, _ = np.linalg.lstsq(effects, centred, rcond=1e-10)
    left = centred - effects @ found
    products = left.T @ left
    kept = independent_columns(products[:-1, :-1], (centred**2).sum(axis=0)[:-1])
    slopes: list[float | None] = [None] * len(terms)
    if kept and len(rows) - rank - len(kept) > 0:
        size = np.sqrt(np.diag(products)[kept])
        solved = np.linalg.lstsq(left[:, kept] / size, left[:, -1], rcond=None)[0] / size
        for j, slope in zip(kept, solved):
            slopes[j] = float(slope)
    return slopes


def _convergence_slope(panel: pd.DataFrame) -> float | None:
    ends = [panel[panel[TIME] == y].set_index("state")["pct_covered_any"] for y in (codes.START_YEAR, codes.END_YEAR)]
    start, end = ends[0].align(ends[1], join="inner")
    spread = start - start.mean()
    if len(start) < 2 or not (spread**2).sum() > 0:
        return None
    return float((spread * (end - start)).sum() / (spread**2).sum())


def _findings(panel: pd.DataFrame) -> pd.DataFrame:
    """Every finding of one replicate's panel, which has a row per state and year."""
    rows = [(*CONVERGENCE, _convergence_slope(panel))]
    for name, terms in MODEL_SPECS.items():
        rows += [(MODEL_LABELS[name], t, b) for t, b in zip(terms, _effects_model(panel, terms))]
    found = pd.DataFrame(rows, columns=["result", "term", "estimate"])
    found["estimate"] = found["estimate"].astype(float)
    return found.assign(replicate=panel["replicate"].iloc[0])


def replicate_findings(persons: DataFrame) -> DataFrame:
    """``result, term, estimate, replicate``: the findings without each group of households.

    Persons are counted once, by state, year and group; every replicate's panel is built
    from sums of these counts, as one panel whose units are pairs of replicate and state.
    """
    group = F.pmod("serial", F.lit(GROUPS)).cast("int")
    counts = cell_counts(persons.withColumn(UNIT, F.struct(group.alias("left_out"), F.col(UNIT).alias("state"))))
    replicates = F.array(*[F.lit(i) for i in range(WHOLE, GROUPS)])
    dealt = counts.withColumn("replicate", F.explode(F.filter(replicates, lambda r: r != F.col(f"{UNIT}.left_out"))))
    sums = [c for c in counts.columns if c not in (UNIT, TIME, *MEANS)]
    replicated = dealt.groupBy(F.struct("replicate", f"{UNIT}.state").alias(UNIT), TIME).agg(
        *[F.sum(c).alias(c) for c in sums],
        *[weighted_count_mean(F.col(c), F.col("n")).alias(c) for c in MEANS],
    )
    used = sorted({"pct_covered_any", RESPONSE, *[t for terms in MODEL_SPECS.values() for t in terms]})
    # A missing state is a unit of its own to the panel; the models leave it out.
    panel = panel_from_counts(replicated).select(f"{UNIT}.replicate", F.col(f"{UNIT}.state").alias("state"), TIME, *used)
    found = panel.groupBy("replicate").applyInPandas(
        _findings, "result string, term string, estimate double, replicate int"
    )
    return found.withColumn("estimate", F.when(~F.isnan("estimate"), F.col("estimate")))


def study_sampling_error(persons: DataFrame) -> DataFrame:
    """Sampling error and bias of the convergence slope and every regression coefficient.

    A delete-a-group jackknife over 50 groups of households: ``std_error`` comes from the
    spread of the findings made without one group, ``corrected_estimate`` from their mean.
    Both are NULL if the finding or any replicate of it is.
    """
    names = [CONVERGENCE, *[(MODEL_LABELS[name], t) for name, terms in MODEL_SPECS.items() for t in terms]]
    every = persons.sparkSession.createDataFrame(names, "result string, term string")
    estimate, part = F.col("estimate"), F.when(F.col("replicate") != WHOLE, F.col("estimate"))
    spread = replicate_findings(persons).groupBy("result", "term").agg(
        F.max(F.when(F.col("replicate") == WHOLE, estimate)).alias("estimate"),
        F.count(part).alias("known"),
        F.avg(part).alias("mean"),
        F.stddev_pop(part).alias("deviation"),
    )
    complete = (F.col("known") == GROUPS) & estimate.isNotNull()
    return every.join(spread, ["result", "term"], "left").select(
        "result",
        "term",
        "estimate",
        F.when(complete, GROUPS * estimate - (GROUPS - 1) * F.col("mean")).alias("corrected_estimate"),
        # The sum of squares is GROUPS times the variance.
        F.when(complete, F.sqrt(F.lit(GROUPS - 1.0)) * F.col("deviation")).alias("std_error"),
    )
