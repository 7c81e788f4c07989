"""Analyses that treat the members of a household together."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.logic import indicator
from panelcraft.operators.absorption import two_key_effects
from panelcraft.operators.regression import independent_columns
from panelcraft.operators.versions import latest_by_key
from panelcraft.plans import codes, states
from panelcraft.plans.quality import VERSION_ORDER
from panelcraft.session import cut_lineage


def household_coverage(persons: DataFrame) -> DataFrame:
    """Households per survey year and size whose members are all, partly or not insured.

    Current records only.  A household with an insured and an uninsured member is split,
    whatever the others hold; one whose missing codes leave that open is unknown.
    """
    needed = persons.select("rec_id", *VERSION_ORDER, "year", "serial", "hcovany")
    members = latest_by_key(needed, "rec_id", VERSION_ORDER)
    households = members.groupBy("year", "serial").agg(
        F.count(F.lit(1)).alias("household_size"),
        F.count_if(codes.insured()).alias("insured"),
        F.count_if(codes.uninsured()).alias("uninsured"),
    )
    size, insured, uninsured = F.col("household_size"), F.col("insured"), F.col("uninsured")
    all_insured, none_insured = insured == size, uninsured == size
    split = (insured > 0) & (uninsured > 0)
    return households.groupBy("year", "household_size").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.count_if(all_insured).alias("n_all_insured"),
        F.count_if(split).alias("n_split"),
        F.count_if(none_insured).alias("n_none_insured"),
        F.count_if(~(all_insured | split | none_insured)).alias("n_unknown"),
    )


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda x: None if pd.isna(x) else math.erfc(abs(x) / math.sqrt(2)))


def false_discovery_adjusted(df: DataFrame, p: str, name: str) -> DataFrame:
    """Add p-values adjusted for the number of tests, so that they bound the false discoveries.

    A row's value is the smallest of ``q * tests / (values up to q)`` over all values ``q``
    from its own on, and at most 1; NULLs are no tests.  ``df`` has a row per test.
    """
    value = F.col(p)
    up_to = Window.orderBy(p).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = Window.orderBy(p).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(p).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scaled = df.withColumn(name, value * F.count(p).over(everything) / F.count(p).over(up_to))
    return scaled.withColumn(name, F.when(value.isNotNull(), F.least(F.lit(1.0), F.min(name).over(onwards))))


def state_change_significance(persons: DataFrame) -> DataFrame:
    """Which states' changes in percent insured exceed their sampling error.

    People of a household are sampled together, so a cell's variance comes from the sums
    of its households.  These sums are exact whole numbers: a cell whose households all
    have the same share insured has no variance at all.
    """
    change = states.state_map_values(states.state_coverage_change(persons)).where("pct_diff IS NOT NULL")
    households = (
        persons.where(F.col("year").isin(codes.START_YEAR, codes.END_YEAR))
        .groupBy("statefip", "year", "serial")
        .agg(F.count(F.lit(1)).alias("r"), F.count_if(codes.insured()).alias("i"))
    )

    def whole(column):
        return column.cast("decimal(38,0)")

    r, i = F.col("r"), F.col("i")
    cells = households.groupBy("statefip", "year").agg(
        F.count(F.lit(1)).alias("households"),
        whole(F.sum("r")).alias("n"),
        whole(F.sum("i")).alias("hits"),
        whole(F.sum(i * i)).alias("ii"),
        whole(F.sum(i * r)).alias("ir"),
        whole(F.sum(r * r)).alias("rr"),
    )
    n, hits = F.col("n"), F.col("hits")
    # Sum over households of (i * n - r * hits) squared.
    squares = whole(n * n) * F.col("ii") - whole(n * hits) * F.col("ir") * 2 + whole(hits * hits) * F.col("rr")
    count = F.col("households")
    variance = F.when(
        count > 1, count / (count - 1) * squares.cast("double") / F.pow(n.cast("double"), F.lit(4.0))
    )
    years = cells.groupBy("statefip").agg(F.count(variance).alias("known"), F.sum(variance).alias("variance"))
    error = F.when(F.col("known") == 2, 100.0 * F.sqrt("variance"))
    tests = (
        change.join(years, change["fips"].eqNullSafe(years["statefip"]))
        .select("fips", "pct_diff", error.alias("std_error"))
        .withColumn("z", F.when(F.col("std_error") > 0, F.col("pct_diff") / F.col("std_error")))
        .withColumn("p_value", _two_sided_p("z"))
    )
    return false_discovery_adjusted(tests, "p_value", "p_adjusted")


def coverage_change_decomposition(persons: DataFrame) -> DataFrame:
    """The national change in percent insured, split by age into mix and coverage.

    ``mix_effect`` is what the age's changed share of the population adds, at its mean
    coverage; ``rate_effect`` what its changed coverage adds, at its mean share.  Over all
    ages they sum to the national change.  An age without rows in one year takes its
    coverage of the other.  There is no row if either year has none.
    """
    start, end = codes.START_YEAR, codes.END_YEAR
    ages = (
        persons.where(F.col("year").isin(start, end))
        .groupBy("age")
        .agg(
            *[F.count_if(F.col("year") == y).alias(f"n_{y}") for y in (start, end)],
            *[F.count_if((F.col("year") == y) & codes.insured()).alias(f"hits_{y}") for y in (start, end)],
        )
    )
    # One row per age at most.
    everyone = Window.partitionBy()
    shares = ages
    for y in (start, end):
        shares = (
            shares.withColumn(f"all_{y}", F.sum(f"n_{y}").over(everyone))
            .withColumn(f"share_{y}", F.try_divide(F.col(f"n_{y}"), F.col(f"all_{y}")))
            .withColumn(f"pct_{y}", F.try_divide(100.0 * F.col(f"hits_{y}"), F.col(f"n_{y}")))
        )
    first, last = F.coalesce(f"pct_{start}", f"pct_{end}"), F.coalesce(f"pct_{end}", f"pct_{start}")
    share_first, share_last = F.col(f"share_{start}"), F.col(f"share_{end}")
    return shares.where((F.col(f"all_{start}") > 0) & (F.col(f"all_{end}") > 0)).select(
        "age",
        f"share_{start}",
        f"share_{end}",
        f"pct_{start}",
        f"pct_{end}",
        ((share_last - share_first) * (first + last) / 2).alias("mix_effect"),
        ((last - first) * (share_first + share_last) / 2).alias("rate_effect"),
    )


def within_household_coverage(persons: DataFrame) -> DataFrame:
    """How sex, marriage, college and low income go with coverage among people living together.

    Least squares on current records of 100 if insured, else 0, with one effect per
    household and one per state and age, so only differences between members of a
    household count; a person living alone adds to ``n`` only.  Standard errors are
    clustered by household.  Returns four rows ``term, n, estimate, std_error``; both
    figures are NULL for a term that the effects or earlier terms determine.
    """
    traits = {
        "male": F.col("sex") == codes.MALE,
        "married": F.col("marst") < codes.MARRIED_BELOW,
        "college": F.col("educ") == codes.COLLEGE_FOUR_YEARS,
        "low_income": F.col("inctot") < codes.LOW_INCOME_BELOW,
    }
    terms, used = list(traits), ["statefip", "age", "sex", "marst", "educ", "inctot"]
    needed = persons.select("rec_id", *VERSION_ORDER, "year", "serial", "hcovany", *used)
    known = latest_by_key(needed, "rec_id", VERSION_ORDER).dropna(subset=used)
    rows = cut_lineage(
        known.where(codes.insured() | codes.uninsured()).select(
            F.struct("year", "serial").alias("household"),
            F.concat_ws(":", "statefip", "age").alias("state_age"),
            *[indicator(test).cast("double").alias(name) for name, test in traits.items()],
            (100.0 * indicator(codes.insured())).alias("y"),
        )
    )
    columns = [*terms, "y"]
    products = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]

    def cross_products(table: DataFrame) -> tuple[int, np.ndarray]:
        sums = table.agg(F.count(F.lit(1)), *[F.sum(F.col(a) * F.col(b)) for a, b in products]).first()
        matrix = np.zeros((len(columns), len(columns)))
        for (a, b), value in zip(products, sums[1:]):
            i, j = columns.index(a), columns.index(b)
            matrix[i, j] = matrix[j, i] = value or 0.0
        return sums[0], matrix

    n, before = cross_products(rows)
    figures = {}
    if n:
        left = cut_lineage(two_key_effects(rows, columns, "household", "state_age").residuals(rows, columns))
        matrix = cross_products(left)[1]
        kept = independent_columns(matrix[:-1, :-1], np.diag(before)[:-1])
        if kept:
            inverse = np.linalg.inv(matrix[np.ix_(kept, kept)])
            slopes = inverse @ matrix[kept, -1]
            error = F.col("y") - sum(F.col(terms[j]) * F.lit(float(b)) for j, b in zip(kept, slopes))
            # What a household adds to the error of each estimate.
            parts = [
                F.sum(error * sum(F.col(terms[j]) * F.lit(float(v)) for j, v in zip(kept, row))).alias(f"part{i}")
                for i, row in enumerate(inverse)
            ]
            squares = left.groupBy("household").agg(*parts).agg(*[F.sum(F.col(f"part{i}") ** 2) for i in range(len(kept))])
            figures = {j: (float(b), math.sqrt(v)) for j, b, v in zip(kept, slopes, squares.first())}
    return persons.sparkSession.createDataFrame(
        [(name, n, *figures.get(j, (None, None))) for j, name in enumerate(terms)],
        "term string, n long, estimate double, std_error double",
    )
