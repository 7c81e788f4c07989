"""Current person records with their gaps filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators.donors import nearest_donors
from panelcraft.operators.joins import sized_join
from panelcraft.plans.quality import current_person_records
from panelcraft.session import cut_lineage
from panelcraft.sources.tables import PERSON_COLUMNS

COVERAGE = ["hcovany", "hinscaid", "hinscare"]
AMOUNTS = ["inctot", "perwt"]
# Columns that may be filled, in the order in which they are listed.
FILLED = ["statefip", *COVERAGE, *AMOUNTS]
# Records without a known state up to which every task gets the list of their households.
FEW_RECORDS = 200_000


def household_states(records: DataFrame, state_codes: DataFrame) -> DataFrame:
    """``rec_id, state`` of records without a known state whose household has exactly one."""
    known = state_codes.select("statefip").distinct().withColumn("known", F.lit(True))
    placed = sized_join(records.select("rec_id", "year", "serial", "statefip"), known, "statefip", "left")
    unknown = cut_lineage(placed.where("known IS NULL").select("rec_id", "year", "serial"))
    members = placed.where("known")
    if unknown.count() <= FEW_RECORDS:
        # Few households are asked for, so the others need not be brought together.
        members = members.join(F.broadcast(unknown), ["year", "serial"], "left_semi")
    households = members.groupBy("year", "serial").agg(F.min("statefip").alias("state"), F.max("statefip").alias("other"))
    return unknown.join(households.where("state = other"), ["year", "serial"]).select("rec_id", "state")


def completed_person_records(persons: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Current records with missing states, coverage codes, incomes and weights filled.

    A state that is missing or not in ``state_codes`` becomes that of the rest of the
    household, if they were delivered with exactly one known state.  The other five
    columns are filled from one donor: a record of the same year and age, delivered
    with all five, that agrees in the coverage codes the record has; the nearest id
    below, else above.  Only records with gaps are looked up.  ``filled_columns`` lists
    what was changed.  Delivered values alone serve to fill others.
    """
    records = cut_lineage(current_person_records(persons))
    states = household_states(records, state_codes)
    complete = F.lit(True)
    for c in COVERAGE + AMOUNTS:
        complete = complete & F.col(c).isNotNull()
    donors = nearest_donors(records.where(~complete), records.where(complete), "rec_id", ["year", "age"], COVERAGE, AMOUNTS)
    fills = cut_lineage(states.join(donors, "rec_id", "full").select("rec_id", "state", "donor"))
    joined = sized_join(records, fills, "rec_id", "left")
    values = {"statefip": F.coalesce("state", "statefip")}
    changed = [F.when(F.col("state").isNotNull(), F.lit("statefip"))]
    for c in COVERAGE + AMOUNTS:
        given = F.col(f"donor.{c}")
        values[c] = F.coalesce(F.col(c), given)
        changed.append(F.when(F.col(c).isNull() & given.isNotNull(), F.lit(c)))
    return joined.select(
        *[values.get(c, F.col(c)).alias(c) for c in PERSON_COLUMNS],
        F.array_compact(F.array(*changed)).alias("filled_columns"),
    )
