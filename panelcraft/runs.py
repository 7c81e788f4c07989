"""One function per named analysis, each taking ``(spark, data_dir)``.

``data_dir`` holds the delivered tables as ``<name>.parquet``.  Each function
reads what it needs and returns a lazy DataFrame, except the jobs that store
tables, which write their results (under ``panelcraft.session.output_dir``)
before returning a summary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.panel_checks import describe_panel, profile_columns
from panelcraft.plans import (
    age_step,
    completion,
    coverage,
    event_study,
    expected,
    households,
    jobs,
    models,
    panel,
    publication,
    quality,
    report,
    response,
    revisions,
    sampling_error,
    states,
)
from panelcraft.sources import extract
from panelcraft.sources.store import dataset_folder
from panelcraft.sources.tables import (
    read_code_labels,
    read_persons,
    read_releases,
    read_state_codes,
    table_path,
)
from panelcraft.streaming import ingest as stream_ingest


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_cells(read_persons(spark, data_dir))


# --------------------------------------------------------- national figures


def other_coverage_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.other_coverage_flag(read_persons(spark, data_dir))


def sample_size_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.sample_size_by_year(_cells(spark, data_dir))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_counts(_cells(spark, data_dir))


def coverage_counts_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_counts_labeled(_cells(spark, data_dir))


def coverage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_change(_cells(spark, data_dir))


def medicaid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.medicaid_share(_cells(spark, data_dir))


def medicare_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.medicare_share(_cells(spark, data_dir))


def other_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.other_coverage_counts(_cells(spark, data_dir))


def other_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.other_share(_cells(spark, data_dir))


def coverage_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_composition(_cells(spark, data_dir))


def senior_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.senior_share(_cells(spark, data_dir))


def senior_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.senior_coverage(_cells(spark, data_dir))


def age_cutoff_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.age_cutoff_mix(_cells(spark, data_dir))


def uninsured_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.uninsured_by_age(_cells(spark, data_dir))


def coverage_white(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_white(_cells(spark, data_dir))


def coverage_nonwhite(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_nonwhite(_cells(spark, data_dir))


def coverage_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_by_age(_cells(spark, data_dir))


def coverage_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_by_income_band(read_persons(spark, data_dir))


def coverage_by_program_age_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_by_program_age_year(_cells(spark, data_dir))


def uninsured_by_age_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.uninsured_by_age_year(_cells(spark, data_dir))


def program_overlap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.program_overlap_by_year(_cells(spark, data_dir))


# ------------------------------------------------------------------ states


def state_year_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_year_coverage_counts(read_persons(spark, data_dir))


def state_coverage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_coverage_change(read_persons(spark, data_dir))


def state_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_map_values(state_coverage_change(spark, data_dir))


def state_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_coverage_trend(read_persons(spark, data_dir))


def state_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_trend_band(read_persons(spark, data_dir))


def state_trend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_trend_outliers(read_persons(spark, data_dir))


def state_program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_program_overlap(read_persons(spark, data_dir))


def state_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.state_convergence(state_coverage_change(spark, data_dir))


def convergence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.convergence_band(spark, state_coverage_change(spark, data_dir))


def coverage_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.coverage_by_region_year(
        read_persons(spark, data_dir), read_state_codes(spark, data_dir)
    )


def region_coverage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.region_coverage_change(
        read_persons(spark, data_dir), read_state_codes(spark, data_dir)
    )


def coverage_gap_by_race_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.coverage_gap_by_race_state(read_persons(spark, data_dir))


def unknown_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.unknown_state_codes(
        read_persons(spark, data_dir), read_state_codes(spark, data_dir)
    )


def weighted_coverage_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.weighted_coverage_by_state_year(read_persons(spark, data_dir))


def coverage_by_state_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.coverage_by_state_age_band(read_persons(spark, data_dir))


# ------------------------------------------------------------------- panel


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_coverage(read_persons(spark, data_dir))


def panel_non_white(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_non_white(read_persons(spark, data_dir))


def panel_mean_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_mean_weight(read_persons(spark, data_dir))


def panel_married(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_married(read_persons(spark, data_dir))


def panel_age_19_25(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_age_19_25(read_persons(spark, data_dir))


def panel_age_22_25(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_age_22_25(read_persons(spark, data_dir))


def panel_male(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_male(read_persons(spark, data_dir))


def panel_college(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_college(read_persons(spark, data_dir))


def panel_age_65(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_age_65(read_persons(spark, data_dir))


def panel_medicaid(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_medicaid(read_persons(spark, data_dir))


def panel_medicare(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_medicare(read_persons(spark, data_dir))


def panel_lag_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_lag_income(read_persons(spark, data_dir))


def panel_low_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_low_income(read_persons(spark, data_dir))


def panel_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_interactions(read_persons(spark, data_dir))


def state_year_panel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as a lazy DataFrame, without storing it."""
    return panel.state_year_panel(read_persons(spark, data_dir))


def panel_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_panel(state_year_panel_view(spark, data_dir), panel.UNIT, panel.TIME)


def panel_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_balance_report(read_persons(spark, data_dir))


def panel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [c for c in panel.PANEL_COLUMNS if c not in (panel.UNIT, panel.TIME)]
    return profile_columns(state_year_panel_view(spark, data_dir), columns)


# ------------------------------------------------------------------ models


def _panel_for_models(spark: SparkSession, data_dir: str) -> DataFrame:
    # The panel has one row per state-year cell; keeping it cached lets the
    # several aggregates of a fit reuse it instead of rescanning persons.
    return state_year_panel_view(spark, data_dir).cache()


def fe_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_coefficients(spark, _panel_for_models(spark, data_dir), "fe_baseline")


def fe_public_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_coefficients(
        spark, _panel_for_models(spark, data_dir), "fe_public_programs"
    )


def fe_medicaid_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_coefficients(
        spark, _panel_for_models(spark, data_dir), "fe_medicaid_income"
    )


def fe_medicare_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_coefficients(
        spark, _panel_for_models(spark, data_dir), "fe_medicare_age"
    )


def fe_programs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_coefficients(
        spark, _panel_for_models(spark, data_dir), "fe_programs_income"
    )


def fe_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_coefficients(spark, _panel_for_models(spark, data_dir), "fe_full")


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_fit_statistics(spark, _panel_for_models(spark, data_dir))


def fe_cell_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_cell_weighted(spark, _panel_for_models(spark, data_dir))


def fe_clustered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_clustered_errors(spark, _panel_for_models(spark, data_dir))


def fe_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_residuals(_panel_for_models(spark, data_dir))


# ----------------------------------------------------------------- quality


def distinct_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_person_rows(read_persons(spark, data_dir))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.correction_audit(read_persons(spark, data_dir))


def late_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_row_summary(
        read_persons(spark, data_dir), read_releases(spark, data_dir)
    )


def release_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.release_reconciliation(
        read_persons(spark, data_dir), read_releases(spark, data_dir)
    )


def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_file_manifest(read_persons(spark, data_dir))


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.code_frequencies(
        read_persons(spark, data_dir), read_code_labels(spark, data_dir)
    )


def current_state_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.current_state_year_panel(read_persons(spark, data_dir))


def coverage_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.coverage_vintages(read_persons(spark, data_dir))


def release_effect_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.release_effect_check(
        read_persons(spark, data_dir), read_releases(spark, data_dir)
    )


def completed_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion.completed_person_records(
        read_persons(spark, data_dir), read_state_codes(spark, data_dir)
    )


# ----------------------------------------------- models and decompositions


def expected_coverage_after_2010(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected.expected_coverage_after_2010(
        spark, read_persons(spark, data_dir), dataset_folder(spark, data_dir)
    )


def young_adult_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_study.young_adult_event_study(read_persons(spark, data_dir))


def household_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_coverage(read_persons(spark, data_dir))


def state_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.state_change_significance(read_persons(spark, data_dir))


def coverage_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.coverage_change_decomposition(read_persons(spark, data_dir))


def within_household_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.within_household_coverage(read_persons(spark, data_dir))


def medicare_age_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_step.medicare_age_step(read_persons(spark, data_dir))


def delivery_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_code_drift(read_persons(spark, data_dir))


def response_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_weights(read_persons(spark, data_dir))


def study_sampling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling_error.study_sampling_error(read_persons(spark, data_dir))


# -------------------------------------------------------- stored results


def current_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivered row into the stored current-record table."""
    path = os.path.join(dataset_folder(spark, data_dir), "current_person_records")
    return jobs.upsert_current_records(spark, read_persons(spark, data_dir), path)


def state_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel and replace the stored panel with it."""
    return jobs.store_state_year_panel(
        spark, read_persons(spark, data_dir), dataset_folder(spark, data_dir)
    )


def coverage_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.coverage_figures_job(
        spark, read_persons(spark, data_dir), dataset_folder(spark, data_dir)
    )


def regression_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.regression_table_job(
        spark, read_persons(spark, data_dir), dataset_folder(spark, data_dir)
    )


def state_change_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.state_change_maps_job(
        spark,
        read_persons(spark, data_dir),
        read_state_codes(spark, data_dir),
        dataset_folder(spark, data_dir),
    )


def study_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.study_report_job(
        spark, read_persons(spark, data_dir), dataset_folder(spark, data_dir)
    )


def publish_checked_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return publication.publish_checked_deliveries(
        spark, read_persons(spark, data_dir), read_releases(spark, data_dir), dataset_folder(spark, data_dir)
    )


def panel_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored panel in two deliveries: the rows loaded before the last load
    year, then those loaded in it."""
    persons = read_persons(spark, data_dir)
    last = persons.agg(F.date_trunc("year", F.max("loaded_at"))).first()[0]
    folder = dataset_folder(spark, data_dir)
    is_last = F.coalesce(F.col("loaded_at") >= F.lit(last), F.lit(True))
    jobs.refresh_panel(spark, persons.where(~is_last), folder)
    return jobs.refresh_panel(spark, persons.where(is_last), folder)


def ingest_person_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    extract_rows = spark.read.parquet(table_path(data_dir, "persons"))
    return extract.ingest_person_extract(
        spark, extract_rows, os.path.join(dataset_folder(spark, data_dir), "ingest")
    )


def person_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_ingest.person_ingest_stream(
        spark, table_path(data_dir, "persons"), dataset_folder(spark, data_dir)
    )


def coverage_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_ingest.coverage_counts_stream(
        spark, table_path(data_dir, "persons"), dataset_folder(spark, data_dir)
    )
