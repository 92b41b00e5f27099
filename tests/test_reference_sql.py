"""Every job with reference SQL agrees with it on the smallest tables and on the dirty copy."""

import os

import pytest

from sojourn.plans import blend, chains, comparisons, feed, flow, journeys, stays, summaries
from sojourn.plans.reference_sql import REFERENCE_SQL

from conftest import duck, same_rows

JOBS = {
    "current_flow_events": feed.current_flow_events,
    "flow_event_checks": feed.flow_event_checks,
    "event_steps": flow.event_steps,
    "step_successors": flow.step_successors,
    "complete_cases": flow.complete_cases,
    "incomplete_cases": flow.incomplete_cases,
    "event_features": flow.event_features,
    "hourly_state_load": flow.hourly_state_load,
    "transitions": flow.transitions,
    "state_duration_summary": summaries.state_duration_summary,
    "case_durations": summaries.case_durations,
    "global_transition_matrix": chains.global_transition_matrix,
    "global_chain_predictions": chains.global_chain_predictions,
    "global_expected_visits": chains.global_expected_visits,
    "observed_vs_expected_visits": chains.observed_vs_expected_visits,
    "segment_model_status": chains.segment_model_status,
    "segment_expected_visits": chains.segment_expected_visits,
    "segment_expected_state_duration": chains.segment_expected_state_duration,
    "segment_expected_total_duration": chains.segment_expected_total_duration,
    "slowest_doctors": chains.slowest_doctors,
    "slowest_doctor_per_state": chains.slowest_doctor_per_state,
    "most_likely_next_state": chains.most_likely_next_state,
    "segment_cases": chains.segment_cases,
    "segment_sizes": chains.segment_sizes,
    "segment_transition_counts": chains.segment_transition_counts,
    "segment_transition_probabilities": chains.segment_transition_probabilities,
    "segment_mean_state_duration": chains.segment_mean_state_duration,
    "segment_state_index": chains.segment_state_index,
    "segment_transition_matrix": chains.segment_transition_matrix,
    "segment_matrix_validity": chains.segment_matrix_validity,
    "outlier_group_medians": blend.outlier_group_medians,
    "outlier_side_spread": blend.outlier_side_spread,
    "outlier_scores": blend.outlier_scores,
    "outlier_inliers": blend.outlier_inliers,
    "case_state_totals": blend.case_state_totals,
    "hourly_census": journeys.hourly_census,
    "encounter_pathways": journeys.encounter_pathways,
    "open_encounter_forecast": journeys.open_encounter_forecast,
    "event_moves": journeys.event_moves,
    "transitions_by_calendar": flow.transitions_by_calendar,
    "calendar_segment_predictions": chains.calendar_segment_predictions,
    "stay_by_age_slice": stays.stay_by_age_slice,
    "doctor_case_mix_report": comparisons.doctor_case_mix_report,
    "markov_memory_check": comparisons.markov_memory_check,
    "encounter_number_repair": flow.encounter_number_repair,
    "patient_age_bins": stays.patient_age_bins,
    "encounter_stays": stays.encounter_stays,
    "encounter_stays_by_age": stays.encounter_stays_by_age,
    "length_of_stay_report": stays.length_of_stay_report,
    "length_of_stay_by_age_report": stays.length_of_stay_by_age_report,
    "stay_histogram_slice": stays.stay_histogram_slice,
    "rank_visit_types": stays.rank_visit_types,
    "monthly_length_of_stay": stays.monthly_length_of_stay,
}


def test_every_reference_statement_has_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    same_rows(JOBS[name](spark, tables), duck(tables, REFERENCE_SQL[name]))
