"""Reference SQL for the jobs, written for DuckDB over the tables registered as views.

Each statement restates a job's result in plain SQL (self-joins instead of
the windowed pairing, direct medians instead of count tables) so tests can
compare the Spark jobs with an independent formulation.
"""

CURRENT_EVENTS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) AS rn FROM flow_events
  ) WHERE rn = 1
)"""

DECODED_CTE = CURRENT_EVENTS_CTE + """,
ev AS (
  SELECT c.*, c.encounter_number AS case_id, ft.name AS state
  FROM cur c JOIN flow_types ft ON c.flow_type_id = ft.id
  WHERE c.event_time IS NOT NULL
)"""

ENDPOINTS_CTE = DECODED_CTE + """,
ends AS (
  SELECT case_id, count(*) AS n_endpoint_rows, count(DISTINCT visit_type_id) AS n_visit_types
  FROM (SELECT DISTINCT case_id, state, visit_type_id FROM ev WHERE state IN ('Arrived', 'Check-out'))
  GROUP BY case_id
)"""

TRANSITIONS_CTE = ENDPOINTS_CTE + """,
stepped AS (
  SELECT e.*, dense_rank() OVER (PARTITION BY case_id ORDER BY event_time) AS step
  FROM ev e
  WHERE case_id IN (SELECT case_id FROM ends WHERE n_endpoint_rows = 2 AND n_visit_types = 1)
),
pairs AS (
  SELECT a.id, a.case_id, a.state, a.event_time, a.doctor_id, a.visit_type_id, a.location_pod_id, a.date_id,
         b.state AS successor_state, b.event_time AS successor_time
  FROM stepped a LEFT JOIN stepped b ON a.case_id = b.case_id AND b.step = a.step + 1
),
shaped AS (
  SELECT *,
    CASE WHEN state = 'Check-out' THEN 'Check-out' ELSE coalesce(successor_state, 'Check-out') END AS next_state,
    CAST(date_diff('minute', date_trunc('minute', event_time),
                   date_trunc('minute', coalesce(successor_time, event_time))) AS BIGINT) AS duration
  FROM pairs
  WHERE event_time >= TIMESTAMP '2016-01-01'
    AND (state = 'Check-out' OR (successor_state IS NOT NULL AND state <> successor_state))
),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, next_state, event_time ORDER BY id) AS rn FROM shaped
  ) WHERE rn = 1
),
trans AS (
  SELECT p.case_id, l.location_code AS location, d.name_last AS doctor, v.name AS visit_type,
         p.state, p.next_state, p.duration
  FROM picked p
  JOIN doctors d ON p.doctor_id = d.id
  JOIN visit_types v ON p.visit_type_id = v.id
  JOIN location_pods l ON p.location_pod_id = l.id
  JOIN time_periods t ON p.date_id = t.id
)"""

SEGMENTS_CTE = TRANSITIONS_CTE + """,
seg AS (
  SELECT 'location' AS pred_var, location AS pred_val, case_id, state, next_state, duration FROM trans
  WHERE location IS NOT NULL
  UNION ALL
  SELECT 'doctor', doctor, case_id, state, next_state, duration FROM trans WHERE doctor IS NOT NULL
  UNION ALL
  SELECT 'visit_type', visit_type, case_id, state, next_state, duration FROM trans WHERE visit_type IS NOT NULL
),
seg_pairs AS (
  SELECT pred_var, pred_val, state, next_state, count(*) AS n_pair FROM seg GROUP BY ALL
),
seg_states AS (
  SELECT pred_var, pred_val, state, count(*) AS n_state, avg(duration) AS mean_minutes FROM seg GROUP BY ALL
),
seg_matrix AS (
  SELECT a.pred_var, a.pred_val, a.state AS from_state, b.state AS to_state,
         coalesce(p.n_pair, 0) / a.n_state AS probability
  FROM seg_states a
  JOIN seg_states b ON a.pred_var = b.pred_var AND a.pred_val = b.pred_val
  LEFT JOIN seg_pairs p ON p.pred_var = a.pred_var AND p.pred_val = a.pred_val
    AND p.state = a.state AND p.next_state = b.state
)"""

OUTLIER_CTE = TRANSITIONS_CTE + """,
g AS (SELECT * FROM trans WHERE location IS NOT NULL),
med AS (SELECT state, location, count(*) AS n, median(duration) AS median FROM g GROUP BY ALL),
sided AS (
  SELECT g.*, m.median, CASE WHEN g.duration <= m.median THEN 'low' ELSE 'high' END AS side
  FROM g JOIN med m USING (state, location)
),
side_mean AS (SELECT state, location, side, count(*) AS n, avg(duration) AS side_mean FROM sided GROUP BY ALL),
spread AS (
  SELECT s.state, s.location, s.side, m.n, m.side_mean, avg(abs(s.duration - m.side_mean)) AS spread
  FROM sided s JOIN side_mean m USING (state, location, side) GROUP BY ALL
),
scored AS (
  SELECT s.*, p.spread,
    CASE WHEN p.spread > 0 THEN abs(s.duration - s.median) / p.spread
         WHEN s.duration = s.median THEN 0.0 ELSE 'inf'::DOUBLE END AS score
  FROM sided s JOIN spread p USING (state, location, side)
)"""

REPORT_CTE = CURRENT_EVENTS_CTE + """,
rep AS (
  SELECT c.*, v.name AS visit_type FROM cur c JOIN visit_types v ON c.visit_type_id = v.id
  WHERE c.appointment_time >= TIMESTAMP '2015-01-01'
),
stays AS (
  SELECT encounter_number, visit_type, CAST(sum(minutes) AS BIGINT) AS stay, min(appointment_time) AS first_appt
  FROM rep GROUP BY ALL HAVING sum(minutes) > 0
),
hist AS (
  SELECT stay, visit_type, count(*) AS n_cases FROM stays GROUP BY ALL
  UNION ALL
  SELECT stay, '(All)', count(*) FROM stays GROUP BY ALL
),
aged AS (
  SELECT r.*, CAST(round(p.age - 1, -1) AS BIGINT)::VARCHAR || '-' || CAST(round(p.age + 9, -1) AS BIGINT)::VARCHAR
         AS age_bin
  FROM rep r JOIN patients p ON r.patient_id = p.id
),
aged_stays AS (
  SELECT encounter_number, visit_type, age_bin, CAST(sum(minutes) AS BIGINT) AS stay
  FROM aged GROUP BY ALL HAVING sum(minutes) > 0
)"""

STAY_BIN = "CAST(round(stay - 3, -1) AS BIGINT) + 5"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


REFERENCE_SQL = {
    "current_flow_events": _with(CURRENT_EVENTS_CTE, "SELECT * FROM cur"),
    "event_steps": _with(
        DECODED_CTE,
        "SELECT id, case_id, state, event_time, "
        "CAST(dense_rank() OVER (PARTITION BY case_id ORDER BY event_time) AS INTEGER) AS step FROM ev",
    ),
    "step_successors": _with(
        DECODED_CTE + """,
s AS (SELECT id, case_id, state, event_time, dense_rank() OVER (PARTITION BY case_id ORDER BY event_time) AS step
      FROM ev)""",
        "SELECT a.id, a.case_id, a.state, a.event_time, b.id AS successor_id, b.state AS successor_state, "
        "b.event_time AS successor_time FROM s a LEFT JOIN s b ON a.case_id = b.case_id AND b.step = a.step + 1",
    ),
    "complete_cases": _with(ENDPOINTS_CTE, "SELECT case_id FROM ends WHERE n_endpoint_rows = 2 AND n_visit_types = 1"),
    "incomplete_cases": _with(
        ENDPOINTS_CTE,
        "SELECT c.case_id, coalesce(e.n_endpoint_rows, 0) AS n_endpoint_rows, "
        "coalesce(e.n_visit_types, 0) AS n_visit_types "
        "FROM (SELECT DISTINCT case_id FROM ev) c LEFT JOIN ends e USING (case_id) "
        "WHERE NOT (coalesce(e.n_endpoint_rows, 0) = 2 AND coalesce(e.n_visit_types, 0) = 1)",
    ),
    "event_features": _with(
        CURRENT_EVENTS_CTE,
        "SELECT c.id, d.name_last AS doctor, v.name AS visit_type, l.location_code AS location, t.month_name, "
        "t.day_of_week, CAST(hour(t.date_time_stamp) AS INTEGER) AS hour FROM cur c "
        "JOIN doctors d ON c.doctor_id = d.id JOIN visit_types v ON c.visit_type_id = v.id "
        "JOIN location_pods l ON c.location_pod_id = l.id JOIN time_periods t ON c.date_id = t.id",
    ),
    "hourly_state_load": _with(
        DECODED_CTE,
        "SELECT t.day_of_week, CAST(hour(t.date_time_stamp) AS INTEGER) AS hour, e.state, count(*) AS n_events, "
        "count(DISTINCT e.case_id) AS n_cases FROM ev e JOIN time_periods t ON e.date_id = t.id GROUP BY ALL",
    ),
    "transitions": _with(TRANSITIONS_CTE, "SELECT * FROM trans"),
    "state_duration_summary": _with(
        TRANSITIONS_CTE,
        "SELECT state, next_state, count(*) AS n, avg(duration) AS mean_minutes, "
        "CAST(median(duration) AS DOUBLE) AS median_minutes, min(duration) AS min_minutes, "
        "max(duration) AS max_minutes FROM trans GROUP BY ALL",
    ),
    "case_durations": _with(
        TRANSITIONS_CTE,
        "SELECT case_id, count(*) AS n_transitions, CAST(sum(duration) AS BIGINT) AS total_minutes, "
        "count(DISTINCT state) AS n_states, bool_or(state = 'Check-out') AS visits_check_out "
        "FROM trans GROUP BY ALL",
    ),
    "global_transition_matrix": _with(
        TRANSITIONS_CTE + """,
st AS (SELECT state, count(*) AS n FROM trans GROUP BY ALL),
pr AS (SELECT state, next_state, count(*) AS n_pair FROM trans GROUP BY ALL)""",
        "SELECT a.state AS from_state, b.state AS to_state, coalesce(p.n_pair, 0) AS n_pair, "
        "coalesce(p.n_pair, 0) / a.n AS probability FROM st a JOIN st b ON true "
        "LEFT JOIN pr p ON p.state = a.state AND p.next_state = b.state",
    ),
    "most_likely_next_state": _with(
        TRANSITIONS_CTE + """,
pr AS (SELECT state, next_state, count(*) AS n_pair, sum(count(*)) OVER (PARTITION BY state) AS n FROM trans
       GROUP BY state, next_state)""",
        "SELECT state, next_state, n_pair / n AS probability, CAST(n AS BIGINT) AS n FROM ("
        "SELECT *, row_number() OVER (PARTITION BY state ORDER BY n_pair DESC, next_state) AS r FROM pr) "
        "WHERE r = 1",
    ),
    "segment_cases": _with(SEGMENTS_CTE, "SELECT DISTINCT pred_var, pred_val, case_id FROM seg"),
    "segment_sizes": _with(
        SEGMENTS_CTE,
        "SELECT pred_var, pred_val, count(DISTINCT case_id) AS n_cases, count(*) AS n_transitions FROM seg "
        "GROUP BY ALL",
    ),
    "segment_transition_counts": _with(
        SEGMENTS_CTE,
        "SELECT p.pred_var, p.pred_val, p.state, p.next_state, p.n_pair, s.n_state FROM seg_pairs p "
        "JOIN seg_states s USING (pred_var, pred_val, state)",
    ),
    "segment_transition_probabilities": _with(
        SEGMENTS_CTE,
        "SELECT p.pred_var, p.pred_val, p.state, p.next_state, p.n_pair / s.n_state AS probability "
        "FROM seg_pairs p JOIN seg_states s USING (pred_var, pred_val, state)",
    ),
    "segment_mean_state_duration": _with(
        SEGMENTS_CTE, "SELECT pred_var, pred_val, state, n_state AS n, mean_minutes FROM seg_states"
    ),
    "segment_state_index": _with(
        SEGMENTS_CTE,
        "SELECT pred_var, pred_val, state, CAST(row_number() OVER (PARTITION BY pred_var, pred_val "
        "ORDER BY state = 'Check-out', state) - 1 AS INTEGER) AS position FROM seg_states",
    ),
    "segment_transition_matrix": _with(
        SEGMENTS_CTE, "SELECT pred_var, pred_val, from_state, to_state, probability FROM seg_matrix"
    ),
    "segment_matrix_validity": _with(
        SEGMENTS_CTE + """,
rs AS (SELECT pred_var, pred_val, from_state, sum(probability) AS s FROM seg_matrix GROUP BY ALL)""",
        "SELECT pred_var, pred_val, min(s) AS min_row_sum, max(s) AS max_row_sum, "
        "CASE WHEN min(s) >= 0.99 AND max(s) <= 1.01 THEN 'Valid' ELSE 'Invalid' END AS validity "
        "FROM rs GROUP BY ALL",
    ),
    "outlier_group_medians": _with(OUTLIER_CTE, "SELECT state, location, n, CAST(median AS DOUBLE) AS median FROM med"),
    "outlier_side_spread": _with(OUTLIER_CTE, "SELECT state, location, side, n, side_mean, spread FROM spread"),
    "outlier_scores": _with(
        OUTLIER_CTE,
        "SELECT case_id, location, doctor, visit_type, state, next_state, duration, CAST(median AS DOUBLE) AS median, "
        "spread, score FROM scored",
    ),
    "outlier_inliers": _with(
        OUTLIER_CTE,
        "SELECT case_id, location, doctor, visit_type, state, next_state, duration FROM scored "
        "WHERE score <= 2 + 1e-9 OR spread = 0",
    ),
    "case_state_totals": _with(
        OUTLIER_CTE,
        "SELECT case_id, location, doctor, visit_type, state, CAST(sum(duration) AS BIGINT) AS duration "
        "FROM scored WHERE score <= 2 + 1e-9 OR spread = 0 GROUP BY ALL",
    ),
    "patient_age_bins": "SELECT id, age, CAST(round(age - 1, -1) AS BIGINT)::VARCHAR || '-' || "
    "CAST(round(age + 9, -1) AS BIGINT)::VARCHAR AS age_bin FROM patients",
    "encounter_stays": _with(
        REPORT_CTE, f"SELECT encounter_number, visit_type, stay, {STAY_BIN} AS stay_bin FROM stays"
    ),
    "encounter_stays_by_age": _with(
        REPORT_CTE, f"SELECT encounter_number, visit_type, age_bin, stay, {STAY_BIN} AS stay_bin FROM aged_stays"
    ),
    "length_of_stay_report": _with(REPORT_CTE, "SELECT stay, visit_type, n_cases FROM hist"),
    "length_of_stay_by_age_report": _with(
        REPORT_CTE + f""",
b AS (SELECT {STAY_BIN} AS stay_bin, age_bin, visit_type FROM aged_stays WHERE age_bin IS NOT NULL)""",
        "SELECT stay_bin, age_bin, visit_type, count(*) AS n_cases FROM b GROUP BY ALL "
        "UNION ALL SELECT stay_bin, age_bin, '(All)', count(*) FROM b GROUP BY ALL",
    ),
    "stay_histogram_slice": _with(REPORT_CTE, "SELECT stay, n_cases FROM hist WHERE visit_type = 'Follow-up'"),
    "rank_visit_types": _with(
        REPORT_CTE,
        "SELECT visit_type, max(n_cases) AS peak, "
        "CAST(row_number() OVER (ORDER BY max(n_cases) DESC, visit_type) AS INTEGER) AS rank FROM hist "
        "GROUP BY visit_type",
    ),
    "monthly_length_of_stay": _with(
        REPORT_CTE,
        "SELECT CAST(date_trunc('month', first_appt) AS DATE) AS month, visit_type, count(*) AS n_cases, "
        "avg(stay) AS mean_stay, CAST(median(stay) AS DOUBLE) AS median_stay FROM stays GROUP BY ALL",
    ),
    "flow_event_checks": _with(
        CURRENT_EVENTS_CTE + """,
f AS (
  SELECT
    event_time IS NULL AS missing_event_time,
    flow_type_id IS NULL OR flow_type_id NOT IN (SELECT id FROM flow_types) AS unknown_flow_type,
    doctor_id IS NULL OR doctor_id NOT IN (SELECT id FROM doctors) AS unknown_doctor,
    visit_type_id IS NULL OR visit_type_id NOT IN (SELECT id FROM visit_types) AS unknown_visit_type,
    location_pod_id IS NULL OR location_pod_id NOT IN (SELECT id FROM location_pods) AS unknown_location,
    date_id IS NULL OR date_id NOT IN (SELECT id FROM time_periods) AS unknown_period,
    patient_id IS NULL OR patient_id NOT IN (SELECT id FROM patients) AS unknown_patient,
    minutes IS NULL OR minutes < 0 OR minutes >= 1440 AS implausible_minutes
  FROM cur
)""",
        "UNPIVOT (SELECT count(*) AS n_checked, "
        + ", ".join(
            f"CAST(sum(CAST({r} AS BIGINT)) AS BIGINT) AS {r}"
            for r in ("missing_event_time", "unknown_flow_type", "unknown_doctor", "unknown_visit_type",
                      "unknown_location", "unknown_period", "unknown_patient", "implausible_minutes")
        )
        + " FROM f) ON COLUMNS(* EXCLUDE (n_checked)) INTO NAME rule VALUE n_failed",
    ),
}


def _chain_ctes(rows: str) -> str:
    """Chains per (pred_var, pred_val) over `rows`: status by reachability, N by power series.

    Expected visits are summed as I + Q + Q^2 + ... over at most 400 steps,
    which is far beyond what these chains need to converge.
    """
    return f"""
rows AS ({rows}),
st AS (SELECT pred_var, pred_val, state, count(*) AS n, avg(duration) AS mean_minutes FROM rows GROUP BY ALL),
tr AS (SELECT pred_var, pred_val, state FROM st WHERE state <> 'Check-out'),
q AS (
  SELECT r.pred_var, r.pred_val, r.state AS s, r.next_state AS t, count(*) / any_value(st.n) AS p
  FROM rows r JOIN st USING (pred_var, pred_val, state)
  JOIN tr x ON x.pred_var = r.pred_var AND x.pred_val = r.pred_val AND x.state = r.next_state
  WHERE r.state <> 'Check-out'
  GROUP BY r.pred_var, r.pred_val, r.state, r.next_state
),
exits AS (
  SELECT DISTINCT r.pred_var, r.pred_val, r.state FROM rows r
  WHERE r.state <> 'Check-out' AND NOT EXISTS (
    SELECT 1 FROM tr x WHERE x.pred_var = r.pred_var AND x.pred_val = r.pred_val AND x.state = r.next_state)
),
reach(pred_var, pred_val, a, b) AS (
  SELECT pred_var, pred_val, state, state FROM tr
  UNION
  SELECT r.pred_var, r.pred_val, r.a, q.t FROM reach r
  JOIN q ON q.pred_var = r.pred_var AND q.pred_val = r.pred_val AND q.s = r.b
),
stuck AS (
  SELECT DISTINCT t.pred_var, t.pred_val FROM tr t WHERE NOT EXISTS (
    SELECT 1 FROM reach r JOIN exits e ON e.pred_var = r.pred_var AND e.pred_val = r.pred_val AND e.state = r.b
    WHERE r.pred_var = t.pred_var AND r.pred_val = t.pred_val AND r.a = t.state)
),
model_status AS (
  SELECT m.pred_var, m.pred_val,
    CASE WHEN NOT bool_or(m.state = 'Check-out') THEN 'no_absorbing'
         WHEN count(*) FILTER (WHERE m.state <> 'Check-out') = 0 THEN 'no_transient'
         WHEN any_value(k.pred_var) IS NOT NULL THEN 'singular' ELSE 'ok' END AS status,
    CAST(count(*) FILTER (WHERE m.state <> 'Check-out') AS INTEGER) AS n_transient
  FROM st m LEFT JOIN stuck k USING (pred_var, pred_val) GROUP BY m.pred_var, m.pred_val
),
walk(pred_var, pred_val, k, start, state, v) AS (
  SELECT t.pred_var, t.pred_val, 0, t.state, t.state, 1.0::DOUBLE
  FROM tr t JOIN model_status m USING (pred_var, pred_val) WHERE m.status = 'ok'
  UNION ALL
  SELECT w.pred_var, w.pred_val, w.k + 1, w.start, q.t, sum(w.v * q.p)
  FROM walk w JOIN q ON q.pred_var = w.pred_var AND q.pred_val = w.pred_val AND q.s = w.state
  WHERE w.k < 400
  GROUP BY w.pred_var, w.pred_val, w.k, w.start, q.t
  HAVING sum(w.v * q.p) > 1e-20
),
visits AS (
  SELECT a.pred_var, a.pred_val, a.state AS starting_from, b.state, coalesce(sum(w.v), 0.0) AS expected_visits
  FROM tr a JOIN tr b ON a.pred_var = b.pred_var AND a.pred_val = b.pred_val
  JOIN model_status m ON m.pred_var = a.pred_var AND m.pred_val = a.pred_val AND m.status = 'ok'
  LEFT JOIN walk w ON w.pred_var = a.pred_var AND w.pred_val = a.pred_val AND w.start = a.state AND w.state = b.state
  GROUP BY ALL
),
start_state AS (SELECT pred_var, pred_val, min(state) AS start FROM tr GROUP BY ALL),
preds AS (
  SELECT v.pred_var, v.pred_val, v.starting_from, v.state, v.expected_visits, s.mean_minutes,
         v.expected_visits * s.mean_minutes AS predicted_duration
  FROM visits v JOIN start_state x ON x.pred_var = v.pred_var AND x.pred_val = v.pred_val AND x.start = v.starting_from
  JOIN st s ON s.pred_var = v.pred_var AND s.pred_val = v.pred_val AND s.state = v.state
)"""


GLOBAL_ROWS = "SELECT 'all' AS pred_var, 'all' AS pred_val, case_id, state, next_state, duration FROM trans"
SEGMENT_ROWS = "SELECT pred_var, pred_val, case_id, state, next_state, duration FROM seg"
GLOBAL_CHAIN = "WITH RECURSIVE " + TRANSITIONS_CTE.strip() + "," + _chain_ctes(GLOBAL_ROWS)
SEGMENT_CHAIN = "WITH RECURSIVE " + SEGMENTS_CTE.strip() + "," + _chain_ctes(SEGMENT_ROWS)

HOURLY_CENSUS = "WITH " + DECODED_CTE + """,
nxt AS (
  SELECT case_id, event_time, lead(event_time) OVER (PARTITION BY case_id ORDER BY event_time) AS until
  FROM (SELECT DISTINCT case_id, event_time FROM ev)
),
stays AS (
  SELECT DISTINCT case_id, state, event_time AS since, until FROM ev JOIN nxt USING (case_id, event_time)
  WHERE until IS NOT NULL AND state <> 'Check-out'
),
hours AS (
  SELECT *, unnest(generate_series(
    date_trunc('hour', since), date_trunc('hour', until - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
  FROM stays
)
SELECT hour, state, count(DISTINCT case_id) AS n_cases,
       sum(epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour))) / 60e6 AS occupied_minutes
FROM hours GROUP BY ALL"""

ENCOUNTER_PATHWAYS = "WITH " + ENDPOINTS_CTE + """,
entries AS (
  SELECT case_id, event_time, string_agg(DISTINCT state, '+' ORDER BY state) AS entry FROM ev
  WHERE case_id IN (SELECT case_id FROM ends WHERE n_endpoint_rows = 2 AND n_visit_types = 1) GROUP BY ALL
),
compared AS (SELECT *, lag(entry) OVER (PARTITION BY case_id ORDER BY event_time) AS before FROM entries),
routes AS (
  SELECT case_id, string_agg(entry, ' > ' ORDER BY event_time) FILTER (before IS NULL OR entry <> before) AS pathway,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60e6 AS minutes
  FROM compared GROUP BY case_id
)
SELECT pathway, count(*) AS n_cases, count(*) / (SELECT count(*) FROM routes) AS share, median(minutes) AS median_minutes
FROM routes GROUP BY pathway"""

OPEN_ENCOUNTER_FORECAST = GLOBAL_CHAIN + """,
last_events AS (
  SELECT case_id, state, event_time AS since FROM ev
  WHERE case_id NOT IN (SELECT case_id FROM ev WHERE state = 'Check-out')
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY event_time DESC, id DESC) = 1
),
remaining AS (
  SELECT v.starting_from AS state, sum(v.expected_visits * p.mean_minutes) AS expected_minutes
  FROM visits v JOIN preds p ON v.state = p.state GROUP BY v.starting_from
)
SELECT case_id, state, since, expected_minutes FROM last_events LEFT JOIN remaining USING (state)"""

EVENT_MOVES = """
WITH versions AS (SELECT DISTINCT id, recorded_at, encounter_number FROM annex_events),
compared AS (
  SELECT *, lag(encounter_number) OVER (PARTITION BY id ORDER BY recorded_at) AS before,
         lead(recorded_at) OVER (PARTITION BY id ORDER BY recorded_at) AS later FROM versions
)
SELECT id, recorded_at AS moved_at, before AS from_encounter, encounter_number AS to_encounter,
       (SELECT count(*) FROM compared l WHERE l.later IS NULL AND l.encounter_number = c.before) AS events_left
FROM compared c WHERE before <> encounter_number"""

REFERENCE_SQL.update({
    "global_chain_predictions": GLOBAL_CHAIN
    + "\nSELECT starting_from, state, expected_visits, mean_minutes, predicted_duration FROM preds",
    "global_expected_visits": GLOBAL_CHAIN + "\nSELECT starting_from, state, expected_visits FROM visits",
    "observed_vs_expected_visits": GLOBAL_CHAIN
    + """
SELECT p.state, p.expected_visits, r.n_rows, r.n_rows / (SELECT count(DISTINCT case_id) FROM trans) AS observed_visits,
       r.n_rows / (SELECT count(DISTINCT case_id) FROM trans) - p.expected_visits AS difference
FROM preds p JOIN (SELECT state, count(*) AS n_rows FROM trans GROUP BY ALL) r USING (state)""",
    "segment_model_status": SEGMENT_CHAIN + "\nSELECT pred_var, pred_val, status, n_transient FROM model_status",
    "segment_expected_visits": SEGMENT_CHAIN
    + "\nSELECT pred_var, pred_val, starting_from, state, expected_visits FROM visits",
    "segment_expected_state_duration": SEGMENT_CHAIN
    + "\nSELECT pred_var, pred_val, starting_from, state, predicted_duration FROM preds",
    "segment_expected_total_duration": SEGMENT_CHAIN
    + """
SELECT p.pred_var, p.pred_val, sum(p.predicted_duration) AS expected_total, any_value(o.mean_observed) AS mean_observed
FROM preds p JOIN (
  SELECT pred_var, pred_val, avg(total) AS mean_observed
  FROM (SELECT pred_var, pred_val, case_id, sum(duration) AS total FROM seg GROUP BY ALL) GROUP BY ALL
) o USING (pred_var, pred_val) GROUP BY p.pred_var, p.pred_val""",
    "slowest_doctors": SEGMENT_CHAIN
    + """
SELECT pred_val AS doctor, expected_total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT pred_val, expected_total, row_number() OVER (ORDER BY expected_total DESC, pred_val) AS rank FROM (
    SELECT pred_val, sum(predicted_duration) AS expected_total FROM preds WHERE pred_var = 'doctor' GROUP BY ALL))
WHERE rank <= 10""",
    "slowest_doctor_per_state": SEGMENT_CHAIN
    + """
SELECT state, CAST(rank AS INTEGER) AS rank, pred_val AS doctor, predicted_duration FROM (
  SELECT state, pred_val, predicted_duration,
         row_number() OVER (PARTITION BY state ORDER BY predicted_duration DESC, pred_val) AS rank
  FROM preds WHERE pred_var = 'doctor')
WHERE rank <= 3""",
    "hourly_census": HOURLY_CENSUS,
    "encounter_pathways": ENCOUNTER_PATHWAYS,
    "open_encounter_forecast": OPEN_ENCOUNTER_FORECAST,
    "event_moves": EVENT_MOVES,
})

TRANSITIONS_BY_CALENDAR = TRANSITIONS_CTE.replace(
    "p.next_state, p.duration\n", "p.next_state, p.duration,\n         t.month_name, t.day_of_week, hour(t.date_time_stamp) AS hour\n"
)

CALENDAR_CHAIN = "WITH RECURSIVE " + TRANSITIONS_BY_CALENDAR.strip() + "," + _chain_ctes("""
  SELECT 'month_name' AS pred_var, month_name AS pred_val, case_id, state, next_state, duration FROM trans
  UNION ALL SELECT 'day_of_week', day_of_week, case_id, state, next_state, duration FROM trans
  UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), case_id, state, next_state, duration FROM trans""")

DOCTOR_CASE_MIX = "WITH " + TRANSITIONS_CTE + """,
usual AS (
  SELECT *, avg(duration) OVER (PARTITION BY state, location, visit_type) AS expected FROM trans WHERE doctor IS NOT NULL
),
cases AS (
  SELECT doctor, case_id, sum(duration) AS observed, sum(expected) AS expected FROM usual GROUP BY ALL
)
SELECT doctor, count(*) AS n_cases, CAST(sum(observed) AS BIGINT) AS observed_minutes, sum(expected) AS expected_minutes,
       sum(observed) / nullif(sum(expected), 0) AS ratio,
       sqrt(sum((observed - expected) ** 2)) / nullif(sum(expected), 0) AS standard_error
FROM cases GROUP BY doctor"""

MARKOV_MEMORY = "WITH " + ENDPOINTS_CTE + """,
entries AS (
  SELECT case_id, event_time, list_sort(list(DISTINCT state)) AS states FROM ev
  WHERE case_id IN (SELECT case_id FROM ends WHERE n_endpoint_rows = 2 AND n_visit_types = 1) GROUP BY ALL
),
merged AS (
  SELECT * FROM entries
  QUALIFY lag(states) OVER (PARTITION BY case_id ORDER BY event_time) IS DISTINCT FROM states
),
around AS (
  SELECT lag(states) OVER w AS previous, states, lead(states) OVER w AS following FROM merged
  WINDOW w AS (PARTITION BY case_id ORDER BY event_time)
),
triples AS (
  SELECT p.x AS previous, s.x AS state, f.x AS next
  FROM around, unnest(previous) p(x), unnest(states) s(x), unnest(following) f(x)
  WHERE s.x <> 'Check-out' AND s.x <> p.x AND s.x <> f.x
),
counts AS (SELECT state, previous, next, count(*) AS k FROM triples GROUP BY ALL),
totals AS (
  SELECT *, sum(k) OVER (PARTITION BY state) AS n, sum(k) OVER (PARTITION BY state, previous) AS a,
         sum(k) OVER (PARTITION BY state, next) AS b FROM counts
)
SELECT state, CAST(sum(k) AS BIGINT) AS n, 2 * sum(k * ln(k * n / (a * b))) AS g,
       (count(DISTINCT previous) - 1) * (count(DISTINCT next) - 1) AS degrees_of_freedom,
       sum(k * ln(k * n / (a * b))) / (sum(k) * ln(2)) AS information_bits
FROM totals GROUP BY state"""

ENCOUNTER_NUMBER_REPAIR = "WITH " + ENDPOINTS_CTE + r""",
spelled AS (
  SELECT encounter_number, count(*) AS n, lower(regexp_replace(encounter_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS plain
  FROM cur GROUP BY encounter_number
),
spellings AS (
  SELECT encounter_number, first(encounter_number) OVER (PARTITION BY plain ORDER BY n DESC, encounter_number) AS repaired_number
  FROM spelled
),
repaired_ends AS (
  SELECT repaired_number FROM (
    SELECT DISTINCT repaired_number, state, visit_type_id FROM ev JOIN spellings USING (encounter_number)
    WHERE state IN ('Arrived', 'Check-out'))
  GROUP BY repaired_number HAVING count(*) = 2 AND count(DISTINCT visit_type_id) = 1
)
SELECT id, encounter_number, repaired_number,
       repaired_number IN (SELECT repaired_number FROM repaired_ends)
       AND repaired_number NOT IN (SELECT case_id FROM ends WHERE n_endpoint_rows = 2 AND n_visit_types = 1) AS completes_case
FROM cur JOIN spellings USING (encounter_number) WHERE encounter_number <> repaired_number"""

REFERENCE_SQL.update({
    "transitions_by_calendar": _with(TRANSITIONS_BY_CALENDAR, "SELECT * FROM trans"),
    "calendar_segment_predictions": CALENDAR_CHAIN
    + "\nSELECT pred_var, pred_val, starting_from, state, predicted_duration FROM preds",
    "stay_by_age_slice": _with(
        REPORT_CTE, f"SELECT {STAY_BIN} AS stay_bin, count(*) AS n_cases FROM aged_stays WHERE age_bin = '50-60' GROUP BY ALL"
    ),
    "doctor_case_mix_report": DOCTOR_CASE_MIX,
    "markov_memory_check": MARKOV_MEMORY,
    "encounter_number_repair": ENCOUNTER_NUMBER_REPAIR,
})
