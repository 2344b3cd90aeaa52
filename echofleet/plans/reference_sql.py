"""Reference SQL (DuckDB dialect) stating what deterministic jobs return.

Each constant is a complete query over the landed tables, registered as
views under their own names. Tests compare the Spark jobs with these
queries. Jobs whose output holds run times, generated ids or model fits
have no constant here.
"""

from __future__ import annotations

PATIENTS = """
patient_lines AS (
  SELECT * FROM patient_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
patients AS (
  SELECT patient_id, CAST(age AS SMALLINT) AS age, sex, risk_category, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY source_file, line_no) AS rn
    FROM patient_lines
    WHERE patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND risk_category IS NOT NULL
      AND age BETWEEN 0 AND 120 AND length(sex) <= 1 AND length(risk_category) <= 10)
  WHERE rn = 1)"""

EXAMS = """
exam_lines AS (
  SELECT * FROM exam_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
exams AS (
  SELECT exam_id, patient_id, device_id, exam_type, exam_timestamp,
         CAST(image_quality_score AS DECIMAL(4,2)) AS image_quality_score, outcome_label, source_file, line_no
  FROM (
    SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY source_file, line_no) AS rn
    FROM exam_lines
    WHERE exam_id IS NOT NULL AND patient_id IS NOT NULL AND device_id IS NOT NULL AND exam_timestamp IS NOT NULL
      AND image_quality_score IS NOT NULL AND NOT isnan(image_quality_score)
      AND image_quality_score BETWEEN 0 AND 1)
  WHERE rn = 1)"""

TELEMETRY = """
telemetry_lines AS (
  SELECT * FROM telemetry_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
telemetry AS (
  SELECT device_id, "timestamp",
    CASE WHEN isnan(cpu_utilization) THEN NULL WHEN cpu_utilization < 0 THEN 0.0
         WHEN cpu_utilization > 100 THEN 100.0 ELSE cpu_utilization END AS cpu_utilization,
    CASE WHEN isnan(memory_utilization) THEN NULL WHEN memory_utilization < 0 THEN 0.0
         WHEN memory_utilization > 100 THEN 100.0 ELSE memory_utilization END AS memory_utilization,
    CASE WHEN error_count < 0 THEN 0 ELSE error_count END AS error_count,
    uptime_flag, uptime_seconds, source_file, line_no
  FROM telemetry_lines WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL)"""

MODELING = """
modeling AS (
  SELECT e.exam_id, e.patient_id, CAST(p.age AS INTEGER) AS age, p.sex, p.risk_category, e.device_id, e.exam_type,
         e.exam_timestamp, CAST(e.image_quality_score AS DOUBLE) AS image_quality_score, e.outcome_label,
         CASE WHEN e.outcome_label = 'follow_up_required' THEN 1 ELSE 0 END AS target
  FROM exams e JOIN patients p USING (patient_id))"""

FEATURES = """
features AS (
  SELECT device_id, "timestamp", source_file, line_no, cpu_utilization, memory_utilization, error_count, uptime_flag,
    avg(cpu_utilization) OVER w AS cpu_roll_mean,
    coalesce(stddev_samp(cpu_utilization) OVER w, 0.0) AS cpu_roll_std,
    avg(memory_utilization) OVER w AS mem_roll_mean,
    coalesce(stddev_samp(memory_utilization) OVER w, 0.0) AS mem_roll_std,
    cpu_utilization - avg(cpu_utilization) OVER w AS cpu_deviation,
    memory_utilization - avg(memory_utilization) OVER w AS mem_deviation,
    CAST(sum(error_count) OVER w AS BIGINT) AS error_roll_sum
  FROM telemetry
  WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", source_file, line_no
               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))"""

SCORED = """
raw_scores AS (
  SELECT *, -round(abs(coalesce(cpu_deviation, 0.0)) + abs(coalesce(mem_deviation, 0.0))
                   + 10.0 * coalesce(CAST(error_roll_sum AS DOUBLE), 0.0), 6) AS anomaly_score
  FROM features),
threshold AS (SELECT quantile_cont(anomaly_score, 0.05) AS t FROM raw_scores),
scored AS (
  SELECT r.*, CASE WHEN r.anomaly_score < t.t THEN 1 ELSE 0 END AS anomaly_flag FROM raw_scores r, threshold t)"""

SUMMARY = """
summary AS (
  SELECT device_id, count(anomaly_flag) AS total_readings, CAST(sum(anomaly_flag) AS BIGINT) AS anomaly_count,
         round_even(100.0 * sum(anomaly_flag) / count(anomaly_flag), 2) AS anomaly_rate_pct_raw
  FROM scored GROUP BY device_id),
summary2 AS (
  SELECT device_id, total_readings, anomaly_count,
         round_even(CAST(anomaly_count AS DOUBLE) * 100.0 / CAST(total_readings AS DOUBLE) * 100.0, 0) / 100.0
           AS anomaly_rate_pct
  FROM summary)"""

STANDIN = """
standin AS (
  SELECT exam_id, target, CAST((CASE risk_category WHEN 'low' THEN 15 WHEN 'medium' THEN 30 WHEN 'high' THEN 55
                                 ELSE 0 END + age % 20 + exam_id % 17) AS DOUBLE) / 100.0 AS p
  FROM modeling),
preds AS (
  SELECT 'logistic_regression' AS model, target, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS prediction FROM standin
  UNION ALL
  SELECT 'random_forest' AS model, target, CASE WHEN p > 0.6 THEN 1 ELSE 0 END AS prediction FROM standin),
cells AS (
  SELECT model, sum(CASE WHEN target = 1 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
         sum(CASE WHEN target = 0 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS fp,
         sum(CASE WHEN target = 1 AND prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS fn,
         sum(CASE WHEN target = 0 AND prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn
  FROM preds GROUP BY model),
bm AS (
  SELECT model, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
  FROM cells),
bin_metrics AS (
  SELECT model, accuracy, precision, recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score FROM bm)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


MODELING_DATASET_SQL = _with(PATIENTS, EXAMS, MODELING) + "SELECT * FROM modeling"

FEED_JSON_RECORDS_SQL = _with(PATIENTS) + "SELECT patient_id, age, sex, risk_category FROM patients"

UPSERT_DIM_PATIENTS_SQL = _with(PATIENTS.replace("ORDER BY source_file, line_no) AS rn",
                                                 "ORDER BY source_file DESC, line_no DESC) AS rn")) + \
    "SELECT patient_id, age, sex, risk_category FROM patients"

UPSERT_FACT_EXAMS_SQL = _with(EXAMS.replace("ORDER BY source_file, line_no) AS rn",
                                            "ORDER BY source_file DESC, line_no DESC) AS rn")) + \
    "SELECT exam_id, patient_id, device_id, exam_type, exam_timestamp, image_quality_score, outcome_label FROM exams"

PATIENT_FEATURES_SQL = _with(PATIENTS, EXAMS) + """
SELECT p.patient_id, CAST(p.age AS INTEGER) AS age, p.sex, p.risk_category, count(e.exam_id) AS total_exams,
       avg(CAST(e.image_quality_score AS DOUBLE)) AS avg_image_quality,
       count(CASE WHEN e.outcome_label = 'follow_up_required' THEN 1 END) AS follow_up_count
FROM patients p LEFT JOIN exams e USING (patient_id)
GROUP BY p.patient_id, p.age, p.sex, p.risk_category"""

DEVICE_UPTIME_STATS_SQL = _with(TELEMETRY) + """
SELECT device_id, count(*) AS telemetry_points, avg(cpu_utilization) AS avg_cpu_usage,
       avg(memory_utilization) AS avg_memory_usage, CAST(sum(error_count) AS BIGINT) AS total_errors,
       max(uptime_seconds) AS max_uptime_seconds
FROM telemetry GROUP BY device_id"""

DEVICE_ERROR_SUMMARY_SQL = _with(TELEMETRY) + """
SELECT device_id, CAST(sum(error_count) AS BIGINT) AS total_errors, avg(cpu_utilization) AS avg_cpu_usage,
       avg(memory_utilization) AS avg_memory_usage
FROM telemetry GROUP BY device_id"""

EXAM_VOLUME_BY_DAY_SQL = _with(PATIENTS, EXAMS) + """
SELECT CAST(exam_timestamp AS DATE) AS exam_date, count(*) AS exam_count FROM exams GROUP BY 1"""

FOLLOW_UP_RATE_BY_RISK_SQL = _with(PATIENTS, EXAMS, MODELING) + """
SELECT risk_category, count(*) AS total_exams,
       count(CASE WHEN outcome_label = 'follow_up_required' THEN 1 END) AS follow_up_exams,
       CAST((20000 * count(CASE WHEN outcome_label = 'follow_up_required' THEN 1 END) + count(*))
            // (2 * count(*)) AS DOUBLE) / 100.0 AS follow_up_rate_pct
FROM modeling GROUP BY risk_category"""

ERRORS_BEFORE_EXAM_SQL = _with(PATIENTS, EXAMS, TELEMETRY) + """
SELECT e.exam_id, e.device_id, e.exam_timestamp, CAST(e.image_quality_score AS DOUBLE) AS image_quality_score,
       count(t.device_id) AS readings_72h, CAST(coalesce(sum(t.error_count), 0) AS BIGINT) AS errors_72h
FROM exams e LEFT JOIN telemetry t
  ON t.device_id = e.device_id AND t."timestamp" >= e.exam_timestamp - INTERVAL 72 HOUR
 AND t."timestamp" < e.exam_timestamp
GROUP BY e.exam_id, e.device_id, e.exam_timestamp, e.image_quality_score"""

RESOURCE_PROJECTION_SQL = _with(PATIENTS) + """
SELECT patient_id, '{"resourceType":"Patient","id":"' || CAST(patient_id AS VARCHAR) || '","gender":"'
       || CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' ELSE 'unknown' END
       || '","riskCategory":' || to_json(risk_category) || '}' AS resource
FROM patients"""

ROW_AND_DISTINCT_COUNTS_SQL = _with(PATIENTS, EXAMS, TELEMETRY, MODELING) + """
SELECT 'patients' AS metric, count(*) AS value FROM patients
UNION ALL SELECT 'exams', count(*) FROM exams
UNION ALL SELECT 'telemetry', count(*) FROM telemetry
UNION ALL SELECT 'modeling_rows', count(*) FROM modeling
UNION ALL SELECT 'telemetry_devices', count(DISTINCT device_id) FROM telemetry"""

CLASS_DISTRIBUTION_SQL = _with(PATIENTS, EXAMS, MODELING) + """
SELECT outcome_label, count(*) AS exam_count, count(*) / sum(count(*)) OVER () AS share
FROM modeling WHERE outcome_label IS NOT NULL GROUP BY outcome_label"""


def _null_counts(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, floating in cols:
        cond = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if floating else "")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"count(CASE WHEN {cond} THEN 1 END) AS null_count, count(*) AS row_count FROM {table}")
    return "\nUNION ALL ".join(parts)


_P_COLS = [("patient_id", False), ("age", False), ("sex", False), ("risk_category", False)]
_E_COLS = [("exam_id", False), ("patient_id", False), ("device_id", False), ("exam_type", False),
           ("exam_timestamp", False), ("image_quality_score", True), ("outcome_label", False)]
_T_COLS = [("device_id", False), ("timestamp", False), ("cpu_utilization", True), ("memory_utilization", True),
           ("error_count", False), ("uptime_flag", False), ("uptime_seconds", False)]
_LINE = [("source_file", False), ("line_no", False)]

NULL_COUNTS_SQL = "\nUNION ALL ".join([
    _null_counts("patient_feed", _P_COLS + _LINE), _null_counts("exam_feed", _E_COLS + _LINE),
    _null_counts("telemetry_feed", _T_COLS + _LINE)])


def _null_audit(table: str, cols: list[tuple[str, bool]]) -> str:
    items = ", ".join(
        f"CASE WHEN \"{c}\" IS NULL{' OR isnan(\"' + c + '\")' if f else ''} THEN '{c}' END" for c, f in cols)
    return (f"SELECT '{table}' AS table_name, source_file, line_no, list_filter([{items}], lambda x: x IS NOT NULL) "
            f"AS null_columns FROM (SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY source_file, line_no) = 1)")


FEED_NULL_AUDIT_SQL = "SELECT * FROM (" + "\nUNION ALL ".join([
    _null_audit("patient_feed", _P_COLS), _null_audit("exam_feed", _E_COLS),
    _null_audit("telemetry_feed", _T_COLS)]) + ") WHERE len(null_columns) > 0"

UNIQUE_KEY_CHECK_SQL = """
WITH p AS (SELECT * FROM patient_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
e AS (SELECT * FROM exam_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1)
SELECT 'patient_feed' AS table_name, CAST(patient_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM p WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'exam_feed', CAST(exam_id AS VARCHAR), count(*) FROM e WHERE exam_id IS NOT NULL GROUP BY exam_id
HAVING count(*) > 1
UNION ALL
SELECT 'devices', device_id, count(*) FROM devices WHERE device_id IS NOT NULL GROUP BY device_id
HAVING count(*) > 1"""


def _violations(table: str, rules: list[str]) -> str:
    return (f"SELECT '{table}' AS table_name, source_file, line_no, "
            f"len(v) = 0 AS accepted, v AS violations FROM (SELECT source_file, line_no, "
            f"list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL) AS v FROM "
            f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1))")


def _nn(c: str, floating: bool = False) -> str:
    cond = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if floating else "")
    return f"CASE WHEN {cond} THEN 'not_null:{c}' END"


def _len(c: str, n: int) -> str:
    return f"CASE WHEN length(\"{c}\") > {n} THEN 'max_length:{c}' END"


def _abs(c: str, bound: float) -> str:
    return f"CASE WHEN NOT isnan(\"{c}\") AND abs(\"{c}\") >= {bound} THEN 'range:{c}' END"


def _small(c: str) -> str:
    return f"CASE WHEN \"{c}\" < -32768 OR \"{c}\" > 32767 THEN 'range:{c}' END"


CONSTRAINT_CHECK_SQL = "\nUNION ALL ".join([
    _violations("patient_feed", [_nn("patient_id"), _nn("age"), _small("age"), _nn("sex"), _len("sex", 1),
                                 _nn("risk_category"), _len("risk_category", 10)]),
    _violations("exam_feed", [_nn("exam_id"), _nn("patient_id"), _nn("device_id"), _len("device_id", 20),
                              _nn("exam_type"), _len("exam_type", 20), _nn("exam_timestamp"),
                              _abs("image_quality_score", 100), _nn("outcome_label"), _len("outcome_label", 30)]),
    _violations("telemetry_feed", [_nn("device_id"), _len("device_id", 20), _nn("timestamp"),
                                   _abs("cpu_utilization", 1000), _abs("memory_utilization", 1000),
                                   _small("error_count"), _small("uptime_flag")]),
])

ORPHAN_EXAMS_SQL = _with(PATIENTS) + """
SELECT e.exam_id, e.patient_id, e.source_file, e.line_no
FROM (SELECT * FROM exam_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1) e
WHERE e.patient_id IS NULL OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)"""

FOREIGN_KEY_CHECK_SQL = _with(PATIENTS, EXAMS, TELEMETRY) + """
SELECT 'exams.patient_id' AS relation, CAST(patient_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM exams WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY patient_id
UNION ALL
SELECT 'exams.device_id', device_id, count(*) FROM exams
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
GROUP BY device_id
UNION ALL
SELECT 'telemetry.device_id', device_id, count(*) FROM telemetry
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
GROUP BY device_id"""

REQUEST_VALIDATION_SQL = """
SELECT request_id, len(v) = 0 AS valid, v AS violations FROM (
  SELECT request_id, list_filter([
    CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'age' END,
    CASE WHEN sex IS NULL OR sex NOT IN ('M', 'F') THEN 'sex' END,
    CASE WHEN risk_category IS NULL OR risk_category NOT IN ('low', 'medium', 'high') THEN 'risk_category' END,
    CASE WHEN device_id IS NULL THEN 'device_id' END,
    CASE WHEN exam_type IS NULL OR exam_type NOT IN ('abdominal', 'cardiac', 'obstetric', 'vascular')
         THEN 'exam_type' END,
    CASE WHEN image_quality_score IS NULL OR isnan(image_quality_score) OR image_quality_score < 0
              OR image_quality_score > 1 THEN 'image_quality_score' END], lambda x: x IS NOT NULL) AS v
  FROM (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1))"""

TELEMETRY_ROLLING_FEATURES_SQL = _with(TELEMETRY, FEATURES) + """
SELECT device_id, "timestamp", source_file, line_no, cpu_utilization, memory_utilization, error_count, uptime_flag,
       cpu_roll_mean, cpu_roll_std, mem_roll_mean, mem_roll_std, cpu_deviation, mem_deviation, error_roll_sum
FROM features"""

PERCENTILE_FLAG_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
SELECT device_id, "timestamp", source_file, line_no, cpu_utilization, memory_utilization, error_count,
       error_roll_sum, anomaly_score, anomaly_flag FROM scored"""

ANOMALY_SUMMARY_SQL = _with(TELEMETRY, FEATURES, SCORED, SUMMARY) + """
SELECT device_id, total_readings, anomaly_count, anomaly_rate_pct FROM summary2
ORDER BY anomaly_rate_pct DESC, device_id"""

CONTAMINATION_SWEEP_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
, levels AS (SELECT unnest([0.02, 0.05, 0.10]) AS contamination),
q AS (SELECT quantile_cont(anomaly_score, 0.02) AS q02, quantile_cont(anomaly_score, 0.05) AS q05,
             quantile_cont(anomaly_score, 0.10) AS q10 FROM raw_scores),
cuts AS (SELECT contamination, CASE contamination WHEN 0.02 THEN q02 WHEN 0.05 THEN q05 ELSE q10 END AS t
         FROM levels, q),
flags AS (SELECT c.contamination, r.device_id, CASE WHEN r.anomaly_score < c.t THEN 1 ELSE 0 END AS f
          FROM raw_scores r, cuts c)
SELECT CAST(contamination AS DOUBLE) AS contamination, device_id, count(f) AS total_readings,
       CAST(sum(f) AS BIGINT) AS anomaly_count,
       round_even(CAST(sum(f) AS DOUBLE) * 100.0 / CAST(count(f) AS DOUBLE) * 100.0, 0) / 100.0 AS anomaly_rate_pct
FROM flags GROUP BY contamination, device_id"""

ANOMALY_RUN_METRICS_SQL = _with(TELEMETRY, FEATURES, SCORED, SUMMARY) + """
SELECT avg(CAST(anomaly_flag AS DOUBLE)) AS overall_anomaly_rate, avg(anomaly_score) AS mean_anomaly_score,
       min(anomaly_score) AS min_anomaly_score, count(DISTINCT device_id) AS n_devices,
       (SELECT max(anomaly_rate_pct) FROM summary2) AS max_device_anomaly_rate_pct
FROM scored"""

TOP_DEVICE_SERIES_SQL = _with(TELEMETRY, FEATURES, SCORED, SUMMARY) + """
SELECT device_id, "timestamp", source_file, line_no, cpu_utilization, memory_utilization, anomaly_score, anomaly_flag
FROM scored WHERE device_id = (SELECT device_id FROM summary2 ORDER BY anomaly_rate_pct DESC, device_id LIMIT 1)
ORDER BY "timestamp", source_file, line_no"""

MOST_ANOMALOUS_READINGS_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
SELECT CAST(row_number() OVER (ORDER BY anomaly_score, device_id, source_file, line_no) AS INTEGER) AS rank,
       device_id, "timestamp", source_file, line_no, anomaly_score
FROM scored ORDER BY anomaly_score, device_id, source_file, line_no LIMIT 5"""

FLEET_KPIS_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
SELECT count(DISTINCT device_id) AS n_devices, CAST(min("timestamp") AS DATE) AS first_date,
       CAST(max("timestamp") AS DATE) AS last_date,
       100.0 * CAST(sum(anomaly_flag) AS DOUBLE) / count(*) AS overall_anomaly_rate_pct
FROM scored"""

DEVICE_DRILLDOWN_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
SELECT "timestamp", source_file, line_no, cpu_utilization, memory_utilization, error_count, anomaly_score,
       anomaly_flag, CASE WHEN anomaly_flag = 1 THEN 'anomaly' ELSE 'normal' END AS series
FROM scored WHERE device_id = 'DEV-000007'
  AND CAST("timestamp" AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-02-07'
ORDER BY "timestamp" DESC, source_file DESC, line_no DESC"""

DRILLDOWN_KPIS_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
SELECT count(*) AS readings, count(CASE WHEN anomaly_flag = 1 THEN 1 END) AS anomalies,
       coalesce(100.0 * count(CASE WHEN anomaly_flag = 1 THEN 1 END) / nullif(count(*), 0), 0.0)
         AS anomaly_rate_pct
FROM scored WHERE device_id = 'DEV-000007'
  AND CAST("timestamp" AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-02-07'"""

ESCALATION_TIERS_SQL = _with(TELEMETRY, FEATURES, SCORED, SUMMARY) + """
SELECT device_id, anomaly_rate_pct,
       CASE WHEN anomaly_rate_pct > 10 THEN 'escalate' WHEN anomaly_rate_pct >= 5 THEN 'monitor'
            ELSE 'no_action' END AS action
FROM summary2"""

LOW_SAMPLE_FLAG_SQL = _with(TELEMETRY, FEATURES, SCORED, SUMMARY) + """
SELECT device_id, total_readings, anomaly_count, anomaly_rate_pct,
       coalesce(total_readings < 24 AND anomaly_count > 0, false) AS low_sample
FROM summary2"""

SPIKE_EPISODES_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", source_file, line_no) AS idx
  FROM scored),
flagged AS (
  SELECT *, idx - row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", source_file, line_no) AS island
  FROM ordered WHERE anomaly_flag = 1)
SELECT device_id, arg_min(source_file, idx) AS start_source_file, arg_min(line_no, idx) AS start_line_no,
       min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS readings,
       CASE WHEN count(*) >= 2 THEN 'sustained' ELSE 'transient' END AS kind
FROM flagged GROUP BY device_id, island"""

ERROR_CORROBORATION_SQL = _with(TELEMETRY, FEATURES, SCORED) + """
, prev AS (
  SELECT *, lag(error_roll_sum) OVER (PARTITION BY device_id ORDER BY "timestamp", source_file, line_no) AS p
  FROM scored),
per AS (
  SELECT device_id, CAST(sum(anomaly_flag) AS BIGINT) AS anomaly_count,
         count(CASE WHEN anomaly_flag = 1 AND error_count > 0 THEN 1 END) AS anomalies_with_errors,
         count(CASE WHEN anomaly_flag = 1 AND error_roll_sum > p THEN 1 END) AS rising_error_anomalies
  FROM prev GROUP BY device_id)
SELECT device_id, anomaly_count, anomalies_with_errors, rising_error_anomalies,
       anomalies_with_errors > 0 AND rising_error_anomalies > 0 AS prioritized,
       CAST(row_number() OVER (ORDER BY anomalies_with_errors DESC, rising_error_anomalies DESC, device_id)
            AS INTEGER) AS priority_rank
FROM per"""

TELEMETRY_PERCENTILES_SQL = _with(TELEMETRY) + """
SELECT device_id, quantile_cont(cpu_utilization, 0.05) AS cpu_p05, quantile_cont(cpu_utilization, 0.5) AS cpu_p50,
       quantile_cont(cpu_utilization, 0.95) AS cpu_p95, quantile_cont(cpu_utilization, 0.99) AS cpu_p99
FROM telemetry GROUP BY device_id"""

BINARY_METRICS_SQL = _with(PATIENTS, EXAMS, MODELING, STANDIN) + "SELECT * FROM bin_metrics"

CONFUSION_MATRIX_SQL = _with(PATIENTS, EXAMS, MODELING, STANDIN) + """
, grid AS (SELECT m.model, a.actual, p.predicted FROM (SELECT DISTINCT model FROM preds) m,
           (SELECT unnest([0, 1]) AS actual) a, (SELECT unnest([0, 1]) AS predicted) p)
SELECT g.model, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       count(pr.target) AS count
FROM grid g LEFT JOIN preds pr ON pr.model = g.model AND pr.target = g.actual AND pr.prediction = g.predicted
GROUP BY g.model, g.actual, g.predicted"""

SELECT_BEST_MODEL_SQL = _with(PATIENTS, EXAMS, MODELING, STANDIN) + """
SELECT model AS best_model, f1_score FROM bin_metrics
ORDER BY f1_score DESC, CASE WHEN model = 'random_forest' THEN 0 ELSE 1 END LIMIT 1"""

ROC_AUC_SQL = _with(PATIENTS, EXAMS, MODELING, STANDIN) + """
, counts AS (SELECT p, count(CASE WHEN target = 1 THEN 1 END) AS pos, count(CASE WHEN target <> 1 THEN 1 END) AS neg
             FROM standin GROUP BY p),
run AS (SELECT *, sum(pos) OVER (ORDER BY p DESC) AS cum_pos FROM counts)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
         sum(neg * ((cum_pos - pos) + pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM run"""

ROC_CURVE_SQL = _with(PATIENTS, EXAMS, MODELING, STANDIN) + """
, counts AS (SELECT p, count(CASE WHEN target = 1 THEN 1 END) AS pos, count(CASE WHEN target <> 1 THEN 1 END) AS neg
             FROM standin GROUP BY p),
tot AS (SELECT sum(pos) AS n_pos, sum(neg) AS n_neg FROM counts),
run AS (SELECT p, sum(pos) OVER (ORDER BY p DESC) AS cp, sum(neg) OVER (ORDER BY p DESC) AS cn FROM counts)
SELECT CAST('Infinity' AS DOUBLE) AS threshold, CASE WHEN n_neg > 0 THEN 0.0 END AS fpr,
       CASE WHEN n_pos > 0 THEN 0.0 END AS tpr
FROM tot
UNION ALL
SELECT run.p, CAST(cn AS DOUBLE) / nullif(n_neg, 0), CAST(cp AS DOUBLE) / nullif(n_pos, 0) FROM run, tot"""

KNN_RETRIEVE_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))),
d AS (SELECT len(e) AS n, count(*) AS c FROM v GROUP BY 1 ORDER BY c DESC, n LIMIT 1),
ok AS (SELECT v.* FROM v, d WHERE len(v.e) = d.n),
pairs AS (SELECT a.vec_id AS query_id, b.vec_id,
          sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance
          FROM ok a JOIN ok b ON a.vec_id <> b.vec_id)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank FROM pairs)
WHERE rank <= 4"""


_DESCRIBE_NUMERIC = [("exam_id", "bigint"), ("patient_id", "bigint"), ("age", "int"),
                     ("image_quality_score", "double"), ("target", "int")]
_DESCRIBE_TEXT = ["sex", "risk_category", "device_id", "exam_type", "outcome_label"]


def _describe_numeric(c: str, t: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS count, avg({x}) AS mean, "
            f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS p25, "
            f"quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max, "
            f"CAST(NULL AS BIGINT) AS distinct, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq "
            f"FROM modeling")


def _describe_text(c: str) -> str:
    top = f"(SELECT {c} AS v, count(*) AS n FROM modeling WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY n DESC, v LIMIT 1)"
    return (f"SELECT '{c}', 'string', (SELECT count({c}) FROM modeling), NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
            f"(SELECT count(DISTINCT {c}) FROM modeling), (SELECT v FROM {top}), (SELECT n FROM {top})")


DESCRIBE_ALL_SQL = _with(PATIENTS, EXAMS, MODELING) + "\nUNION ALL ".join(
    [_describe_numeric(c, t) for c, t in _DESCRIBE_NUMERIC] + [_describe_text(c) for c in _DESCRIBE_TEXT])


CLASSIFICATION_REPORT_SQL = _with(PATIENTS, EXAMS, MODELING, STANDIN) + """
, per AS (
  SELECT model, tp, fp, fn, tn, tp + fp + fn + tn AS total,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         tp + fn AS s1, tn + fp AS s0
  FROM cells),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             coalesce((tp + tn) / nullif(total, 0), 0) AS acc FROM per)
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model, 'accuracy', acc, acc, acc, CAST(total AS BIGINT) FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total,
                 (f0 * s0 + f1 * s1) / total, CAST(total AS BIGINT) FROM f"""


DEVICE_HOURLY_ROLLUP_SQL = _with(TELEMETRY) + """
SELECT device_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS readings,
       avg(cpu_utilization) AS avg_cpu_usage, avg(memory_utilization) AS avg_memory_usage,
       CAST(sum(error_count) AS BIGINT) AS total_errors, count(CASE WHEN uptime_flag = 0 THEN 1 END) AS down_readings
FROM telemetry GROUP BY 1, 2"""


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {
        "modeling_dataset": MODELING_DATASET_SQL,
        "feed_json_records": FEED_JSON_RECORDS_SQL,
        "upsert_dim_patients": UPSERT_DIM_PATIENTS_SQL,
        "upsert_fact_exams": UPSERT_FACT_EXAMS_SQL,
        "patient_features": PATIENT_FEATURES_SQL,
        "device_uptime_stats": DEVICE_UPTIME_STATS_SQL,
        "device_error_summary": DEVICE_ERROR_SUMMARY_SQL,
        "device_hourly_rollup": DEVICE_HOURLY_ROLLUP_SQL,
        "exam_volume_by_day": EXAM_VOLUME_BY_DAY_SQL,
        "follow_up_rate_by_risk": FOLLOW_UP_RATE_BY_RISK_SQL,
        "errors_before_exam": ERRORS_BEFORE_EXAM_SQL,
        "resource_projection": RESOURCE_PROJECTION_SQL,
        "row_and_distinct_counts": ROW_AND_DISTINCT_COUNTS_SQL,
        "class_distribution": CLASS_DISTRIBUTION_SQL,
        "describe_all": DESCRIBE_ALL_SQL,
        "null_counts": NULL_COUNTS_SQL,
        "feed_null_audit": FEED_NULL_AUDIT_SQL,
        "unique_key_check": UNIQUE_KEY_CHECK_SQL,
        "constraint_check": CONSTRAINT_CHECK_SQL,
        "orphan_exams": ORPHAN_EXAMS_SQL,
        "foreign_key_check": FOREIGN_KEY_CHECK_SQL,
        "request_validation": REQUEST_VALIDATION_SQL,
        "telemetry_rolling_features": TELEMETRY_ROLLING_FEATURES_SQL,
        "percentile_flag": PERCENTILE_FLAG_SQL,
        "anomaly_summary": ANOMALY_SUMMARY_SQL,
        "contamination_sweep": CONTAMINATION_SWEEP_SQL,
        "anomaly_run_metrics": ANOMALY_RUN_METRICS_SQL,
        "top_device_series": TOP_DEVICE_SERIES_SQL,
        "most_anomalous_readings": MOST_ANOMALOUS_READINGS_SQL,
        "fleet_kpis": FLEET_KPIS_SQL,
        "device_drilldown": DEVICE_DRILLDOWN_SQL,
        "drilldown_kpis": DRILLDOWN_KPIS_SQL,
        "escalation_tiers": ESCALATION_TIERS_SQL,
        "low_sample_flag": LOW_SAMPLE_FLAG_SQL,
        "spike_episodes": SPIKE_EPISODES_SQL,
        "error_corroboration": ERROR_CORROBORATION_SQL,
        "telemetry_percentiles": TELEMETRY_PERCENTILES_SQL,
        "binary_metrics": BINARY_METRICS_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "classification_report": CLASSIFICATION_REPORT_SQL,
        "select_best_model": SELECT_BEST_MODEL_SQL,
        "roc_auc": ROC_AUC_SQL,
        "roc_curve": ROC_CURVE_SQL,
    }
