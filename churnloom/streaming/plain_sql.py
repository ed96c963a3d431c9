"""Reference DuckDB queries that the tests use to verify each stream's final output."""

from churnloom.evaluation.plain_sql import CONFUSION_GRID, VALID_SCORES
from churnloom.features.plain_sql import (
    CLAIM_TOTALS,
    ZIP_COUNTY_RECORDS,
    ELIGIBLE_MEMBER_MONTHS,
    MONTHLY_LABELS,
    SETTLED_LINES,
)

STREAM_CLAIM_TOTALS = f"""
SELECT member_id, {CLAIM_TOTALS} FROM ({SETTLED_LINES})
WHERE service_thru_date BETWEEN DATE '2020-12-01' AND DATE '2022-05-31' GROUP BY member_id
"""

STREAM_CONTACT_COUNTS = """
SELECT member_key, date_trunc('month', create_date_time)::DATE AS contact_month,
       count(*) AS case_count, sum(len(history_steps))::BIGINT AS contact_count,
       max(create_date_time)::DATE AS last_case_date
FROM member_crm_case_fact
WHERE member_key IS NOT NULL AND member_crm_case_detail_key IS NOT NULL
  AND create_date_time IS NOT NULL AND len(history_steps) > 0
GROUP BY ALL
"""

STREAM_MONTHLY_ENROLMENT = f"""
SELECT member_month_date, product_type_code, count(*) AS member_months,
       count(DISTINCT member_id) AS members
FROM ({ELIGIBLE_MEMBER_MONTHS}) GROUP BY ALL
"""

STREAM_ZIP_MODAL_COUNTY = f"""
SELECT zip_code, county_key, count(DISTINCT member_key) AS member_count
FROM ({ZIP_COUNTY_RECORDS}) GROUP BY zip_code, county_key
QUALIFY rank() OVER (PARTITION BY zip_code ORDER BY -member_count, county_key) = 1
"""

STREAM_CHURN_LABELS = f"FROM ({MONTHLY_LABELS}) WHERE month(snapshot_month) = 8"

STREAM_CONFUSION_GRID = CONFUSION_GRID

STREAM_LATEST_SCORES = f"""
SELECT model_id, member_id, run_date, run_id, features_id, score,
       (score > 0.6576::DOUBLE)::INT AS flagged
FROM {VALID_SCORES} WHERE result_set = 'future'
QUALIFY row_number() OVER (
    PARTITION BY model_id, member_id ORDER BY run_date DESC, score DESC, features_id) = 1
"""
