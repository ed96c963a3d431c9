"""Reference DuckDB SQL for the stored tables, used by tests to verify job output."""

from churnloom.encoding.plain_sql import NAN_AS_NULL
from churnloom.evaluation.plain_sql import LABELLED_SCORES, best_f1, rank_sum_auc_sql
from churnloom.features.plain_sql import SETTLED_LINES, yearly_features_sql
from churnloom.sources.schemas import (
    NORMALIZED_SCHEMAS,
    STACKED_TABLE_BY_NAME,
    TABLE_SCHEMAS,
)

FEATURE_TABLE = yearly_features_sql(2020)

_UNSTACKED_CTES = ",\n".join(
    f"""{name} AS (SELECT {", ".join(column.split()[0] for column in NORMALIZED_SCHEMAS[name].split(","))}
                   FROM {stacked_table} WHERE table_name = '{name}')"""
    for name, stacked_table in STACKED_TABLE_BY_NAME.items()
)

FEATURE_TABLE_FROM_NORMALIZED = f"""
WITH {_UNSTACKED_CTES},
assigned AS (SELECT * EXCLUDE (provider_organization_name, organization_flag) FROM member_pcp_month_fact),
providers AS (SELECT * EXCLUDE (specialty_desc, primary_region) FROM provider_history_dim),
cases AS (SELECT * EXCLUDE (history_steps) FROM member_crm_case_fact)
FROM (
    WITH member_month_fact AS (
        FROM member_month_keyed
        JOIN product_dim USING (product_key)
        JOIN age_gender_dim USING (age_gender_key)
    ),
    eligibility_fact AS (FROM eligibility_keyed JOIN eligibility_detail_dim USING (eligibility_detail_key)),
    county_svi AS (FROM county_dim LEFT JOIN vw_datascience_svi ON fips = fips_county_code),
    member_condition_fact AS (
        FROM cchg_identification_bridge
        LEFT JOIN cchg_identification_fact USING (cchg_identification_key)
        LEFT JOIN cchg_detail_dim USING (cchg_detail_key)
        LEFT JOIN cchg_category_dim ON cchg_category_key = primary_cchg_category_key
    ),
    member_pcp_month_fact AS (FROM assigned JOIN provider_organization_dim USING (provider_organization_key)),
    provider_history_dim AS (
        SELECT * REPLACE (specialty_key AS primary_specialty_key)
        FROM providers
        LEFT JOIN specialty_dim ON specialty_key = primary_specialty_key
        LEFT JOIN care_delivery_zip_to_region ON zip_code_name = physical_zip_code
    ),
    member_crm_case_fact AS (
        SELECT *, [history_step] AS history_steps
        FROM cases
        JOIN member_crm_case_detail_dim USING (member_crm_case_detail_key)
        JOIN member_crm_case_history_bridge USING (member_crm_case_key)
    ),
    claim_line_fact AS (FROM claim_line_keyed JOIN claim_detail_dim USING (claim_detail_key))
    FROM ({FEATURE_TABLE})
)
"""

FEATURE_TABLE_BACKFILL = " UNION ALL ".join(
    f"SELECT DATE '{year}-08-31' AS window_stop, * FROM ({yearly_features_sql(year)})"
    for year in (2020, 2021, 2022, 2023)
)

CLAIM_TOTALS_INCREMENTAL = f"""
SELECT member_id, date_trunc('month', service_thru_date)::DATE AS service_month, claim_status_code,
       count(*) AS line_count, sum(billed_amt)::DECIMAL(28, 2) AS billed_amt,
       sum(member_denial_amt)::DECIMAL(28, 2) AS member_denial_amt,
       sum(net_allowed_amt)::DECIMAL(28, 2) AS net_allowed_amt, max(load_date) AS last_load_date
FROM ({SETTLED_LINES}) GROUP BY ALL
"""

TRAINING_ROWS_UPSERT = f"""
SELECT * REPLACE ({NAN_AS_NULL}) FROM stored_features
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY window_stop DESC, features_id DESC) = 1
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in map(str.split, TABLE_SCHEMAS["stored_features"].split(","))
    if dtype == "string"
)

KEYED_CSV_ROUND_TRIP = (
    f"SELECT * REPLACE ({NAN_AS_NULL}, {_EMPTY_AS_NULL}) FROM stored_features"
)

RUN_STORE_LOOKUP = """
SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM stored_scores
WHERE result_set = 'future' QUALIFY run_date = max(run_date) OVER (PARTITION BY model_id)
"""

_FUTURE_SCORES = f"(FROM {LABELLED_SCORES} WHERE result_set = 'future')"

HOLDOUT_REPORT = f"""
SELECT run_id, positives + negatives AS row_count, positives, roc_auc, flagged, flagged_precision,
       best_threshold, best_f1, tp, fp, fn, tn
FROM (
    SELECT run_id, count(*) FILTER (score > 0.6576::DOUBLE) AS flagged,
           coalesce(avg(quit_plan) FILTER (score > 0.6576::DOUBLE), 0) AS flagged_precision
    FROM {_FUTURE_SCORES} GROUP BY run_id
)
JOIN ({rank_sum_auc_sql("run_id", _FUTURE_SCORES)}) USING (run_id)
JOIN ({best_f1("run_id", _FUTURE_SCORES)}) USING (run_id)
"""

STORED_RUN_REVIEW = f"""
SELECT model_id, run_id,
       count(*) FILTER (label IS NOT NULL AND chance IS NOT NULL) AS paired,
       count(label) - paired AS label_only, count(chance) - paired AS score_only,
       threshold, threshold_source, count(*) FILTER (chance > threshold) AS flagged,
       count(*) FILTER (chance > threshold AND label = 1) AS tp,
       count(*) FILTER (chance > threshold AND label = 0) AS fp,
       count(*) FILTER (chance <= threshold AND label = 1) AS fn,
       count(*) FILTER (chance <= threshold AND label = 0) AS tn
FROM (
    SELECT model_id, run_id, if(quit_plan IN (0, 1), quit_plan, NULL) AS label,
           if(score BETWEEN 0 AND 1 AND NOT isnan(score), score, NULL) AS chance,
           coalesce(best_threshold, 0.6576::DOUBLE) AS threshold,
           if(best_threshold IS NULL, 'default', 'model') AS threshold_source
    FROM stored_scores
    LEFT JOIN ({best_f1("model_id", f"(FROM {LABELLED_SCORES} WHERE result_set = 'test')")}) USING (model_id)
    WHERE result_set = 'future'
)
GROUP BY model_id, run_id, threshold, threshold_source
"""
