"""DuckDB SQL reference implementations of the warehouse reports, used to test the Spark jobs.

The queries favour clarity over performance and share no logic with the Spark code.
"""

from churnloom.features.audits import FOREIGN_KEYS

ELIGIBLE_MEMBER_MONTHS = """
SELECT DISTINCT m.member_month_key, m.member_key, p.member_id, m.member_month_date,
       m.product_type_code, m.age_years AS age, s.from_date, s.thru_date
FROM (FROM member_month_fact
      WHERE member_month_status_desc = 'Active' AND primacy_order = 1
        AND product_type_code IN (7, 8, 9) AND age_years > 18) m
JOIN (FROM member_dim WHERE date_of_death IS NULL) p USING (member_key)
JOIN (FROM eligibility_fact
      WHERE primacy_order = 1 AND void_flag = 'N' AND deleted_flag = 'N') s USING (eligibility_key)
"""

ZIP_COUNTY_RECORDS = """
SELECT physical_zip_code[1:5] AS zip_code, physical_county_key AS county_key, member_key,
       update_date::DATE AS recorded
FROM member_history_dim
WHERE length(regexp_replace(physical_zip_code, ' +$', '')) >= 5
  AND physical_county_key IN (SELECT county_key FROM county_svi WHERE county_key != 0)
"""

SETTLED_LINES = """
SELECT h.member_id, c.*
FROM claim_line_fact c JOIN member_history_dim h USING (member_history_key)
WHERE claim_type_code IN (1, 3, 5) AND claim_status_code IN (2, 4)
  AND service_thru_date IS NOT NULL
"""

CLAIM_TOTALS = """
count(DISTINCT claim_number) FILTER (claim_status_code = 2) AS denied_count,
(sum(billed_amt) FILTER (claim_status_code = 2))::DOUBLE AS denied_amt,
count(DISTINCT claim_number) FILTER (claim_status_code = 4) AS paid_count,
(sum(member_denial_amt) FILTER (claim_status_code = 4))::DOUBLE AS member_amt,
(sum(net_allowed_amt) FILTER (claim_status_code = 4))::DOUBLE AS allowed_amt
"""


def _distance_sql(from_prefix: str, to_prefix: str) -> str:
    """Build SQL for great-circle distance in km via chord length, given two column prefixes."""
    x1, y1, x2, y2 = (
        f"radians({p}{c})"
        for p in (from_prefix, to_prefix)
        for c in ("longitude", "latitude")
    )
    chord = f"""sqrt(
        (cos({y1}) * cos({x1}) - cos({y2}) * cos({x2})) ** 2
        + (cos({y1}) * sin({x1}) - cos({y2}) * sin({x2})) ** 2 + (sin({y1}) - sin({y2})) ** 2)"""
    return f"""CASE WHEN isfinite({x1} + {y1} + {x2} + {y2})
               THEN 2 * 6371.008 * asin(least({chord} / 2, 1)) END"""


def _feature_ctes(year: int) -> str:
    """Build a WITH clause containing every feature step for January to August of `year`."""
    return f"""
WITH eligible AS ({ELIGIBLE_MEMBER_MONTHS}),
tallies AS (
    SELECT zip_code, county_key, count(DISTINCT member_key) AS member_count
    FROM ({ZIP_COUNTY_RECORDS}) WHERE recorded < DATE '{year}-08-31' GROUP BY ALL
),
homes AS (
    SELECT h.*, physical_zip_code[1:5] AS zip5,
           if(physical_county_key != 0, physical_county_key,
              (SELECT first(county_key ORDER BY member_count DESC, county_key)
               FROM tallies WHERE zip_code = h.physical_zip_code[1:5])) AS county
    FROM member_history_dim h WHERE DATE '{year}-08-31' BETWEEN from_date AND thru_date
),
cohort AS (
    SELECT DISTINCT e.member_id, e.member_month_key, e.member_key,
           m.member_month_year_month AS most_recent_member_year_month,
           e.product_type_code, m.product_type_name, m.product_name, e.from_date, e.thru_date,
           e.age, m.cms_age_range_code, upper(m.cms_age_range_desc) AS cms_age_range_desc,
           m.gender_code, h.physical_longitude AS member_physical_longitude,
           h.physical_latitude AS member_physical_latitude, h.zip5 AS member_physical_zip_code,
           h.physical_county_name AS county_name, h.physical_postal_state_code AS state_code,
           COLUMNS('^rpl_'), h.esrd_flag AS member_esrd_flag,
           s.medical_coverage_flag AS part_c_flag, s.pharmacy_coverage_flag AS part_d_flag
    FROM (FROM eligible WHERE member_month_date = DATE '{year}-08-01') e
    JOIN (SELECT *, age_years AS age FROM member_month_fact) m
         USING (member_month_key, product_type_code, age)
    JOIN (FROM eligibility_fact WHERE void_flag = 'N' AND deleted_flag = 'N') s USING (eligibility_key)
    JOIN homes h USING (member_history_key)
    LEFT JOIN (FROM county_svi WHERE DATE '{year}-08-01' BETWEEN from_date AND thru_date) r
           ON r.county_key = h.county
),
stayed AS (
    SELECT DISTINCT member_id, member_key, from_date AS ny_from_date, thru_date AS ny_thru_date
    FROM eligible SEMI JOIN cohort USING (member_key)
    WHERE member_month_date = DATE '{year + 1}-08-01'
),
labels AS (
    SELECT DISTINCT member_id, (member_id NOT IN (SELECT member_id FROM stayed))::INT AS quit_plan
    FROM cohort
),
profiles AS (
    SELECT c.member_key, c.member_month_key,
           if(cchg_grouping_code = 1, 0, cchg_category_cnt)::BIGINT AS cc_disease_cnt,
           cchg_grouping_code AS cchg_cat_rollup_code, cchg_grouping_desc AS cchg_cat_rollup_desc,
           if(cchg_grouping_code = 1, 999, cchg_category_code) AS cchg_cat,
           cchg_category_desc AS cchg_desc,
           f.* EXCLUDE (member_month_key, cchg_category_cnt, cchg_grouping_code,
                        cchg_grouping_desc, cchg_category_code, cchg_category_desc)
    FROM cohort c LEFT JOIN member_condition_fact f ON f.member_month_key = c.member_month_key
),
attributed AS (
    SELECT c.member_key, c.most_recent_member_year_month,
           upper(a.provider_organization_name) AS provider_organization_name,
           a.organization_flag, a.month_date, upper(d.provider_full_name) AS practitioner_full_name,
           d.physical_longitude AS practitioner_physical_longitude,
           d.physical_latitude AS practitioner_physical_latitude,
           d.provider_type_code AS practitioner_provider_type_code,
           d.provider_type_desc AS practitioner_provider_type_desc,
           d.primary_region AS practitioner_primary_region,
           upper(p.provider_full_name) AS practice_full_name,
           d.specialty_desc AS practitioner_primary_specialty_desc
    FROM cohort c
    JOIN member_pcp_month_fact a USING (member_key)
    JOIN provider_history_dim d ON d.provider_history_key = a.practitioner_provider_history_key
    JOIN provider_history_dim p ON p.provider_history_key = a.practice_provider_history_key
    WHERE a.month_date BETWEEN c.from_date AND c.thru_date
      AND (a.month_date_key::TEXT)[1:6] = c.most_recent_member_year_month::TEXT
      AND a.provider_organization_key IS NOT NULL AND d.primary_specialty_key IS NOT NULL
),
contacts AS (
    SELECT member_key, sum(len(history_steps))::BIGINT AS contact_count
    FROM member_crm_case_fact JOIN cohort USING (member_key)
    WHERE year(create_date_time) = {year} AND month(create_date_time) <= 8
      AND member_crm_case_detail_key IS NOT NULL AND len(history_steps) > 0
    GROUP BY ALL
),
claims AS (
    SELECT member_id, claim_status_code, {CLAIM_TOTALS}
    FROM ({SETTLED_LINES}) JOIN cohort USING (member_id)
    WHERE service_thru_date BETWEEN DATE '{year - 2}-12-01' AND DATE '{year}-05-31'
    GROUP BY ALL
),
denied AS (SELECT member_id, denied_count, denied_amt FROM claims WHERE claim_status_code = 2),
paid AS (
    SELECT member_id, paid_count, member_amt, allowed_amt FROM claims WHERE claim_status_code = 4
)
"""


def yearly_features_sql(year: int) -> str:
    """Build the feature table query for January to August of `year`."""
    ranks = ("rpl_theme1", "rpl_theme2", "rpl_theme3", "rpl_theme4", "rpl_themes")
    return f"""{_feature_ctes(year)}
SELECT DISTINCT member_id, product_type_code::TEXT AS product_type_code, product_name, age,
       gender_code, member_physical_zip_code, county_name, state_code,
       {", ".join(f"if(isnan({rank}), NULL, {rank}) AS {rank}" for rank in ranks)},
       member_esrd_flag, part_c_flag, part_d_flag, cc_disease_cnt,
       COLUMNS('^cchg_cat(_rollup_code)?$|_severity_code$')::TEXT,
       COLUMNS('^(high_opioid|polypharmacy|frequent|comorbidity).*_flag$'),
       provider_organization_name, practitioner_full_name, practitioner_provider_type_code,
       practitioner_primary_region, coalesce(contact_count, 0) AS contact_count,
       denied_count, denied_amt, paid_count, member_amt, allowed_amt,
       {_distance_sql("member_physical_", "practitioner_physical_")} AS distance_in_km, quit_plan
FROM cohort
JOIN labels USING (member_id)
JOIN profiles USING (member_key)
LEFT JOIN attributed USING (member_key)
LEFT JOIN contacts USING (member_key)
LEFT JOIN (FROM denied FULL JOIN paid USING (member_id)) USING (member_id)
"""


ZIP_MODAL_COUNTY = f"""{_feature_ctes(2020)}
SELECT *, (rank() OVER (PARTITION BY zip_code ORDER BY -member_count, county_key))::INT AS county_rank
FROM tallies
"""
MEMBER_COHORT = f"{_feature_ctes(2020)} FROM cohort"
NEXT_YEAR_COHORT = f"{_feature_ctes(2020)} FROM stayed"
CHURN_LABEL = f"{_feature_ctes(2020)} FROM labels"
CONDITION_PROFILE = f"{_feature_ctes(2020)} FROM profiles"
PROVIDER_ATTRIBUTION = f"{_feature_ctes(2020)} FROM attributed"
CONTACT_COUNTS = f"{_feature_ctes(2020)} FROM contacts"
DENIED_CLAIMS = f"{_feature_ctes(2020)} FROM denied"
PAID_CLAIMS = f"{_feature_ctes(2020)} FROM paid"

MEMBER_FANOUT_AUDIT = f"""{_feature_ctes(2020)},
ids AS (SELECT DISTINCT member_id, member_key FROM cohort),
conditions AS (
    SELECT DISTINCT * EXCLUDE (member_key, member_month_key) FROM ids JOIN profiles USING (member_key)
),
providers AS (
    SELECT DISTINCT * EXCLUDE (member_key, month_date) FROM ids JOIN attributed USING (member_key)
)
FROM (
    SELECT member_id, count(DISTINCT member_key) AS member_keys,
           count(DISTINCT member_month_key) AS month_rows, count(*) AS cohort_rows,
           (SELECT count(*) FROM conditions v WHERE v.member_id = c.member_id) AS condition_variants,
           (SELECT count(*) FROM providers v WHERE v.member_id = c.member_id) AS provider_variants
    FROM cohort c GROUP BY member_id
)
WHERE greatest(member_keys, month_rows, cohort_rows, condition_variants, provider_variants) > 1
"""

COHORT_FUNNEL = """
WITH outcomes AS (
    SELECT m.member_month_date, CASE
        WHEN p.member_key IS NULL THEN 'no_member'
        WHEN h.member_history_key IS NULL THEN 'no_version'
        WHEN s.eligibility_key IS NULL THEN 'no_span'
        WHEN s.void_flag IS DISTINCT FROM 'N' THEN 'void'
        WHEN s.deleted_flag IS DISTINCT FROM 'N' THEN 'deleted'
        WHEN m.member_month_status_desc IS DISTINCT FROM 'Active' THEN 'inactive'
        WHEN (last_day(m.member_month_date) BETWEEN h.from_date AND h.thru_date) IS NOT TRUE
            THEN 'stale_version'
        WHEN p.date_of_death IS NOT NULL THEN 'dead'
        WHEN (m.primacy_order = 1 AND s.primacy_order = 1) IS NOT TRUE THEN 'secondary'
        WHEN (m.product_type_code IN (7, 8, 9)) IS NOT TRUE THEN 'product'
        WHEN (m.age_years > 18) IS NOT TRUE THEN 'age'
        ELSE 'kept' END AS outcome
    FROM (SELECT DISTINCT * FROM member_month_fact) m
    LEFT JOIN member_dim p ON p.member_key = m.member_key
    LEFT JOIN member_history_dim h ON h.member_history_key = m.member_history_key
    LEFT JOIN eligibility_fact s ON s.eligibility_key = m.eligibility_key
)
SELECT member_month_date, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY member_month_date) AS share
FROM outcomes GROUP BY member_month_date, outcome
"""

MONTHLY_LABELS = f"""
WITH eligible AS ({ELIGIBLE_MEMBER_MONTHS})
SELECT e.member_month_date AS snapshot_month, e.member_id,
       (count(later.member_key) = 0)::INT AS quit_plan
FROM eligible e
JOIN member_month_fact m USING (member_month_key)
JOIN member_history_dim h USING (member_history_key)
LEFT JOIN eligible later ON later.member_key = e.member_key
      AND later.member_month_date = e.member_month_date + INTERVAL 12 MONTH
WHERE last_day(e.member_month_date) BETWEEN h.from_date AND h.thru_date
GROUP BY ALL
"""

MONTHLY_CHURN_RATE = f"""
SELECT snapshot_month AS member_month_date, count(*) AS members, sum(quit_plan)::BIGINT AS leavers,
       avg(quit_plan) AS churn_rate,
       snapshot_month + INTERVAL 12 MONTH IN (SELECT m.member_month_date FROM member_month_fact m)
           AS label_month_loaded
FROM ({MONTHLY_LABELS}) GROUP BY snapshot_month
"""

MEMBER_MONTH_VULNERABILITY = f"""
WITH tallies AS (
    SELECT member_month_date, zip_code, county_key, count(DISTINCT member_key) AS members
    FROM (SELECT DISTINCT member_month_date FROM member_month_fact)
    JOIN ({ZIP_COUNTY_RECORDS}) ON recorded < last_day(member_month_date)
    GROUP BY ALL
),
leaders AS (
    SELECT member_month_date, zip_code, first(county_key ORDER BY members DESC, county_key) AS leader
    FROM tallies GROUP BY ALL
),
located AS (
    SELECT m.member_month_key, m.member_month_date,
           if(physical_county_key != 0, physical_county_key, leader) AS county_key,
           coalesce(physical_county_key, 0) = 0 AS from_zip
    FROM member_month_fact m
    JOIN member_history_dim USING (member_history_key)
    LEFT JOIN leaders l
           ON l.member_month_date = m.member_month_date AND l.zip_code = physical_zip_code[1:5]
)
SELECT DISTINCT l.*, COLUMNS('^rpl_')
FROM located l LEFT JOIN county_svi r
  ON r.county_key = l.county_key AND l.member_month_date BETWEEN r.from_date AND r.thru_date
"""

PRACTITIONER_DISTANCE = f"""
SELECT DISTINCT a.member_key, a.month_date, a.practitioner_provider_history_key,
       h.member_history_key, {_distance_sql("h.physical_", "p.physical_")} AS distance_in_km
FROM member_pcp_month_fact a
JOIN provider_history_dim p ON p.provider_history_key = a.practitioner_provider_history_key
JOIN member_history_dim h
  ON h.member_key = a.member_key AND a.month_date BETWEEN h.from_date AND h.thru_date
"""

_LINES_PER_SNAPSHOT = f"""
(SELECT unnest(generate_series(DATE '2020-01-01', DATE '2023-10-01', INTERVAL 1 MONTH))::DATE
        AS snapshot_month)
JOIN ({SETTLED_LINES})
  ON service_thru_date >= snapshot_month - INTERVAL 20 MONTH
 AND service_thru_date < snapshot_month - INTERVAL 2 MONTH
"""

ROLLING_CLAIM_LOOKBACK = f"""
SELECT member_id, snapshot_month, {CLAIM_TOTALS} FROM {_LINES_PER_SNAPSHOT} GROUP BY ALL
"""

EXACT_LOOKBACK_VOLUMES = f"""
SELECT snapshot_month, claim_status_code, count(*) AS line_count,
       count(DISTINCT claim_number) AS claims, count(DISTINCT member_id) AS members
FROM {_LINES_PER_SNAPSHOT} GROUP BY ALL
"""

WAREHOUSE_LINK_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS source_column, count(*) AS row_count,
               count(*) - count({column}) AS null_rows, count(lost) AS unmatched_rows,
               count(DISTINCT lost) AS unmatched_keys
        FROM (SELECT *, if({column} IN (SELECT {key} FROM {target}), NULL, {column}) AS lost
              FROM {table})"""
    for table, columns in FOREIGN_KEYS.items()
    for column, (target, key) in columns.items()
)
