"""DuckDB reference queries that the tests use to verify the encoding jobs."""

from churnloom.encoding.spec import MEMBER_SPEC

IS_TRAINING = "window_stop < DATE '2018-01-01'"

DOUBLE_COLUMNS = [name for name in MEMBER_SPEC.names("interval") if name != "age"]
NAN_AS_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in DOUBLE_COLUMNS
)


def _unpivot_sql(col_names: list[str], sql_type: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT features_id, window_stop, member_id, quit_plan, {IS_TRAINING} AS training,
                   '{name}' AS feature, '{MEMBER_SPEC.kind_of(name)}' AS kind,
                   {MEMBER_SPEC.inputs.index(name)} AS place, {name}::{sql_type} AS raw
            FROM stored_features"""
        for name in col_names
    )


def _pivot_sql(value_expr: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}"
        for name in MEMBER_SPEC.numeric
    )


_ENCODING_CTES = rf"""
WITH numbers AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS value FROM ({_unpivot_sql(MEMBER_SPEC.numeric, "DOUBLE")})
),
learned AS (
    SELECT feature, kind, place, if(kind = 'count', 0, median(value) FILTER (training)) AS fill,
           min(value) FILTER (training) AS lowest, max(value) FILTER (training) AS highest
    FROM numbers GROUP BY feature, kind, place
),
filled AS (
    SELECT features_id, training, feature, if(fill IS NULL, NULL, coalesce(value, fill)) AS value
    FROM numbers JOIN learned USING (feature)
),
categories AS (
    SELECT *, coalesce(raw, 'missing_value') AS term FROM ({_unpivot_sql(MEMBER_SPEC.nominal, "TEXT")})
),
terms AS (
    SELECT features_id, training, feature, kind, place, term FROM categories
    UNION ALL
    SELECT features_id, {IS_TRAINING}, 'contact_topics', 'list', 99,
           unnest(regexp_extract_all(contact_topics, '[^\pZ\t-\r\x{{85}}]+'))
    FROM stored_features
),
vocabulary AS (
    SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY term) - 1)::INT AS term_index
    FROM (SELECT DISTINCT feature, kind, place, term FROM terms WHERE training)
),
slots AS (
    SELECT (row_number() OVER (ORDER BY place, term) - 1)::INT AS slot, *
    FROM (SELECT feature, kind, place, NULL AS term FROM learned WHERE fill IS NOT NULL
          UNION ALL SELECT feature, kind, place, term FROM vocabulary)
)
"""

NORMALIZE_FEATURE_TYPES = f"""
SELECT * REPLACE ({NAN_AS_NULL}, {", ".join(f"{n}::TEXT AS {n}" for n in MEMBER_SPEC.nominal)})
FROM stored_features
"""

IMPUTE_NUMERIC_FEATURES = f"""{_ENCODING_CTES}
SELECT features_id, {_pivot_sql("value")} FROM filled GROUP BY features_id
"""

STANDARDIZE_NUMERIC_FEATURES = f"""{_ENCODING_CTES},
scales AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM filled WHERE training GROUP BY feature
)
SELECT features_id, {_pivot_sql("(value - mean) / spread")}
FROM filled JOIN scales USING (feature) GROUP BY features_id
"""

ONE_HOT_CATEGORIES = f"""{_ENCODING_CTES}
SELECT features_id, feature, term AS category, term_index AS category_index,
       (SELECT count(*) FROM vocabulary v WHERE v.feature = c.feature)::INT AS width
FROM categories c LEFT JOIN vocabulary USING (feature, term)
"""

COUNT_LIST_TOKENS = f"""{_ENCODING_CTES}
SELECT features_id, term AS token, term_index AS token_index, count(*) AS token_count
FROM terms JOIN vocabulary USING (feature, term) WHERE feature = 'contact_topics' GROUP BY ALL
"""

ENCODED_FEATURE_NAMES = f"""{_ENCODING_CTES}
SELECT slot, feature, kind, coalesce(feature || '_' || term, feature) AS slot_name FROM slots
"""

ENCODE_FEATURES = f"""{_ENCODING_CTES}
SELECT features_id, slot, value FROM filled JOIN slots USING (feature) WHERE value != 0
UNION ALL
SELECT features_id, slot, count(*) FROM terms JOIN slots USING (feature, term) GROUP BY ALL
"""

FEATURE_COVERAGE_REPORT = f"""{_ENCODING_CTES}
SELECT feature, n.kind, count(*) FILTER (training AND value IS NULL) AS training_missing,
       count(*) FILTER (NOT training AND value IS NULL) AS later_missing, NULL::BIGINT AS categories,
       count(value) FILTER (NOT training AND (value BETWEEN lowest AND highest) IS NOT TRUE)
           AS later_unseen
FROM numbers n JOIN learned USING (feature) GROUP BY feature, n.kind
UNION ALL
SELECT feature, c.kind, count(*) FILTER (training AND raw IS NULL),
       count(*) FILTER (NOT training AND raw IS NULL), count(DISTINCT term_index),
       count(*) FILTER (term_index IS NULL)
FROM categories c LEFT JOIN vocabulary USING (feature, term) GROUP BY feature, c.kind
"""

CHURN_BY_SEGMENT = f"""{_ENCODING_CTES}
SELECT window_stop, feature, term AS category, count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (quit_plan = 1) AS leavers, leavers / members AS churn_rate
FROM categories GROUP BY window_stop, feature, term
"""
