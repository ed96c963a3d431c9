"""The score reports restated as plain DuckDB SQL, which the tests compare the jobs with."""

VALID_SCORES = "(FROM stored_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))"
LABELLED_SCORES = f"(FROM {VALID_SCORES} WHERE quit_plan IN (0, 1))"


def threshold_sweep_sql(by: str, rows: str = LABELLED_SCORES) -> str:
    """Per set and distinct score, the rows on it, the rows at least as high, and the set's totals."""
    return f"""(
    SELECT *, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           (sum(pos) OVER (PARTITION BY {by}))::BIGINT AS all_pos,
           (sum(neg) OVER (PARTITION BY {by}))::BIGINT AS all_neg,
           lead(pos) OVER down AS next_pos, lead(neg) OVER down AS next_neg,
           row_number() OVER down AS step
    FROM (SELECT {by}, score, count(*) FILTER (quit_plan = 1) AS pos,
                 count(*) FILTER (quit_plan = 0) AS neg
          FROM {rows} GROUP BY ALL)
    WINDOW down AS (PARTITION BY {by} ORDER BY score DESC))"""


def rank_sum_auc_sql(by: str, rows: str = LABELLED_SCORES) -> str:
    """Per set, its label counts and its ROC AUC by the Mann-Whitney rank sum."""
    return f"""
    SELECT {by}, count(*) FILTER (quit_plan = 1) AS positives,
           count(*) FILTER (quit_plan = 0) AS negatives,
           (sum(mid_rank * quit_plan) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
          FROM {rows})
    GROUP BY {by}"""


def best_f1(by: str, rows: str = LABELLED_SCORES) -> str:
    """Per set, the lowest threshold with the best F1 and the confusion counts above it."""
    return f"""
    SELECT {by}, score AS best_threshold, 2 * s.tp / (s.tp + s.fp + all_pos) AS best_f1,
           s.tp - pos AS tp, s.fp - neg AS fp, all_pos - s.tp + pos AS fn, all_neg - s.fp + neg AS tn
    FROM {threshold_sweep_sql(by, rows)} s
    QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY best_f1 DESC, score) = 1"""


def _confusion_matrix_sql(thresholds: str) -> str:
    return f"""
    SELECT run_id, result_set, threshold,
           count(*) FILTER (score > threshold AND quit_plan = 1) AS tp,
           count(*) FILTER (score > threshold AND quit_plan = 0) AS fp,
           count(*) FILTER (score <= threshold AND quit_plan = 1) AS fn,
           count(*) FILTER (score <= threshold AND quit_plan = 0) AS tn
    FROM (SELECT *, unnest([{thresholds}])::TEXT::DOUBLE AS threshold FROM {LABELLED_SCORES})
    GROUP BY ALL"""


_RESULT_SET_KEYS = "run_id, result_set"

ROC_AUC = rank_sum_auc_sql(_RESULT_SET_KEYS)
BEST_F1_THRESHOLD = best_f1(_RESULT_SET_KEYS)
CONFUSION_GRID = _confusion_matrix_sql("0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9")

_RATES = """
tp + fp AS flagged, if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall
"""
_F1 = 'if(tp = 0, 0, 2 / (1 / "precision" + 1 / recall)) AS f1'

PRECISION_RECALL_GRID = (
    f"SELECT {_RESULT_SET_KEYS}, threshold, {_RATES} FROM ({CONFUSION_GRID})"
)
OPERATING_POINT_REPORT = (
    f"SELECT *, {_RATES}, {_F1} FROM ({_confusion_matrix_sql('0.6576')})"
)

ROC_CURVE = f"""
SELECT {_RESULT_SET_KEYS}, tp, fp, threshold, fp / nullif(all_neg, 0) AS fpr, tp / nullif(all_pos, 0) AS tpr
FROM (
    SELECT {_RESULT_SET_KEYS}, tp, fp, score AS threshold, all_pos, all_neg FROM {threshold_sweep_sql(_RESULT_SET_KEYS)}
    WHERE step = 1 OR next_pos IS DISTINCT FROM pos OR next_neg IS DISTINCT FROM neg
    UNION ALL
    SELECT {_RESULT_SET_KEYS}, 0, 0, NULL, all_pos, all_neg FROM {threshold_sweep_sql(_RESULT_SET_KEYS)} WHERE step = 1
)
"""

PR_CURVE = f"""
SELECT {_RESULT_SET_KEYS}, flagged, threshold, if(flagged = 0, 1, hits / flagged) AS precision,
       hits / nullif(all_pos, 0) AS recall
FROM (
    SELECT {_RESULT_SET_KEYS}, tp + fp - pos - neg AS flagged, tp - pos AS hits, score AS threshold, all_pos
    FROM {threshold_sweep_sql(_RESULT_SET_KEYS)}
    UNION ALL
    SELECT {_RESULT_SET_KEYS}, all_pos + all_neg, all_pos, 0, all_pos FROM {threshold_sweep_sql(_RESULT_SET_KEYS)} WHERE step = 1
)
"""

THRESHOLD_CURVES = f"""
SELECT {_RESULT_SET_KEYS}, threshold, unnest(['precision', 'recall']) AS metric,
       unnest(["precision", recall]) AS value
FROM ({PR_CURVE}) WHERE threshold > 0
"""

PR_AREAS = f"""
SELECT {_RESULT_SET_KEYS}, all_pos AS positives, sum(rise * (reached + earlier) / 2) AS pr_auc,
       sum(rise * reached) AS average_precision
FROM (
    SELECT *, pos / nullif(all_pos, 0) AS rise, tp / (tp + fp) AS reached,
           lag(tp / (tp + fp), 1, 1) OVER (PARTITION BY {_RESULT_SET_KEYS} ORDER BY step) AS earlier
    FROM {threshold_sweep_sql(_RESULT_SET_KEYS)}
)
GROUP BY ALL
"""

CLASS_BALANCE = f"""
SELECT {_RESULT_SET_KEYS}, count(*) AS row_count, count(*) FILTER (quit_plan IN (0, 1)) AS labelled,
       count(*) FILTER (quit_plan = 1) AS positives,
       round_even(10000 * positives / nullif(labelled, 0), 0) / 100 AS percent_positive
FROM stored_scores GROUP BY {_RESULT_SET_KEYS}
"""

SCORE_QUANTILES = f"""
SELECT {_RESULT_SET_KEYS}, count(*) AS row_count, min(score) AS score_min,
       quantile_cont(score, 0.25) AS score_q1, quantile_cont(score, 0.5) AS score_median,
       quantile_cont(score, 0.75) AS score_q3, max(score) AS score_max
FROM {VALID_SCORES} GROUP BY ALL
"""

SCORE_HISTOGRAM = f"""
WITH grouped AS (
    SELECT {_RESULT_SET_KEYS}, 'all' AS label_group, score FROM {VALID_SCORES}
    UNION ALL
    SELECT {_RESULT_SET_KEYS}, quit_plan::TEXT, score FROM {LABELLED_SCORES}
)
SELECT {_RESULT_SET_KEYS}, label_group, bin,
       count(*) FILTER (score >= bin * 0.02::DOUBLE
                        AND (score < (bin + 1) * 0.02::DOUBLE OR bin = 49)) AS row_count,
       row_count / (0.02::DOUBLE * count(*)) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin FROM grouped)
GROUP BY {_RESULT_SET_KEYS}, label_group, bin
"""

MODEL_COMPARISON = f"""
WITH sets AS ({rank_sum_auc_sql("model_type, model_id, result_set")}),
models AS (
    SELECT model_type, model_id,
           coalesce(a.positives + a.negatives, 0) AS train_rows,
           coalesce(b.positives + b.negatives, 0) AS test_rows,
           a.roc_auc AS train_roc_auc, b.roc_auc AS test_roc_auc, a.roc_auc - b.roc_auc AS overfit_gap
    FROM (FROM sets WHERE result_set = 'train') a
    FULL JOIN (FROM sets WHERE result_set = 'test') b USING (model_type, model_id)
)
SELECT *, (row_number() OVER (ORDER BY test_roc_auc DESC NULLS LAST, model_id, model_type))::INT
          AS model_rank
FROM models
"""

THRESHOLD_TRANSFER = f"""
SELECT model_id, run_id, threshold, test_f1, {_RATES}, {_F1}
FROM (
    SELECT model_id, run_id, best_threshold AS threshold, best_f1 AS test_f1,
           count(*) FILTER (score > best_threshold AND quit_plan = 1) AS tp,
           count(*) FILTER (score > best_threshold AND quit_plan = 0) AS fp,
           count(*) FILTER (score <= best_threshold AND quit_plan = 1) AS fn
    FROM {LABELLED_SCORES}
    JOIN ({best_f1("model_id", f"(FROM {LABELLED_SCORES} WHERE result_set = 'test')")}) USING (model_id)
    WHERE result_set = 'future'
    GROUP BY ALL
)
"""

FLAGGED_BY_COUNTY = f"""
SELECT run_id, state_code, county_name, count(*) AS members,
       count(*) FILTER (score > 0.6576::DOUBLE) AS flagged, flagged / members AS flagged_share,
       avg(score) AS mean_score
FROM (
    FROM {VALID_SCORES} WHERE result_set = 'future'
    QUALIFY row_number() OVER (PARTITION BY run_id, member_id ORDER BY score DESC, features_id) = 1
)
GROUP BY run_id, state_code, county_name
"""

RANKED_OUTREACH_LIST = f"""
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY score DESC, member_id, features_id)
           AS score_rank,
       member_id, age, county_name, state_code, score, (score > 0.6576::DOUBLE)::INT AS flagged
FROM {VALID_SCORES} WHERE result_set = 'future'
"""
