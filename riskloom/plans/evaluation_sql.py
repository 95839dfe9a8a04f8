"""DuckDB reference queries for the model evaluation jobs. Tests compare job output against these queries."""

VALID_SCORES = "(SELECT *, (obs = 'c1')::INT AS y FROM model_scores WHERE obs IN ('c1', 'c2') AND isfinite(c1))"
_HOLDOUT = f"(SELECT * FROM {VALID_SCORES} WHERE resample = 'holdout')"


def _metrics_sql(relation: str, by: str) -> str:
    """Build a query for AUC (from the mid-ranks of positive cases) and the mean precision metrics."""
    return f"""
    SELECT {by}, count(*) AS row_ct, sum(y)::BIGINT AS positive_ct, row_ct - positive_ct AS negative_ct,
           (sum(y * mid_rank) - positive_ct * (positive_ct + 1) / 2) / nullif(positive_ct * negative_ct, 0) AS auc,
           avg(hits / k) AS ap, avg(least(k, p) / k) AS ap_best, avg(greatest(0, k - (n - p)) / k) AS ap_worst,
           positive_ct / row_ct AS ap_random,
           CASE WHEN auc IS NULL THEN NULL WHEN ap < ap_random THEN 50 * ap / ap_random
                ELSE 50 + 50 * (ap - ap_random) / (ap_best - ap_random) END AS ap_score
    FROM (
        SELECT *, row_number() OVER falling AS k, sum(y) OVER falling AS hits,
               count(*) OVER (PARTITION BY {by}) AS n, sum(y) OVER (PARTITION BY {by}) AS p,
               rank() OVER (PARTITION BY {by} ORDER BY c1) + (count(*) OVER (PARTITION BY {by}, c1) - 1) / 2 AS mid_rank
        FROM {relation} WINDOW falling AS (PARTITION BY {by} ORDER BY c1 DESC, score_id))
    GROUP BY {by}"""


_METRICS_BY_RESAMPLE = f"({_metrics_sql(VALID_SCORES, 'model, resample')})"

PRECISION_AT_RANK = f"""
SELECT score_id, model, resample, row_number() OVER falling AS rank_no, (sum(y) OVER falling)::BIGINT AS positive_ct,
       positive_ct / rank_no AS "precision"
FROM {VALID_SCORES} WINDOW falling AS (PARTITION BY model, resample ORDER BY c1 DESC, score_id)"""

AP_SCORE = f"""
SELECT model, resample, row_ct, positive_ct, ap, ap_best, ap_worst, ap_random, ap_score FROM {_METRICS_BY_RESAMPLE}"""

ROC_CURVE = f"""
SELECT DISTINCT model, resample, c1 AS threshold, (sum(y) OVER above)::BIGINT AS true_positive_ct,
       (sum(1 - y) OVER above)::BIGINT AS false_positive_ct,
       true_positive_ct / nullif(sum(y) OVER whole, 0) AS sensitivity,
       1 - false_positive_ct / nullif(sum(1 - y) OVER whole, 0) AS specificity
FROM {VALID_SCORES}
WINDOW whole AS (PARTITION BY model, resample), above AS (PARTITION BY model, resample ORDER BY c1 DESC)"""

TWO_CLASS_SUMMARY = f"""
SELECT model, resample, positive_ct, negative_ct, auc, sensitivity, specificity, accuracy
FROM {_METRICS_BY_RESAMPLE} LEFT JOIN (
    SELECT model, resample, avg((pred = 'c1')::INT) FILTER (y = 1) AS sensitivity,
           avg((pred = 'c2')::INT) FILTER (y = 0) AS specificity, avg((pred = obs)::INT) AS accuracy
    FROM {VALID_SCORES} WHERE pred IN ('c1', 'c2') GROUP BY ALL) USING (model, resample)"""

RESAMPLE_SUMMARY = f"""
SELECT model, metric, count(*) AS fold_ct, avg(score) AS mean_score, median(score) AS median_score,
       stddev_samp(score) AS sd_score,
       row_number() OVER (PARTITION BY metric ORDER BY avg(score) DESC, model) = 1 AS is_best
FROM (UNPIVOT {_METRICS_BY_RESAMPLE} ON auc, ap_score INTO NAME metric VALUE score)
WHERE starts_with(resample, 'fold') GROUP BY model, metric"""

COMPARE_MODELS = f"""
WITH firsts AS (SELECT * FROM {_HOLDOUT} QUALIFY score_id = min(score_id) OVER (PARTITION BY model, case_id)),
common AS (
    SELECT * FROM firsts QUALIFY count(*) OVER (PARTITION BY case_id) = (SELECT count(DISTINCT model) FROM firsts))
SELECT model, row_ct AS case_ct, positive_ct, auc, ap_score FROM ({_metrics_sql("common", "model")})"""

_RANKED_HOLDOUT = f"""(
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY c1 DESC, score_id) AS rank_no FROM {_HOLDOUT})"""

COMPARE_RANKINGS = f"""
SELECT rank_no, a.case_id AS ap_case_id, a.obs AS ap_obs, r.case_id AS roc_case_id, r.obs AS roc_obs,
       a.obs = r.obs AS same_obs
FROM (SELECT * FROM {_RANKED_HOLDOUT} WHERE model = 'ap_tuned') a
FULL JOIN (SELECT * FROM {_RANKED_HOLDOUT} WHERE model = 'roc_tuned') r USING (rank_no)"""

TOP_SCORED_CASES = """
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY c1 DESC, score_id))::INT AS rank_no,
       score_id, case_id, obs, c1
FROM model_scores WHERE resample = 'holdout' AND isfinite(c1) QUALIFY rank_no <= 20"""

LABEL_SENSITIVITY = f"""
WITH cases AS (
    SELECT *, y * list_contains(string_split(scenario, '_'), rank_no::VARCHAR)::INT AS flipped
    FROM (SELECT *, unnest(['none', '1_20', '4_17', '5_6', '7_14', '8_13']) AS scenario FROM {_RANKED_HOLDOUT})),
changed AS (SELECT * REPLACE (y - flipped AS y) FROM cases)
SELECT model, scenario, flipped_ct, positive_ct, auc, ap_score
FROM ({_metrics_sql("changed", "model, scenario")})
JOIN (SELECT model, scenario, sum(flipped)::INT AS flipped_ct FROM cases GROUP BY ALL) USING (model, scenario)"""
