"""DuckDB reference queries that the tests use to verify the threshold report jobs."""

from riskloom.plans.evaluation_sql import VALID_SCORES


def _quantile_sql(percent: int) -> str:
    """Build SQL for a Cunnane quantile of the sorted list `x` of `m` values."""
    position = f"(m * {percent / 100}::DOUBLE + 0.4 + 0.2 * {percent / 100})"
    index = f"greatest(1, least(floor({position}), m - 1))::INT"
    weight = f"greatest(0, least({position} - {index}, 1))"
    return f"CASE WHEN m = 1 THEN x[1] ELSE (1 - {weight}) * x[{index}] + {weight} * x[{index} + 1] END AS p{percent:02d}"


_BANDS = ", ".join(map(_quantile_sql, (1, 10, 25, 50, 75, 90, 99)))

CURVE_RUNS = """
SELECT seq, run_no, row_number() OVER (PARTITION BY run_no ORDER BY pred, seq) AS point_no, pred, actual
FROM (SELECT *, (576 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER ())::INT AS run_no FROM curve_points)
WHERE isfinite(pred) AND isfinite(actual)"""


def _curves_on_grid_sql(size: int, threshold: str) -> str:
    return f"""
    WITH points AS (SELECT run_no, pred, arg_min(actual, seq) AS actual FROM ({CURVE_RUNS}) GROUP BY ALL),
    wanted AS (
        SELECT *, {threshold} AS threshold
        FROM (SELECT run_no, unnest(range({size}))::INT AS grid_no FROM (SELECT DISTINCT run_no FROM points)))
    SELECT wanted.*, pred AS matched_pred, actual
    FROM wanted ASOF LEFT JOIN points ON wanted.run_no = points.run_no AND threshold <= pred"""


CURVES_ON_GRID = _curves_on_grid_sql(101, "(1000 - 3 * grid_no) / 10000")

THRESHOLD_BANDS = f"""
SELECT grid_no, threshold, m AS run_ct, {_BANDS}
FROM (
    SELECT grid_no, threshold, count(actual) AS m, list(actual ORDER BY actual NULLS LAST) AS x
    FROM ({_curves_on_grid_sql(500, "(50 * 499 + 87 * grid_no) / 499000")}) GROUP BY ALL)"""

THRESHOLD_CURVE = """
SELECT term, int_rate AS threshold, count(*) OVER above AS selected_ct, avg(net_return) OVER above AS mean_return,
       selected_ct / count(*) OVER (PARTITION BY term) AS queue_rate
FROM loan_book WHERE isfinite(int_rate) AND isfinite(net_return) AND term IS NOT NULL
WINDOW above AS (PARTITION BY term ORDER BY int_rate DESC)
QUALIFY row_number() OVER (PARTITION BY term, int_rate) = 1"""

_SELECTIONS = f"""(
    SELECT *, c1 >= threshold_pct / 100 AS selected
    FROM (SELECT model, resample, y, c1, unnest(range(101))::INT AS threshold_pct FROM {VALID_SCORES}))"""

PRECISION_BANDS = f"""
WITH folds AS (
    SELECT model, resample, threshold_pct, avg(y) FILTER (selected) AS hit_rate
    FROM {_SELECTIONS} WHERE starts_with(resample, 'fold') GROUP BY ALL)
SELECT model, threshold_pct, m AS fold_ct, {_BANDS}
FROM (SELECT model, threshold_pct, count(hit_rate) AS m, list(hit_rate ORDER BY hit_rate NULLS LAST) AS x
      FROM folds GROUP BY ALL)"""

STREAM_THRESHOLD_PRECISION = f"""
SELECT model, threshold_pct, count(*) FILTER (selected) AS selected_ct,
       count(*) FILTER (selected AND y = 1) AS positive_ct, positive_ct / nullif(selected_ct, 0) AS "precision",
       positive_ct / nullif(sum(y), 0) AS recall, selected_ct / count(*) AS queue_rate
FROM {_SELECTIONS} GROUP BY model, threshold_pct"""
