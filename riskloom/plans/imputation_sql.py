"""Brute-force DuckDB reference queries for the imputation jobs. Tests compare job output against these queries."""

from riskloom.sources.schemas import PATIENT_MEASUREMENTS


def _format_per_measurement(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in PATIENT_MEASUREMENTS)


_OBSERVED = f"""(
    SELECT patient_id, {_format_per_measurement("CASE WHEN isfinite({0}) THEN {0}::DOUBLE END AS {0}")}, outcome
    FROM patient_screenings)"""

IMPUTE_MEDIAN = f"""
SELECT patient_id, {_format_per_measurement("coalesce({0}, median({0}) OVER ()) AS {0}")},
       {_format_per_measurement("(o.{0} IS NULL AND count(o.{0}) OVER () > 0)::INT", " + ")} AS filled_ct
FROM {_OBSERVED} o"""

_DONOR_DISTANCES = f"""
WITH points AS (
    SELECT *, {_format_per_measurement("({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS z_{0}")}
    FROM {_OBSERVED}),
cells AS MATERIALIZED (
    SELECT *, unnest({list(PATIENT_MEASUREMENTS)}) AS column_name, unnest([{_format_per_measurement("{0}")}]) AS value FROM points)
SELECT a.patient_id, column_name, b.patient_id AS donor, b.value,
       ({_format_per_measurement("coalesce((a.z_{0} - b.z_{0}) * (a.z_{0} - b.z_{0}), 0)", " + ")})
       / nullif({_format_per_measurement("(a.z_{0} - b.z_{0} IS NOT NULL)::INT", " + ")}, 0) AS distance
FROM (SELECT * FROM cells WHERE value IS NULL) a LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) b
USING (column_name)"""

IMPUTE_KNN = f"""
SELECT patient_id, column_name, count(distance)::INT AS donor_ct, sum(value * weight) / sum(weight) AS filled_value
FROM (
    SELECT *, CASE WHEN distance IS NOT NULL THEN 1 / greatest(distance, 1e-6) END AS weight FROM ({_DONOR_DISTANCES})
    QUALIFY row_number() OVER (PARTITION BY patient_id, column_name ORDER BY distance NULLS LAST, donor) <= 3)
GROUP BY ALL"""

IMPUTE_KNN_TABLE = f"""
SELECT patient_id, {_format_per_measurement("coalesce(max({0}), max(filled_value) FILTER (column_name = '{0}')) AS {0}")}, outcome
FROM {_OBSERVED} LEFT JOIN ({IMPUTE_KNN}) USING (patient_id) GROUP BY patient_id, outcome"""


def _lowess_iteration_sql(number: int) -> str:
    """Build the CTEs for one LOWESS iteration: fit using `weighted_<number>`, then update the robustness weights."""
    return f"""
    centres_{number} AS (
        SELECT *, near * robust AS w, sum(w * age) OVER one / sum(w) OVER one AS mean_age,
               sum(w * glucose) OVER one / sum(w) OVER one AS mean_glucose
        FROM nearness JOIN weighted_{number} USING (outcome, age) WHERE near * robust > 0
        WINDOW one AS (PARTITION BY outcome, x)),
    lines_{number} AS (
        SELECT outcome, x::INT AS age, max(mean_glucose) + CASE WHEN count(DISTINCT c.age) = 1 THEN 0 ELSE
            (x - max(mean_age)) * sum(w * (c.age - mean_age) * (glucose - mean_glucose))
            / sum(w * (c.age - mean_age) ^ 2) END AS trend
        FROM centres_{number} c GROUP BY outcome, x),
    fit_{number + 1} AS MATERIALIZED (
        SELECT outcome, age, point_ct, coalesce(l.trend, f.trend) AS trend
        FROM fit_{number} f LEFT JOIN lines_{number} l USING (outcome, age)),
    weighted_{number + 1} AS MATERIALIZED (
        SELECT outcome, age, glucose, abs(glucose - trend) AS e, median(e) OVER (PARTITION BY outcome) AS s,
               CASE WHEN e < 6 * s THEN (1 - (e / (6 * s)) ^ 2) ^ 2 ELSE 0 END AS robust
        FROM points JOIN fit_{number + 1} USING (outcome, age))"""


LOWESS_TREND = f"""
WITH points AS (
    SELECT outcome, age, glucose FROM patient_screenings
    WHERE outcome IS NOT NULL AND age IS NOT NULL AND glucose IS NOT NULL),
fit_0 AS (SELECT outcome, age, count(*) AS point_ct, 0::DOUBLE AS trend FROM points GROUP BY outcome, age),
reach AS (
    SELECT outcome, k.age::BIGINT AS x,
           list_sort(list(abs(p.age::BIGINT - k.age)))[greatest(1, 2 * count(*) // 3)] AS h
    FROM fit_0 k JOIN points p USING (outcome) GROUP BY outcome, k.age),
nearness AS (
    SELECT outcome, x, age,
           CASE WHEN age = x THEN 1 WHEN abs(age - x) < h THEN (1 - (abs(age - x) / h) ^ 3) ^ 3 ELSE 0 END AS near
    FROM reach JOIN fit_0 USING (outcome)),
weighted_0 AS (SELECT *, 1 AS robust FROM points),
{",".join(map(_lowess_iteration_sql, range(4)))}
SELECT * FROM fit_4"""
