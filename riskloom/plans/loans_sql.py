"""DuckDB reference queries that the tests use to verify the loan report jobs."""

from riskloom.sources.schemas import TABLE_SCHEMAS

BOOK_TYPES = {
    name: dtype.removesuffix("_ntz")
    for name, dtype in (
        field.split() for field in TABLE_SCHEMAS["loan_book"].split(",")
    )
}
_BOOK_DOUBLES = [name for name, dtype in BOOK_TYPES.items() if dtype == "double"]
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def rounded_rate_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio half-to-even to three decimal places using integer arithmetic."""
    thousandths = f"(1000 * ({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (1000 * ({numerator}) % ({denominator}))"
    return f"({thousandths} + ({twice_remainder} + {thousandths} % 2 > ({denominator}))::INT) / 1000"


def _clean_string_sql(name: str) -> str:
    return f"replace(regexp_replace({name}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), ',', '')"


def _parse_number_sql(name: str) -> str:
    return f"CASE WHEN regexp_full_match({_clean_string_sql(name)}, '[+-]?[0-9]+([.][0-9]+)?') THEN {_clean_string_sql(name)}::DOUBLE END"


def _nan_to_null_sql(name: str) -> str:
    return f"CASE WHEN NOT isnan({name}) THEN {name} END"


def _book_value_sql(name: str) -> str:
    return _nan_to_null_sql(name) if name in _BOOK_DOUBLES else name


_LOANS = f"""(
    SELECT * REPLACE ({_clean_string_sql("grade")} AS grade, {_clean_string_sql("blade")} AS blade,
                      {_parse_number_sql("loan_amount")} AS loan_amount, {_parse_number_sql("annual_inc")} AS annual_inc)
    FROM loan_extract)"""
_AMOUNTS = f"(SELECT grade, loan_amount FROM {_LOANS} WHERE grade IS NOT NULL AND loan_amount IS NOT NULL)"


def _mode_sql(name: str) -> str:
    return f"(SELECT {name} FROM loan_extract WHERE NOT isnan({name}) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


LOAN_EXTRACT_CLEAN = f"""
SELECT *, CASE WHEN total_rev_hi_lim < 3000 THEN 'low' WHEN total_rev_hi_lim < 20000 THEN 'medium'
               WHEN total_rev_hi_lim IS NOT NULL THEN 'high' END AS rev_limit_bin
FROM (
    SELECT loan_id, grade, blade, loan_amount, annual_inc, {_nan_to_null_sql("int_rate")} AS int_rate,
           coalesce({_nan_to_null_sql("installment")}, {_mode_sql("installment")}) AS installment,
           coalesce({_nan_to_null_sql("total_rev_hi_lim")}, {_mode_sql("total_rev_hi_lim")}) AS total_rev_hi_lim,
           tot_hi_cred_lim::DOUBLE AS tot_hi_cred_lim, {_nan_to_null_sql("net_return")} AS net_return
    FROM {_LOANS})"""

LOAN_NUMBER_CHECK = f"""
SELECT loan_id, column_name, raw_value, count(*) AS row_ct
FROM (UNPIVOT loan_extract ON loan_amount, annual_inc, tot_cur_bal INTO NAME column_name VALUE raw_value)
WHERE {_clean_string_sql("raw_value")} <> '' AND {_parse_number_sql("raw_value")} IS NULL GROUP BY ALL"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type, count(*) AS row_ct,
           count(*) - count({_book_value_sql(name)}) AS missing_ct, {rounded_rate_sql("missing_ct", "row_ct")} AS missing_rate,
           count(DISTINCT {_book_value_sql(name)}) AS distinct_ct
    FROM loan_book"""
    for position, (name, dtype) in enumerate(BOOK_TYPES.items(), start=1)
)

STREAM_MISSING_PROFILE = f"""
SELECT column_name, row_ct, missing_ct, missing_rate, missing_rate >= 0.2 AS too_sparse FROM ({COLUMN_PROFILE})"""

MISSING_BY_ROW = f"""
SELECT loan_id, {" + ".join(f"({_book_value_sql(name)} IS NULL)::INT" for name in BOOK_TYPES)} AS missing_ct,
       missing_ct = 0 AS is_complete
FROM loan_book"""

COLUMN_MODES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {_mode_sql(name)}::DOUBLE AS mode_value,
           count(*) FILTER ({name} = {_mode_sql(name)}) AS mode_ct, count({_nan_to_null_sql(name)}) AS value_ct
    FROM loan_extract"""
    for name in (
        "int_rate",
        "installment",
        "total_rev_hi_lim",
        "tot_hi_cred_lim",
        "net_return",
    )
)

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT loan_id, unnest({_BOOK_DOUBLES}) AS name, unnest([{", ".join(_BOOK_DOUBLES)}]) AS value FROM loan_book),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, isfinite(a.value) AND isfinite(b.value) AS usable,
           CASE WHEN usable THEN a.value END AS x, CASE WHEN usable THEN b.value END AS y
    FROM cells a JOIN cells b USING (loan_id))
SELECT column_a, column_b, count(x) AS pair_ct,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""

VARIANCE_SCREEN = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS value_ct, min(x) AS min_value, max(x) AS max_value,
           var_pop(CASE WHEN high > low THEN (x - low) / (high - low) ELSE 0 END) AS scaled_variance,
           coalesce(scaled_variance > 0, false) AS is_kept, coalesce(scaled_variance > 0.001, false) AS is_kept_strict
    FROM (SELECT {name}::DOUBLE AS x, min(x) OVER () AS low, max(x) OVER () AS high FROM loan_book WHERE isfinite(x))"""
    for name, dtype in BOOK_TYPES.items()
    if dtype in ("int", "double")
)

FILTER_PREVIEW = """
SELECT (row_number() OVER (ORDER BY loan_id))::INT AS row_no, loan_id, grade, int_rate, tot_hi_cred_lim, loan_amount,
       count(*) OVER () AS match_ct
FROM loan_extract WHERE grade = 'B' AND int_rate >= 0.1 AND NOT isnan(int_rate) QUALIFY row_no <= 5"""

GRADE_MEANS = f"""
SELECT grade, count(*) AS loan_ct, avg(int_rate) FILTER (isfinite(int_rate)) AS mean_int_rate,
       avg(net_return) FILTER (isfinite(net_return)) AS mean_net_return
FROM {_LOANS} WHERE grade IS NOT NULL GROUP BY grade"""

GRADE_BLADE_CROSSTAB = f"""
WITH loans AS (SELECT grade, blade FROM {_LOANS} WHERE grade IS NOT NULL AND blade IS NOT NULL),
cells AS (
    SELECT grade, blade, 1 AS ct FROM loans
    UNION ALL
    SELECT grade, unnest((SELECT list(DISTINCT blade) FROM loans)), 0 FROM (SELECT DISTINCT grade FROM loans)),
counts AS (SELECT grade, blade, coalesce(sum(ct), 0)::BIGINT AS loan_ct FROM cells GROUP BY CUBE (grade, blade))
SELECT *, loan_ct / nullif(sum(loan_ct) FILTER (blade IS NULL) OVER (PARTITION BY grade), 0) AS row_share FROM counts"""

BLADE_RATE_COUNTS = f"""
SELECT blade, blade_rate::BIGINT AS blade_rate, count(*) AS loan_ct
FROM {_LOANS} JOIN (VALUES ('e', 1000), ('w', 5000), ('r', 12000)) rates(blade, blade_rate) USING (blade)
GROUP BY ALL"""

AMOUNT_BOX_STATS = f"""
WITH quartiles AS (
    SELECT grade, quantile_cont(loan_amount, 0.25) AS q1, quantile_cont(loan_amount, 0.5) AS median,
           quantile_cont(loan_amount, 0.75) AS q3
    FROM {_AMOUNTS} GROUP BY grade),
fenced AS (
    SELECT *, loan_amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM {_AMOUNTS} JOIN quartiles USING (grade))
SELECT grade, count(*) AS loan_ct, q1, median, q3, min(loan_amount) FILTER (inside) AS whisker_low,
       max(loan_amount) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_ct
FROM fenced GROUP BY ALL"""

AMOUNT_HISTOGRAM = f"""
WITH ranges AS (
    SELECT grade, (min(loan_amount) = max(loan_amount))::INT / 2 AS pad, min(loan_amount) - pad AS lo,
           max(loan_amount) + pad AS hi
    FROM {_AMOUNTS} GROUP BY grade),
bins AS (
    SELECT grade, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high
    FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM ranges))
SELECT bins.*, count(*) FILTER (loan_amount >= bin_low AND (loan_amount < bin_high OR bin_no = 9)) AS loan_ct
FROM bins JOIN {_AMOUNTS} USING (grade) GROUP BY ALL"""

LOANS_SORTED = f"""
SELECT row_number() OVER (ORDER BY grade NULLS LAST, loan_amount DESC NULLS LAST, loan_id) AS sort_no,
       loan_id, grade, loan_amount
FROM {_LOANS}"""

ONE_HOT_LOANS = f"""
WITH loans AS (
    SELECT loan_id, list_filter(['grade_' || grade, 'blade_' || blade], lambda name: name IS NOT NULL) AS hot_names
    FROM {_LOANS}),
levels AS (SELECT DISTINCT unnest(hot_names) AS name FROM loans),
listed AS (SELECT *, (SELECT list(name ORDER BY name LIKE 'blade%', name) FROM levels) AS all_names FROM loans)
SELECT loan_id, list_transform(all_names, lambda name: list_contains(hot_names, name)::INT) AS indicators, hot_names
FROM listed"""

STACK_CATEGORIES = f"""
SELECT loan_id, unnest(['grade', 'blade']) AS column_name, unnest([grade, blade]) AS category FROM {_LOANS}"""

ALIGN_LOAN_TABLES = f"""
SELECT loan_id, e.loan_id IS NOT NULL AS in_extract, b.loan_id IS NOT NULL AS in_book, blade,
       {_nan_to_null_sql("total_rev_hi_lim")} AS total_rev_hi_lim, term, {_nan_to_null_sql("dti")} AS dti
FROM (SELECT DISTINCT * FROM loan_extract) e FULL JOIN loan_book b USING (loan_id)"""

APPEND_LOAN_TABLES = f"""
SELECT origin, loan_id, grade, blade, term, {_nan_to_null_sql("int_rate")} AS int_rate, {_nan_to_null_sql("installment")} AS installment,
       {_nan_to_null_sql("total_rev_hi_lim")} AS total_rev_hi_lim, {_nan_to_null_sql("dti")} AS dti, {_nan_to_null_sql("net_return")} AS net_return
FROM (SELECT 'loan_extract' AS origin, * FROM loan_extract
      UNION ALL BY NAME
      SELECT 'loan_book' AS origin, * FROM loan_book)"""

REGRESSION_METRICS = """
SELECT grade, count(*) AS loan_ct, sqrt(avg((net_return - int_rate) ^ 2)) AS rmse,
       avg(abs(net_return - int_rate)) AS mae,
       CASE WHEN count(DISTINCT net_return) > 1 THEN 1 - rmse ^ 2 / var_pop(net_return) END AS r2
FROM loan_book WHERE isfinite(int_rate) AND isfinite(net_return) AND grade IS NOT NULL GROUP BY grade"""
