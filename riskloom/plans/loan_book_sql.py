"""DuckDB reference queries that the tests use to verify the manifest and feature jobs."""

from riskloom.plans.loans_sql import BOOK_TYPES, rounded_rate_sql

_FINITE_DOUBLES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name, dtype in BOOK_TYPES.items()
    if dtype == "double"
)
_FILLED_MONTHS = ", ".join(
    f"coalesce({name}, 3000) AS {name}"
    for name in BOOK_TYPES
    if name.startswith("mths_since")
)
_PREPARED_TYPES = BOOK_TYPES | {
    "grade": "int",
    "emp_length": "int",
    "free_cash_flow": "double",
    "installment_to_fcf": "double",
    "credit_age": "int",
}
_LABEL_ROLES = "('LabelRegress', 'LabelBinary', 'LabelMultiClass')"

LOAN_BOOK_PREPARED = f"""
SELECT * REPLACE (
        coalesce(list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], grade), -10) AS grade,
        CASE WHEN emp_length = '< 1 year' THEN 0 WHEN emp_length = '10+ years' THEN 15
             WHEN regexp_full_match(emp_length, '1 year|[2-9] years') THEN emp_length[1]::INT
             ELSE -10 END AS emp_length,
        coalesce(bc_util, -1000) AS bc_util, coalesce(bc_open_to_buy, -1000) AS bc_open_to_buy, {_FILLED_MONTHS},
        coalesce(num_tl_120dpd_2m, 0) AS num_tl_120dpd_2m, coalesce(percent_bc_gt_75, -100) AS percent_bc_gt_75,
        coalesce(revol_util, -100) AS revol_util),
    CASE WHEN annual_inc IS NULL THEN -10000
         ELSE CASE WHEN annual_inc <= 25000 THEN 0.97 WHEN annual_inc < 50000 THEN 0.92
                   WHEN annual_inc < 100000 THEN 0.88 WHEN annual_inc < 200000 THEN 0.82
                   WHEN annual_inc < 500000 THEN 0.72 ELSE 0.69 END * annual_inc / 12 - annual_inc * dti / 1200
    END AS free_cash_flow,
    installment / nullif(free_cash_flow, 0) AS installment_to_fcf,
    (2014 - year(CASE WHEN regexp_full_match(earliest_cr_line, '[A-Z][a-z][a-z]-\\d{{4}}|\\d{{4}}-\\d\\d-\\d\\d')
                      THEN try_strptime(earliest_cr_line, ['%b-%Y', '%Y-%m-%d']) END))::INT AS credit_age
FROM (SELECT * REPLACE ({_FINITE_DOUBLES}) FROM loan_book WHERE term = ' 36 months')"""

# Adding zero normalises -0.0 to 0.0, so both cast to the same string.
_AS_TEXT = [
    f"({name}{' + 0' * (dtype == 'double')})::VARCHAR"
    for name, dtype in _PREPARED_TYPES.items()
]
_CELLS = f"""
SELECT loan_id, unnest({list(_PREPARED_TYPES)}) AS column_name, unnest({list(_PREPARED_TYPES.values())}) AS data_type,
       unnest([{", ".join(_AS_TEXT)}]) AS cell
FROM ({LOAN_BOOK_PREPARED})"""

_MANIFESTS = f"""
WITH cells AS MATERIALIZED ({_CELLS}),
stats AS (
    SELECT column_name, data_type, count(DISTINCT cell) AS level_ct,
           {rounded_rate_sql("count(*) - count(cell)", "count(*)")} AS rate
    FROM cells GROUP BY column_name, data_type),
inferred AS (
    SELECT *, CASE WHEN data_type IN ('bigint', 'int', 'double') THEN 'numeric'
                   WHEN data_type <> 'string' OR level_ct = 1 THEN 'Ignore'
                   WHEN level_ct > 1000 THEN 'text' ELSE 'categorical' END AS treatment,
           CASE WHEN data_type = 'timestamp' OR treatment = 'text' THEN 'Ignore'
                WHEN ends_with(column_name, '_id') THEN 'IDColumnIgnore' ELSE 'Predictor' END AS role
    FROM stats),
edits AS (
    SELECT project, column_name, arg_max(treatment, edit_id) AS treatment, arg_max(role, edit_id) AS role,
           arg_max(encoding, edit_id) AS encoding
    FROM manifest_edits GROUP BY ALL),
manifests AS (
    SELECT project, column_name, data_type, level_ct, rate, e.encoding,
           coalesce(e.treatment, i.treatment) AS treatment, coalesce(e.role, i.role) AS role,
           coalesce(e.treatment <> i.treatment, false) OR coalesce(e.role <> i.role, false) AS is_edited
    FROM (SELECT *, unnest((SELECT list(DISTINCT project) FROM manifest_edits)) AS project FROM inferred) i
    LEFT JOIN edits e USING (project, column_name)),
label_rows AS (SELECT *, count(*) OVER (PARTITION BY project) AS label_ct FROM manifests WHERE role IN {_LABEL_ROLES}),
findings AS (
    SELECT project, 'no_predictor' AS finding, 'error' AS severity, 0::BIGINT AS found_ct
    FROM manifests GROUP BY project HAVING NOT bool_or(role = 'Predictor')
    UNION ALL SELECT project, 'blank_cell', 'error', count(*) FROM manifests
    WHERE '' IN (treatment, role) GROUP BY project
    UNION ALL SELECT DISTINCT project, 'no_label', 'error', 0 FROM manifests ANTI JOIN label_rows USING (project)
    UNION ALL SELECT DISTINCT project, 'several_labels', 'error', label_ct FROM label_rows WHERE label_ct > 1
    UNION ALL SELECT project, 'label_not_numeric', 'error', level_ct FROM label_rows
    WHERE label_ct = 1 AND role = 'LabelRegress' AND data_type NOT IN ('bigint', 'int', 'double')
    UNION ALL SELECT project, 'label_not_binary', 'error', level_ct FROM label_rows
    WHERE label_ct = 1 AND role = 'LabelBinary' AND level_ct <> 2
    UNION ALL SELECT project, 'many_classes', 'notice', level_ct FROM label_rows
    WHERE label_ct = 1 AND role = 'LabelMultiClass' AND level_ct > 100),
predictors AS (
    SELECT *, rate < 0.2 AS is_kept FROM manifests
    WHERE role = 'Predictor' AND treatment IN ('numeric', 'categorical')),
incomplete AS (
    SELECT DISTINCT project, loan_id FROM predictors JOIN cells USING (column_name) WHERE is_kept AND cell IS NULL)"""

MANIFEST_INFERRED = f"""{_MANIFESTS}
SELECT column_name, data_type, CASE WHEN data_type = 'string' THEN level_ct END AS distinct_ct, treatment, role
FROM inferred"""

MANIFEST_FINDINGS = f"{_MANIFESTS} SELECT * FROM findings"

MANIFEST_CONFIRMED = f"""{_MANIFESTS}
SELECT project, column_name, data_type, treatment, role, is_edited,
       project NOT IN (SELECT project FROM findings WHERE severity = 'error') AS is_valid
FROM manifests"""

MANIFEST_REPORT = f"""{_MANIFESTS}
SELECT project, column_name, treatment, role,
       CASE WHEN role = 'Predictor' OR role IN {_LABEL_ROLES} THEN rate END AS missing_rate,
       CASE WHEN role = 'Predictor' AND treatment = 'categorical' THEN level_ct END AS distinct_ct,
       CASE WHEN distinct_ct > 10 THEN 'group by risk/size' WHEN distinct_ct <= 10 THEN 'binarize'
            ELSE 'ignore treatment' END AS recommended,
       coalesce(encoding, recommended) AS encoding
FROM manifests"""

PREDICTOR_SELECTION = f"""{_MANIFESTS}
SELECT project, column_name, rate AS missing_rate, is_kept,
       (SELECT count(DISTINCT loan_id) FROM cells) - coalesce(lost, 0) AS complete_ct, coalesce(lost, 0) AS dropped_ct
FROM predictors LEFT JOIN (SELECT project, count(*) AS lost FROM incomplete GROUP BY project) USING (project)"""

_NGRAMS = """
WITH documents AS (SELECT * FROM loan_book WHERE term = ' 36 months'),
texts AS (
    SELECT loan_id, unnest(['description', 'emp_title']) AS column_name, unnest([description, emp_title]) AS body
    FROM documents),
words AS (
    SELECT loan_id, column_name, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, lower(regexp_replace(coalesce(body, 'specialtextmissingvalue'), '[0-9]', '', 'g')) AS letters,
               regexp_extract_all(letters, '[a-z]{2,}') AS found
        FROM texts)),
tokens AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY loan_id, column_name ORDER BY place) AS pair FROM words
    WHERE word NOT IN ('an', 'and', 'are', 'as', 'at', 'be', 'for', 'in', 'is', 'it', 'my', 'of', 'on', 'the', 'this',
                       'to', 'with')),
counts AS (
    SELECT loan_id, column_name, gram, count(*) AS ct
    FROM (SELECT *, unnest([word, pair]) AS gram FROM tokens) WHERE gram IS NOT NULL GROUP BY ALL),
frequent AS (
    SELECT column_name, gram, sum(ct)::BIGINT AS gram_ct, count(*) AS doc_ct, (SELECT count(*) FROM documents) AS n
    FROM counts GROUP BY column_name, gram),
vocabulary AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY gram) - 1)::INT AS gram_no
    FROM (SELECT * FROM frequent WHERE doc_ct BETWEEN 0.0005 * n AND 0.5 * n
          QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY gram_ct DESC, gram) <= 100))"""

TEXT_VOCABULARY = (
    f"{_NGRAMS} SELECT column_name, gram, gram_no, gram_ct, doc_ct FROM vocabulary"
)

TEXT_TFIDF = f"""{_NGRAMS}
SELECT loan_id, column_name || '_' || gram_no AS feature, column_name, gram,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY loan_id, column_name)) AS weight
FROM (SELECT *, ct * (ln((1 + n) / (1 + doc_ct)) + 1) AS raw FROM counts JOIN vocabulary USING (column_name, gram))"""

FEATURE_MATRIX = f"""{_MANIFESTS},
kept_rows AS (
    SELECT loan_id FROM cells JOIN label_rows USING (column_name) WHERE project = 'returns' AND cell IS NOT NULL
    EXCEPT SELECT loan_id FROM incomplete WHERE project = 'returns'),
entries AS (
    SELECT loan_id, column_name, if(treatment = 'numeric', column_name, column_name || '_' || cell) AS feature,
           if(treatment = 'numeric', try_cast(cell AS DOUBLE), 1) AS x
    FROM cells JOIN predictors USING (column_name) WHERE project = 'returns' AND is_kept
    UNION ALL
    SELECT loan_id, column_name, feature, weight FROM ({TEXT_TFIDF}) JOIN manifests USING (column_name)
    WHERE project = 'returns' AND role = 'Predictor' AND treatment = 'text'),
ranged AS (
    SELECT *, if(count(*) OVER one < (SELECT count(*) FROM kept_rows), 0, min(x) OVER one) AS low,
           max(x) OVER one AS high
    FROM entries JOIN kept_rows USING (loan_id) WINDOW one AS (PARTITION BY column_name, feature))
SELECT loan_id, column_name AS source_column, feature, (x - low) / (high - low) AS scaled FROM ranged WHERE x > low"""
