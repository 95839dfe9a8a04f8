"""DuckDB reference queries that the tests use to verify the passenger jobs."""

from riskloom.sources.schemas import PASSENGER_FIELDS

_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "string": "(?s).+",
}
_PARSED_VALUES = {
    name: f"CASE WHEN regexp_full_match(f[{position}], '{_PATTERNS[dtype]}') THEN try_cast(f[{position}] AS {dtype}) END"
    for position, (name, dtype) in enumerate(
        (field.split() for field in PASSENGER_FIELDS.split(",")), start=1
    )
}
_INVALID = " ".join(
    f"WHEN f[{position}] <> '' AND {parse_expr} IS NULL THEN 'invalid {name}'"
    for position, (name, parse_expr) in enumerate(_PARSED_VALUES.items(), start=1)
)
_LINES = f"""(
    SELECT *, CASE WHEN len(f) <> 12 THEN 'wrong number of fields' {_INVALID} END AS reason
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM passenger_lines)
    WHERE raw_line <> '' AND f[1] <> 'passenger_id')"""

PASSENGER_FILE_READ = f"""
SELECT line_no, {", ".join(f"{parse_expr} AS {name}" for name, parse_expr in _PARSED_VALUES.items())}
FROM {_LINES} WHERE reason IS NULL"""

PASSENGER_REJECTS = (
    f"SELECT line_no, raw_line, reason FROM {_LINES} WHERE reason IS NOT NULL"
)

_STANDARDISED = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
    for name in (
        "pclass",
        "age",
        "sib_sp",
        "parch",
        "fare",
        "sex",
        "embarked_q",
        "embarked_s",
    )
)

PASSENGER_STUDY_TABLE = f"""
SELECT line_no, survived, {_STANDARDISED}
FROM (
    SELECT * REPLACE (CASE WHEN sex IS NOT NULL THEN dense_rank() OVER (ORDER BY sex NULLS LAST) - 1 END AS sex),
           if(embarked = 'Q', 1, 0) AS embarked_q, if(embarked = 'S', 1, 0) AS embarked_s
    FROM ({PASSENGER_FILE_READ}))"""
