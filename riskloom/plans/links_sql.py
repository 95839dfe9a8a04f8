"""DuckDB reference queries for the link jobs. Tests compare job output against these queries."""

_KINDS = (
    "address_business",
    "address_home",
    "address_mail",
    "bank_account",
    "name_dba",
    "name_legal",
    "device",
    "email_business",
    "taxid_business",
    "taxid_person",
    "ip",
    "phone_business",
    "phone_home",
    "owner",
    "owner_lastname",
    "url",
)
_ALL_MATCHES = " + ".join(_KINDS)
_FRAUD = "'fraud_application', 'fraud_first_party', 'fraud_third_party', 'fraud_manual_decline'"
_BAD = (
    f"{_FRAUD}, 'credit_decline', 'credit_closure', 'policy_decline', 'policy_closure'"
)
_IDENTITY = "taxid_business + taxid_person + name_dba + name_legal + owner"

_STATUS_FLAGS = {
    "ip_only": f"ip = {_ALL_MATCHES}",
    "address_only": f"address_business + address_home + address_mail = {_ALL_MATCHES}",
    "bad": f"status IN ({_BAD})",
    "fraud": f"status IN ({_FRAUD})",
    "decline": "status IN ('fraud_manual_decline', 'credit_decline', 'policy_decline')",
    "credit": "status IN ('credit_decline', 'credit_closure')",
    "fraud_application": "status = 'fraud_application'",
    "fraud_first_party": "status = 'fraud_first_party'",
    "fraud_third_party": "status = 'fraud_third_party'",
    "fraud_manual_decline": "status = 'fraud_manual_decline'",
    **{
        f"{name}_weak": f"{name} * (ip_only + address_only) > 0"
        for name in ("fraud", "fraud_manual_decline", "decline", "credit")
    },
    "credit_strong": f"credit * ({_IDENTITY} + bank_account + email_business + url) > 0",
}
_RELATIONSHIP_FLAGS = {
    "suspicious_1": f"{_IDENTITY} = 0 AND phone_business + phone_home + ip + device + bank_account > 0",
    "suspicious_2": f"{_IDENTITY} = 0 AND bank_account * bad > 0",
    "suspicious_3": f"{_IDENTITY} = 0 AND bank_account > 0",
    "suspicious_4": "suspicious_1 * bad > 0",
    "individual": "bank_account + taxid_person + owner > 0",
    "individual_bad": "individual * bad > 0",
    "household": "owner_lastname = 0 AND bank_account + address_home * (phone_home + phone_business + ip) > 0",
    "household_bad": "household * bad > 0",
    "business": "taxid_business + address_business + url + name_dba * name_legal > 0",
    "business_bad": "business * bad > 0",
    **{
        f"velocity_{days}_{name}": f"velocity_{days} * {name} > 0"
        for name in ("bad", "fraud", "decline", "suspicious_1", "suspicious_4")
        for days in (15, 60)
    },
}
_COUNT_CONDITIONS = {
    "link": "link_id IS NOT NULL",
    **{
        name: f"{name} > 0"
        for name in (
            "velocity_15",
            "velocity_60",
            *_STATUS_FLAGS,
            *_RELATIONSHIP_FLAGS,
            *_KINDS,
        )
    },
    "name": "name_dba + name_legal > 0",
}

_LATEST_PROBE_TS = "(SELECT max(as_of) FROM link_probes)"


def _edges_sql(cutoff: str, feed_rows: str = "attribute_edges") -> str:
    return f"""
    SELECT entity_id,
           CASE WHEN attr_subtype IN (attr_type, 'owner') THEN attr_type
                ELSE attr_type || '_' || attr_subtype END AS kind,
           attr_value, source_row, min(start_ts) AS start_ts, max(end_ts) AS end_ts, max(modified_ts) AS modified_ts
    FROM {feed_rows} e
    WHERE entity_type = 'merchant' AND attr_value IS NOT NULL AND e.start_ts <= {cutoff}
      AND feed IN ('application', 'profile', 'address', 'bank', 'comms', 'contact', 'device', 'audit', 'bureau')
      AND attr_type || '/' || attr_subtype IN (
          'address/business', 'address/home', 'address/mail', 'bank/account', 'name/dba', 'name/legal',
          'device/device', 'email/business', 'taxid/business', 'taxid/person', 'ip/ip', 'phone/business',
          'phone/home', 'owner/owner', 'owner_lastname/owner', 'url/url')
      AND NOT EXISTS (
          SELECT 1 FROM attribute_blocklist b
          WHERE b.attr_type = e.attr_type AND b.attr_value = e.attr_value
            AND (e.attr_type NOT IN ('bank', 'taxid') OR b.attr_subtype = e.attr_subtype))
    GROUP BY ALL"""


def _pairs(cutoff: str, feed_rows: str = "attribute_edges") -> str:
    """Build the link pairs query, counting attribute degrees up to the per-probe timestamp expression `cutoff`."""
    return f"""
    WITH edges AS MATERIALIZED ({_edges_sql("TIMESTAMP 'infinity'", feed_rows)}),
    hubs AS (
        SELECT kind, attr_value, min(start_ts) AS since FROM edges GROUP BY kind, attr_value, entity_id
        QUALIFY row_number() OVER (PARTITION BY kind, attr_value ORDER BY min(start_ts)) = 1000),
    points AS (SELECT DISTINCT entity_id, as_of, {cutoff} AS horizon FROM link_probes),
    own AS MATERIALIZED (
        SELECT e.*, p.as_of FROM points p JOIN edges e USING (entity_id) LEFT JOIN hubs USING (kind, attr_value)
        WHERE e.start_ts < p.as_of AND (since IS NULL OR since > horizon))
    SELECT a.entity_id, a.as_of, b.entity_id AS link_id,
           {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}" for kind in _KINDS)},
           max((abs(a.start_ts::DATE - b.start_ts::DATE) <= 15)::INT) AS velocity_15,
           max((abs(a.start_ts::DATE - b.start_ts::DATE) <= 60)::INT) AS velocity_60
    FROM own a JOIN edges b USING (kind, attr_value)
    WHERE a.entity_id <> b.entity_id AND b.start_ts < a.as_of
    GROUP BY ALL HAVING bool_or(kind <> 'owner_lastname')"""


def _statuses_sql(relation: str, entity_col: str) -> str:
    return f"""
    SELECT p.{entity_col}, p.as_of, h.status, h.start_ts AS status_since
    FROM (SELECT DISTINCT {entity_col}, as_of FROM {relation}) p
    JOIN status_history h ON h.entity_id = p.{entity_col} AND h.entity_type = 'merchant'
    WHERE h.start_ts < p.as_of AND (h.end_ts IS NULL OR h.end_ts >= p.as_of)
    QUALIFY row_number() OVER (PARTITION BY p.{entity_col}, p.as_of ORDER BY h.start_ts DESC, h.status NULLS LAST) = 1"""


def _flags_sql(pairs_sql: str) -> str:
    rules = _STATUS_FLAGS | _RELATIONSHIP_FLAGS
    return f"""
    WITH pairs AS MATERIALIZED ({pairs_sql})
    SELECT pairs.*, status, {", ".join(f"coalesce({rule}, false)::INT AS {name}" for name, rule in rules.items())}
    FROM pairs LEFT JOIN ({_statuses_sql("pairs", "link_id")}) USING (link_id, as_of)"""


def _features(cutoff: str, feed_rows: str = "attribute_edges") -> str:
    return f"""
    SELECT entity_id, as_of, {", ".join(f"count(*) FILTER ({rule}) AS {name}_ct" for name, rule in _COUNT_CONDITIONS.items())},
           year(as_of)::INT AS year, month(as_of)::INT AS month, day(as_of)::INT AS day
    FROM (SELECT *, row_number() OVER () AS probe_no FROM link_probes)
    LEFT JOIN ({_flags_sql(_pairs(cutoff, feed_rows))}) USING (entity_id, as_of)
    GROUP BY probe_no, entity_id, as_of"""


LINK_EDGES = _edges_sql(_LATEST_PROBE_TS)

ATTRIBUTE_DEGREES = f"""
SELECT kind, attr_value, count(DISTINCT entity_id) AS entity_ct, count(*) AS edge_ct, min(start_ts) AS first_seen,
       entity_ct >= 1000 AS is_hub
FROM ({LINK_EDGES}) GROUP BY kind, attr_value HAVING entity_ct > 1"""

ATTRIBUTES_AS_OF = f"""
SELECT entity_id, as_of, kind, attr_value, min(start_ts) AS first_seen, max(start_ts) AS last_seen,
       count(*) AS source_ct
FROM (SELECT DISTINCT * FROM link_probes)
JOIN ({LINK_EDGES}) USING (entity_id)
JOIN (SELECT kind, attr_value FROM ({ATTRIBUTE_DEGREES}) WHERE NOT is_hub) USING (kind, attr_value)
WHERE start_ts < as_of GROUP BY ALL"""

LINK_PAIRS = _pairs(_LATEST_PROBE_TS)

STATUS_AS_OF = f"SELECT * FROM link_probes LEFT JOIN ({_statuses_sql('link_probes', 'entity_id')}) USING (entity_id, as_of)"

LINK_STATUS_FLAGS = f"SELECT entity_id, as_of, link_id, status, {', '.join(_STATUS_FLAGS)} FROM ({_flags_sql(LINK_PAIRS)})"

LINK_RELATIONSHIP_FLAGS = f"""
SELECT entity_id, as_of, link_id, {", ".join(_RELATIONSHIP_FLAGS)} FROM ({_flags_sql(LINK_PAIRS)})"""

LINK_FEATURES = _features(_LATEST_PROBE_TS)

LINK_FEATURES_LEAK_FREE = _features("as_of - INTERVAL 1 MICROSECOND")

LINK_FEATURES_BACKFILL = f"""
SELECT * FROM ({_features("max(as_of) OVER (PARTITION BY date_trunc('month', as_of))")}) WHERE as_of IS NOT NULL"""

STREAM_LINK_FEATURES = _features("TIMESTAMP 'infinity'")

_EARLY_FEED_ROWS = """(
    SELECT * FROM attribute_edges
    WHERE modified_ts IS NULL OR modified_ts < (SELECT max(modified_ts) - INTERVAL 90 DAY FROM attribute_edges))"""

LINK_FEATURES_LATE_REFRESH = f"""
SELECT entity_id, as_of, o.link_ct AS old_link_ct, n.link_ct AS new_link_ct, o.bad_ct AS old_bad_ct,
       n.bad_ct AS new_bad_ct, {" + ".join(f"(o.{name}_ct <> n.{name}_ct)::INT" for name in _COUNT_CONDITIONS)} AS changed_ct
FROM (SELECT DISTINCT * FROM ({_features(_LATEST_PROBE_TS, _EARLY_FEED_ROWS)})) o
JOIN (SELECT DISTINCT * FROM ({LINK_FEATURES})) n USING (entity_id, as_of)
WHERE changed_ct > 0"""

PROBE_OUTCOMES = f"""
SELECT DISTINCT entity_id, as_of, EXISTS (
    SELECT 1 FROM status_history h
    WHERE h.entity_id = p.entity_id AND h.entity_type = 'merchant' AND h.status IN ({_BAD})
      AND h.start_ts BETWEEN p.as_of AND p.as_of + INTERVAL 180 DAY)::INT AS went_bad
FROM link_probes p WHERE as_of IS NOT NULL"""

LINK_COUNT_AUC = f"""
WITH labelled AS (SELECT DISTINCT * FROM ({LINK_FEATURES}) JOIN ({PROBE_OUTCOMES}) USING (entity_id, as_of)),
cells AS (UNPIVOT labelled ON {", ".join(f"{name}_ct" for name in _COUNT_CONDITIONS)} INTO NAME feature VALUE ct),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY ct) + (count(*) OVER (PARTITION BY feature, ct) - 1) / 2 AS r
    FROM cells)
SELECT feature, sum(went_bad)::BIGINT AS positive_ct, sum(1 - went_bad)::BIGINT AS negative_ct,
       count(*) FILTER (ct > 0) AS nonzero_ct,
       (sum(r * went_bad) - positive_ct * (positive_ct + 1) / 2) / nullif(positive_ct * negative_ct, 0) AS auc
FROM ranked GROUP BY feature"""

RAW_VALUE_DEGREES = """
SELECT attr_type, attr_value, count(DISTINCT entity_id) AS entity_ct FROM attribute_edges
WHERE entity_type = 'merchant' AND attr_type IS NOT NULL AND attr_value IS NOT NULL GROUP BY ALL"""

STREAM_EDGE_UPSERT = """
SELECT entity_id, attr_type, attr_subtype, attr_value, source_row,
       min(start_ts) AS start_ts, max(end_ts) AS end_ts, max(modified_ts) AS modified_ts
FROM attribute_edges WHERE entity_type = 'merchant' AND attr_value IS NOT NULL GROUP BY ALL"""
