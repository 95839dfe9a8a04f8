"""DuckDB reference query that the tests use to verify the payment scaling job."""

from riskloom.sources.schemas import PAYMENT_FEATURES


def _standardise_sql(name: str) -> str:
    training_value = f"CASE WHEN elapsed_s < 86400 AND isfinite({name}) THEN {name} END"
    mean, stddev = (
        f"{agg_func}({training_value}) OVER ()" for agg_func in ("avg", "stddev_pop")
    )
    return f"CASE WHEN isfinite({name}) THEN ({name} - {mean}) / coalesce(nullif({stddev}, 0), 1) END AS {name}"


STANDARD_SCALE_PAYMENTS = f"""
SELECT payment_id, coalesce(elapsed_s < 86400, false) AS is_train, {", ".join(map(_standardise_sql, PAYMENT_FEATURES))}
FROM card_payments"""
