"""Reusable fragments of the DuckDB SQL statements that state what
the queries return."""

from streamscore.schema import CLINICAL_CATEGORICAL, CLINICAL_FEATURES


def train_sql(key: str) -> str:
    """True for training rows of the key-hash split."""
    return (f"(CAST(concat('0x', substr(md5(concat('42:', {key})), 1, 8)) AS BIGINT)"
            f" % 100 < 80)")


def usable_sql(label: str = "target", features=CLINICAL_FEATURES) -> str:
    """Label 0 or 1 and every feature present and not NaN."""
    parts = [f"coalesce({label} IN (0, 1), false)"]
    parts += [f"({c} IS NOT NULL AND NOT isnan({c}))" for c in features]
    return "(" + " AND ".join(parts) + ")"


def category_index_cte(source: str, key: str) -> str:
    """CTE body ranking categories of usable training rows of ``source``."""
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS category FROM t"
        for c in CLINICAL_CATEGORICAL)
    return f"""
    t AS (SELECT * FROM {source} WHERE {train_sql(key)} AND {usable_sql()}),
    long_cats AS ({longs}),
    cat_index AS (
      SELECT column_name, category, count(*) AS row_count,
             CAST(row_number() OVER (PARTITION BY column_name
                  ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS category_index
      FROM long_cats GROUP BY column_name, category)"""


def seen_sql(alias: str = "") -> str:
    """True when the row's three category values occur in cat_index."""
    prefix = f"{alias}." if alias else ""
    return "(" + " AND ".join(
        f"CAST({prefix}{c} AS VARCHAR) IN (SELECT category FROM cat_index"
        f" WHERE column_name = '{c}')" for c in CLINICAL_CATEGORICAL) + ")"


