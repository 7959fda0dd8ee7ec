"""The history of the education table, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataflow.operators.row_history import row_changes, row_validity
from strataflow.plans.education import _chain_sql, build_history
from strataflow.schemas import EDUCATION_COLUMNS


def version_row_changes(spark: SparkSession, base: str) -> DataFrame:
    """The rows that each of the twelve change versions added and removed, with their number."""
    return row_changes(build_history(spark, base, label="row_changes"))


def education_validity(spark: SparkSession, base: str) -> DataFrame:
    """Every row that the table ever held, with the versions during which it was valid."""
    return row_validity(build_history(spark, base, label="validity"))


_COLUMNS = ", ".join(EDUCATION_COLUMNS)
_VERSIONS = _chain_sql(12).rsplit("\nSELECT", 1)[0]

VERSION_ROW_CHANGES_SQL = f"""{_VERSIONS},
d AS ({" UNION ALL ".join(
    f"SELECT {v} AS version, {_COLUMNS}, sum(n) AS n FROM (SELECT *, 1 AS n FROM v{v} UNION ALL SELECT *, -1 FROM v{v - 1}) GROUP BY ALL"
    for v in range(1, 13)
)})
SELECT version, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, {_COLUMNS}, CAST(abs(n) AS BIGINT) AS copies
FROM d WHERE n <> 0
"""

EDUCATION_VALIDITY_SQL = f"""{_VERSIONS},
c AS ({" UNION ALL ".join(f"SELECT {v} AS v, {_COLUMNS}, count(*) AS copies FROM v{v} GROUP BY ALL" for v in range(13))}),
r AS (SELECT *, v - row_number() OVER (PARTITION BY {_COLUMNS}, copies ORDER BY v) AS run FROM c)
SELECT {_COLUMNS}, copies, CAST(min(v) AS INT) AS valid_from, CAST(nullif(max(v), 12) AS INT) AS valid_to
FROM r GROUP BY {_COLUMNS}, copies, run
"""
