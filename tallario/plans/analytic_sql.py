"""DuckDB SQL for the analytic table and row attrition in the master and direct pipelines."""

from tallario import study
from tallario.plans.assembly_sql import COMBINATIONS
from tallario.plans.master_sql import CHILD_KEY, LINKED_RECORDS, MASTER_TABLE

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in study.STUDY_COLUMNS)

ANALYTIC_ROWS = f"""
SELECT {", ".join(study.ANALYTIC_COLUMNS)} FROM ({MASTER_TABLE}) WHERE llave_ninio IS NOT NULL AND {_IS_COMPLETE}
"""

DIRECT_ROWS = f"""
SELECT caseid, hhid, {CHILD_KEY} AS llave_ninio, {", ".join(study.STUDY_COLUMNS)},
       (haz_score < -2)::INTEGER AS desnutricion_cronica
FROM ({COMBINATIONS})
WHERE {_IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY caseid, llave_ninio ORDER BY src_rows) = 1
"""

ROW_ATTRITION = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM ({LINKED_RECORDS})) AS linked,
           (SELECT count(hhid) FROM ({LINKED_RECORDS})) AS master,
           (SELECT count(*) FROM ({ANALYTIC_ROWS})) AS analytic,
           (SELECT count(*) FROM ({COMBINATIONS})) AS assembled,
           (SELECT count(*) FROM ({COMBINATIONS}) WHERE {_IS_COMPLETE}) AS complete,
           (SELECT count(*) FROM ({DIRECT_ROWS})) AS direct
), steps AS (
    SELECT unnest(['master_key_filter', 'master_complete_cases', 'direct_complete_cases', 'direct_dedupe']) AS step,
           unnest([linked, master, assembled, complete]) AS rows_before,
           unnest([master, analytic, complete, direct]) AS rows_after
    FROM sizes
)
SELECT *, rows_before - rows_after AS rows_lost, 100 * rows_lost / greatest(rows_before, 1) AS pct_lost FROM steps
"""
