"""DuckDB SQL for the manifest statistics and the exported locations."""

from tallario.functions.cells_sql import clean_cell, clean_key
from tallario.plans.audit_sql import CODEBOOK_SUMMARY
from tallario.plans.master_sql import MASTER_TABLE

MANIFEST_STATS = f"""
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE {MASTER_TABLE})) AS column_count,
       count(*) FILTER (nivel_registro = 'hogar') AS rows_hogar,
       count(*) FILTER (nivel_registro = 'mujer') AS rows_mujer,
       count(*) FILTER (nivel_registro = 'nino') AS rows_nino,
       count(DISTINCT hhid) AS unique_hhid,
       count(DISTINCT caseid) AS unique_caseid,
       count(DISTINCT llave_ninio) AS unique_llave_ninio,
       count(llave_ninio) - count(DISTINCT llave_ninio) AS duplicate_llave_ninio,
       count(desnutricion_cronica) AS target_non_null,
       (SELECT count(DISTINCT module_name) FROM ({CODEBOOK_SUMMARY})) AS codebook_count
FROM ({MASTER_TABLE})
"""

EXPORTED_LOCATIONS = rf"""
SELECT unnest(['plain', 'gzip']) AS copy, src_row, {clean_key("hhid")} AS hhid,
       {clean_cell("COLUMNS(['ubigeo', 'codccpp', 'nomccpp', 'latitudy', 'longitudx'])")} AS "\0"
FROM rech0
"""
