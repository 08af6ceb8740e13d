"""DuckDB SQL for the joined child records and the row count after each join."""

from tallario import study
from tallario.functions.cells_sql import by_spelling, label
from tallario.plans.master_sql import clean_module_sql

COMBINATIONS = f"""
SELECT caseid, hhid, ninio_idx,
       {by_spelling("c44_hw70")} / 100 AS haz_score,
       {by_spelling("c44_hw1")} AS edad_meses,
       {by_spelling("rec41_m19")} / 1000 AS peso_nacer_kg,
       {by_spelling("rec42_v438")} / 10 AS talla_madre_cm,
       {by_spelling("m01_v106")} AS v106,
       {by_spelling("rech23_hv270")} AS hv270,
       {by_spelling("h0_hv025")} AS hv025,
       {label("hv025", study.ZONES)} AS zona,
       {label(by_spelling("rech23_hv201"), study.WATER_SOURCES)} AS agua,
       {label(by_spelling("rech23_hv205"), study.SANITATION)} AS saneamiento,
       {label("hv270", study.WEALTH)} AS riqueza,
       {label("v106", study.EDUCATION)} AS educacion_madre,
       [birth.src_row, child.src_row, woman.src_row, health.src_row, home.src_row, dwelling.src_row] AS src_rows
FROM ({clean_module_sql(study.REC41)}) AS birth
JOIN ({clean_module_sql(study.REC44)}) AS child USING (caseid, ninio_idx)
JOIN ({clean_module_sql(study.REC0111)}) AS woman USING (caseid)
JOIN ({clean_module_sql(study.REC42)}) AS health USING (caseid)
JOIN ({clean_module_sql(study.RECH0)}) AS home USING (hhid)
JOIN ({clean_module_sql(study.RECH23)}) AS dwelling USING (hhid)
"""

ASSEMBLED_CHILDREN = f"SELECT * EXCLUDE (src_rows) FROM ({COMBINATIONS})"

ROWS_AFTER_JOINS = f"""
WITH households AS (SELECT hhid FROM ({clean_module_sql(study.RECH0)}) JOIN ({clean_module_sql(study.RECH23)}) USING (hhid)),
women AS (SELECT caseid, hhid FROM ({clean_module_sql(study.REC0111)}) JOIN ({clean_module_sql(study.REC42)}) USING (caseid)),
children AS (SELECT caseid FROM ({clean_module_sql(study.REC41)}) JOIN ({clean_module_sql(study.REC44)}) USING (caseid, ninio_idx))
SELECT 'household_modules' AS step, count(*) AS n_rows FROM households
UNION ALL SELECT 'woman_modules', count(*) FROM women
UNION ALL SELECT 'child_modules', count(*) FROM children
UNION ALL SELECT 'children_and_mothers', count(*) FROM children JOIN women USING (caseid)
UNION ALL SELECT 'all_modules', count(*) FROM ({COMBINATIONS})
"""
