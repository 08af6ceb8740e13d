"""DuckDB SQL for the per-level blocks and the master table."""

from tallario import study
from tallario.functions.cells_sql import (
    null_if_missing_code,
    clean_cell,
    clean_key,
    label,
    union_all,
)
from tallario.plans.rosters_sql import PROGRAMME_FLAGS
from tallario.study import Module


def clean_module_sql(module: Module) -> str:
    """Return SQL that selects all rows of a module with cleaned values and prefixed column names."""
    key_map = {
        **dict(zip(module.delivered_keys, module.keys)),
        **({"hhid": "hhid"} if module == study.REC0111 else {}),
    }
    data_exprs = clean_cell(f"COLUMNS(* EXCLUDE (src_row, id1, {', '.join(key_map)}))")
    key_exprs = ", ".join(
        f"{clean_key(source_name)} AS {name}" for source_name, name in key_map.items()
    )
    return rf'SELECT src_row, {key_exprs}, {data_exprs} AS "{module.prefix}_\0" FROM {module.name}'


def first_row_per_key_sql(module: Module) -> str:
    """Return SQL that cleans and deduplicates a module, keeping the first row per key."""
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(module.keys)} ORDER BY src_row)"
    )
    return f"SELECT * FROM ({clean_module_sql(module)}) QUALIFY {row_number} = 1"


def _join_block_sql(base: Module, *others: Module) -> str:
    tables = {
        module: f"(SELECT * EXCLUDE (src_row) FROM ({first_row_per_key_sql(module)}))"
        for module in (base, *others)
    }
    joins = " ".join(
        f"LEFT JOIN {tables[module]} USING ({', '.join(module.keys)})"
        for module in others
    )
    return f"SELECT * FROM {tables[base]} {joins}"


CLEAN_WOMEN = clean_module_sql(study.REC0111)
HOUSEHOLD_BLOCK = _join_block_sql(study.RECH0, study.RECH23, study.RECH5)
WOMAN_BLOCK = _join_block_sql(study.REC0111, study.REC42)
CHILD_BLOCK = _join_block_sql(study.REC44, study.REC41, study.REC43)

CHILD_KEY = (
    "replace(hhid, ' ', '') || '-' || string_split(caseid, ' ')[-1] || '-' || ninio_idx"
)

LINKED_RECORDS = f"""
SELECT *, {CHILD_KEY} AS llave_ninio,
       CASE WHEN caseid IS NULL THEN 'hogar' WHEN ninio_idx IS NULL THEN 'mujer' ELSE 'nino' END AS nivel_registro
FROM (SELECT * FROM ({WOMAN_BLOCK}) FULL JOIN ({CHILD_BLOCK}) USING (caseid))
FULL JOIN ({HOUSEHOLD_BLOCK}) USING (hhid)
"""

RECORD_HIERARCHY = f"""
SELECT caseid, hhid, ninio_idx, llave_ninio, nivel_registro FROM ({LINKED_RECORDS}) WHERE hhid IS NOT NULL
"""

FIRST_ROWS_BY_LEVEL = union_all(f"""
    SELECT *
    FROM (SELECT '{module.level}' AS nivel_registro, {", ".join(module.keys)}, src_row FROM ({first_row_per_key_sql(module)}))
    WHERE COLUMNS(*) IS NOT NULL
    """ for module in study.BASE_MODULES)

MASTER_TABLE = f"""
SELECT records.*,
       {null_if_missing_code("c44_hw70")} / 100 AS haz_score,
       (haz_score < -2)::INTEGER AS desnutricion_cronica,
       {null_if_missing_code("c44_hw1")} AS edad_meses,
       {label(null_if_missing_code("rec41_b4"), study.SEXES)} AS sexo_nino,
       {null_if_missing_code("rec41_m19")} / 1000 AS peso_nacer_kg,
       {null_if_missing_code("m01_v012")} AS edad_madre,
       {null_if_missing_code("rec42_v438")} / 10 AS talla_madre_cm,
       {null_if_missing_code("rec42_v437")} / 10 AS peso_madre_kg,
       {label(null_if_missing_code("m01_v106"), study.EDUCATION)} AS educacion_madre,
       {label(null_if_missing_code("h0_hv025"), study.ZONES)} AS zona,
       {label(null_if_missing_code("rech23_hv201"), study.WATER_SOURCES)} AS agua,
       {label(null_if_missing_code("rech23_hv205"), study.SANITATION)} AS saneamiento,
       {label(null_if_missing_code("rech23_hv270"), study.WEALTH)} AS riqueza,
       {", ".join(f"coalesce({flag}, 0) AS {flag}" for flag in (*study.ROSTER_FLAGS.values(), study.FLAG_TOTAL))}
FROM ({LINKED_RECORDS}) AS records LEFT JOIN ({PROGRAMME_FLAGS}) USING (hhid)
WHERE hhid IS NOT NULL
"""
