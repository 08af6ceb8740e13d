"""The delivery audits in DuckDB SQL."""

from collections.abc import Mapping, Sequence

from tallario import study
from tallario.functions.cells_sql import (
    WHITESPACE_PATTERN,
    by_spelling,
    null_if_missing_code,
    clean_cell,
    clean_key,
    number,
    strip,
    union_all,
)
from tallario.plans.audit import PROFILED_COLUMNS, MODULE_RELATIONSHIPS
from tallario.plans.master_sql import MASTER_TABLE, clean_module_sql
from tallario.study import REC41, REC42, REC44, REC0111, RECH0, RECH23, Module


def _unpivot_values_sql(selection: Mapping[Module, Sequence[str]]) -> str:
    return union_all(
        f"SELECT '{module.name}' AS module_name, '{name}' AS column_name, src_row, {name} AS value FROM {module.name}"
        for module, names in selection.items()
        for name in names
    )


def _numeric_values_sql(selection: Mapping[Module, Sequence[str]]) -> str:
    cleaned_sql = f"SELECT column_name, {clean_cell('value')} AS cell FROM ({_unpivot_values_sql(selection)})"
    return f"SELECT column_name, {number('cell')} AS value FROM ({cleaned_sql})"


_RANK = "row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS FIRST)"

RAW_PROFILE = f"""
WITH counts AS (SELECT module_name, column_name, value, count(*) AS n FROM ({_unpivot_values_sql(PROFILED_COLUMNS)}) GROUP BY ALL)
SELECT module_name, column_name,
       sum(n)::BIGINT AS n_rows,
       sum(if(value IS NOT NULL, n, 0))::BIGINT AS n_values,
       sum(if({strip("value")} = '', n, 0))::BIGINT AS n_blank,
       sum(if({strip("value")} NOT IN ('', value), n, 0))::BIGINT AS n_padded,
       count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NOT NULL, n, 0)) AS top_count
FROM counts
GROUP BY module_name, column_name
"""

FIRST_ROWS_PREVIEW = f"""
SELECT *, row_number() OVER (PARTITION BY module_name, column_name ORDER BY src_row)::INTEGER AS row_no
FROM ({_unpivot_values_sql(PROFILED_COLUMNS)})
QUALIFY row_no <= 5
"""

RAW_CODE_COUNTS = f"""
SELECT column_name, value, count(*) AS n, {_RANK} AS rank
FROM ({_unpivot_values_sql({RECH0: ["hv025"], RECH23: ["hv270"], REC0111: ["v106"]})})
GROUP BY column_name, value
"""

TOP_RAW_VALUES = f"""
SELECT column_name, {_RANK}::INTEGER AS rank, value, count(*) AS n
FROM ({_unpivot_values_sql({RECH23: ["hv201", "hv205"], REC44: ["hw1", "hw70"]})})
WHERE module_name = 'rech23' OR value IS NOT NULL
GROUP BY module_name, column_name, value
QUALIFY rank <= if(module_name = 'rech23', 10, 20)
"""

MEASURES_BY_POLICY = f"""
WITH spellings AS (
    SELECT column_name, {clean_cell("value")} AS cell, count(*) AS n
    FROM ({union_all(_unpivot_values_sql({variable.module: [variable.source]}) for variable in study.VARIABLES)})
    GROUP BY ALL
)
SELECT *, {number("cell")} AS parsed, {null_if_missing_code("cell")} AS by_value, {by_spelling("cell")} AS by_spelling,
       {by_spelling("cell", study.SHORT_MISSING_CODES)} AS by_short_list
FROM spellings
WHERE cell IS NOT NULL
"""

RAW_MEASURE_STATISTICS = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM ({_numeric_values_sql({REC42: ["v438"], REC41: ["m19"], REC44: ["hw1", "hw70"]})})
GROUP BY column_name
"""

SUSPECT_VALUES = f"""
SELECT column_name, value, count(*) AS n
FROM ({_numeric_values_sql({REC42: ["v438"], REC41: ["m19"]})})
WHERE value > if(column_name = 'v438', 9000, 90)
GROUP BY ALL
"""

MASTER_COLUMN_PROFILE = f"""
WITH filled AS (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({MASTER_TABLE}))
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values
)
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'INTEGER' THEN 'integer' WHEN 'DOUBLE' THEN 'float' END AS kind,
       n_rows, n_values, n_rows - n_values AS n_null
FROM filled JOIN (DESCRIBE {MASTER_TABLE}) USING (column_name)
"""


def _key_audit_sql(module: Module) -> str:
    keys = ", ".join(module.keys)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in module.keys)
    return f"""
    WITH years AS (SELECT src_row, {clean_cell("id1")} AS year FROM {module.name}),
    variants AS (
        SELECT * EXCLUDE (src_row), count(*) AS n FROM ({clean_module_sql(module)}) JOIN years USING (src_row) GROUP BY ALL
    ),
    per_key AS (SELECT {keys_not_null} AS keyed, sum(n) AS n, count(*) AS kinds FROM variants GROUP BY {keys})
    SELECT '{module.name}' AS module_name,
           coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (keyed) AS distinct_keys,
           coalesce(sum(n - 1) FILTER (keyed), 0)::BIGINT AS surplus_rows,
           count(*) FILTER (keyed AND kinds > 1) AS conflicting_keys
    FROM per_key
    """


KEY_AUDIT = union_all(map(_key_audit_sql, study.MODULES))


def _key_overlap_sql(left: Module, right: Module) -> str:
    left_keys_sql, right_keys_sql = (
        f"SELECT * FROM (SELECT {', '.join(left.keys)} FROM ({clean_module_sql(module)})) WHERE COLUMNS(*) IS NOT NULL"
        for module in (left, right)
    )
    return f"""
    SELECT '{left.name}' AS left_module, '{right.name}' AS right_module,
           (SELECT count(*) FROM ({left_keys_sql} INTERSECT {right_keys_sql})) AS n_both,
           (SELECT count(*) FROM ({left_keys_sql} EXCEPT {right_keys_sql})) AS n_left_only,
           (SELECT count(*) FROM ({right_keys_sql} EXCEPT {left_keys_sql})) AS n_right_only
    """


KEY_COVERAGE = union_all(
    _key_overlap_sql(left, right)
    for left, right_modules in MODULE_RELATIONSHIPS
    for right in right_modules
)

_CODEBOOK_ENTRIES = """
WITH documents AS (
    SELECT module_name, file_path, try_cast(json_text AS JSON) AS document FROM codebooks
), lists AS (
    SELECT *, CASE WHEN len(document -> '$.variables[*]') > 0 THEN document -> '$.variables[*]'
                   ELSE document -> '$.diccionario_variables[*]' END AS entries
    FROM documents
    WHERE json_type(document) = 'OBJECT'
), numbered AS (
    SELECT *, unnest(generate_series(least(len(entries), 1), len(entries)))::INTEGER AS entry_no FROM lists
)
SELECT *, entries[entry_no] AS entry FROM numbered
"""

CODEBOOK_SUMMARY = f"""
SELECT module_name, file_path,
       document ->> '$.metadata.survey_name' AS survey_name,
       document ->> '$.metadata.questionnaire' AS questionnaire,
       document ->> '$.metadata.source_file' AS source_file,
       len(entries)::INTEGER AS variables_count, entry_no,
       entry ->> 'variable' AS variable, entry ->> 'descripcion' AS descripcion
FROM ({_CODEBOOK_ENTRIES})
WHERE entry_no <= 10
"""

_ALL_CELLS = union_all(
    f"""SELECT '{module.name}' AS module_name, column_name, value
        FROM {module.name} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_row))))"""
    for module in study.MODULES
)

CODEBOOK_RANGE_COUNTS = f"""
WITH described AS (
    SELECT module_name, lower(entry ->> 'variable') AS column_name, arg_min(entry, entry_no) AS entry
    FROM ({_CODEBOOK_ENTRIES})
    GROUP BY ALL
), items AS (
    SELECT module_name, column_name, string_split(unnest(list_concat(
        entry ->> '$.alternativas[*].valor', string_split(regexp_replace(entry ->> 'rango', '{WHITESPACE_PATTERN}', '', 'g'), ',')
    )), ':') AS ends
    FROM described
), spans AS (
    SELECT *, {number("ends[1]")} AS low, {number("ends[-1]")} AS high FROM items WHERE len(ends) <= 2
), rules AS (
    SELECT module_name, column_name, list([low, high]) AS spans FROM spans WHERE low + high IS NOT NULL GROUP BY ALL
), texts AS (
    SELECT *, if(column_name IN {study.KEY_COLUMNS}, {clean_key("value")}, {clean_cell("value")}) AS cell
    FROM ({_ALL_CELLS}) JOIN rules USING (module_name, column_name)
), parsed AS (
    SELECT *, {number("cell")} AS number FROM texts
), judged AS (
    SELECT *, len(list_filter(spans, lambda span: number BETWEEN span[1] AND span[2])) > 0 AS allowed FROM parsed
)
SELECT module_name, column_name, count(*) - count(cell) AS n_null, count(cell) - count(number) AS n_junk,
       count(number) FILTER (allowed) AS n_allowed, count(number) FILTER (NOT allowed) AS n_outside
FROM judged
GROUP BY module_name, column_name
"""
