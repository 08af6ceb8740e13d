"""DuckDB SQL for the roster queries. Assumes that quoted fields contain no line breaks."""

from tallario.functions.cells_sql import clean_cell, clean_key, number, strip
from tallario.study import ROSTER_FLAGS, ROSTERS

ROSTER_CELLS = rf"""
WITH files AS (
    SELECT file_path,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
                       lambda line: line != '') AS lines
    FROM roster_files
), records AS (
    SELECT file_path, generate_subscripts(lines, 1) - 1 AS row_no,
           regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM files
), raw AS (
    SELECT file_path, row_no, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell FROM records
), unquoted AS (
    SELECT * REPLACE (CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS cell) FROM raw
)
SELECT r.file_path, r.row_no, h.column_no::INTEGER AS column_no, {strip("h.cell")} AS column_name,
       nullif(v.cell, '') AS value
FROM records r
JOIN unquoted h ON h.file_path = r.file_path AND h.row_no = 0
LEFT JOIN unquoted v ON (v.file_path, v.row_no, v.column_no) = (r.file_path, r.row_no, h.column_no)
WHERE r.row_no > 0
"""

ROSTER_IDENTIFIERS = f"""
WITH picked AS (
    SELECT file_path, row_no, list(column_name) AS header,
           first(value ORDER BY column_no) FILTER (column_name = 'HHID') AS household,
           first(value ORDER BY column_no) FILTER (column_name = 'QHCLUSTER') AS cluster,
           first(value ORDER BY column_no) FILTER (column_name = 'HVIDX') AS person
    FROM ({ROSTER_CELLS})
    GROUP BY file_path, row_no
)
SELECT file_path, row_no, {clean_key("household")} AS hhid, {clean_cell("cluster")} AS qhcluster,
       {clean_cell("person")} AS hvidx,
       nullif(array_to_string([name FOR name IN ['HHID', 'QHCLUSTER', 'HVIDX'] IF name NOT IN header], ','), '')
           AS missing_columns
FROM picked
"""

ROSTER_COLUMN_TYPES = rf"""
WITH cleaned AS (
    SELECT roster, column_name, {clean_cell("value")} AS cell FROM ({ROSTER_CELLS}) JOIN roster_files USING (file_path)
), parsed AS (
    SELECT *, {number("cell")} AS number,
           regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_whole
    FROM cleaned
)
SELECT roster, column_name,
       CASE WHEN column_name = 'HHID' THEN 'string'
            WHEN count(cell) = 0 THEN 'double'
            WHEN count(cell) = count(cell) FILTER (is_whole) THEN 'bigint'
            WHEN count(cell) = count(number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values,
       CASE WHEN inferred_type != 'string' THEN min(number) END AS min_value,
       CASE WHEN inferred_type != 'string' THEN max(number) END AS max_value
FROM parsed
GROUP BY roster, column_name
"""

PROGRAMME_FLAGS = f"""
SELECT hhid, {", ".join(f"bool_or(roster = '{roster}')::INTEGER AS {flag}" for roster, flag in ROSTER_FLAGS.items())},
       count(DISTINCT roster)::INTEGER AS programas_sociales_total
FROM ({ROSTER_IDENTIFIERS}) JOIN roster_files USING (file_path)
WHERE hhid IS NOT NULL AND roster IN {ROSTERS}
GROUP BY hhid
"""
