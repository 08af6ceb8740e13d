"""DuckDB SQL queries for the geographic reports."""

from tallario import study
from tallario.functions.cells_sql import null_if_missing_code, label, number
from tallario.plans.maps import PAGE_DEPARTMENTS, WATCHED_DEPARTMENTS
from tallario.plans.master_sql import MASTER_TABLE, first_row_per_key_sql

GEOCODED_HOUSEHOLDS = rf"""
WITH digits AS (
    SELECT *,
           CASE WHEN regexp_full_match(h0_ubigeo, '\d+(\.0)?') THEN ltrim(split_part(h0_ubigeo, '.', 1), '0') END AS d
    FROM ({first_row_per_key_sql(study.RECH0)})
    WHERE hhid IS NOT NULL
), codes AS (
    SELECT *, repeat('0', 6 - length(d)) || d AS dist_cod FROM digits
)
SELECT hhid, dist_cod[:2] AS dept_cod, dist_cod[:4] AS prov_cod, dist_cod,
       coalesce({label("dept_cod", study.DEPARTMENTS)}, 'Desconocido') AS departamento,
       coalesce(departamento || ' · Prov ' || dist_cod[3:4], 'Desconocido') AS provincia,
       coalesce(provincia || ' · Dist ' || dist_cod[5:], 'Desconocido') AS distrito,
       {label(null_if_missing_code("h0_hv025"), study.ZONES)} AS zona,
       {number("h0_latitudy")} AS lat, {number("h0_longitudx")} AS lon
FROM codes
"""

GEOCODED_RECORDS = f"""
SELECT master.*, prov_cod, dist_cod, lat, lon, coalesce(departamento, 'Desconocido') AS departamento,
       coalesce(provincia, 'Desconocido') AS provincia, coalesce(distrito, 'Desconocido') AS distrito
FROM ({MASTER_TABLE}) AS master LEFT JOIN ({GEOCODED_HOUSEHOLDS}) USING (hhid)
"""

_RECORDS_BY_AREA = f"""
SELECT *, unnest(['Departamento', 'Provincia', 'Distrito']) AS nivel,
       unnest([departamento, provincia, distrito]) AS area
FROM ({GEOCODED_RECORDS})
"""


def _ranked_areas_sql(condition: str) -> str:
    return f"""
    WITH areas AS (
        SELECT nivel, area, count(*) AS registros, avg(lat) AS lat, avg(lon) AS lon,
               sum(count(*)) OVER (PARTITION BY nivel) AS everyone
        FROM ({_RECORDS_BY_AREA})
        WHERE {condition}
        GROUP BY nivel, area
    ), shares AS (
        SELECT *, 10000 * registros // everyone AS whole, 2 * (10000 * registros % everyone) AS twice_rest FROM areas
    )
    SELECT nivel, area, row_number() OVER (PARTITION BY nivel ORDER BY registros DESC, area) AS rank, registros,
           (whole + (twice_rest + whole % 2 > everyone)::INTEGER) / 100 AS pct, lat, lon
    FROM shares
    """


RANKED_AREAS = _ranked_areas_sql("true")

TOP_RURAL_AREAS = f"""
SELECT nivel, area, rank::INTEGER AS rank, registros, pct
FROM ({_ranked_areas_sql(f"zona = 'Rural' AND departamento IN {WATCHED_DEPARTMENTS}")})
WHERE rank <= 15
"""

COVERAGE_BY_ZONE = f"""
SELECT zone_filter, count(hhid) AS registros, count(DISTINCT departamento) AS departamentos,
       count(DISTINCT prov_cod) AS provincias, count(DISTINCT dist_cod) AS distritos
FROM (VALUES ('Todas'), ('Urbano'), ('Rural')) AS choices(zone_filter)
LEFT JOIN ({GEOCODED_RECORDS}) ON zone_filter IN ('Todas', zona)
GROUP BY zone_filter
"""

FILTER_OPTIONS = f"""
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY value)::INTEGER AS ordinal
FROM (
    SELECT DISTINCT unnest(['departamento', 'zona']) AS filter_name, unnest([departamento, zona]) AS value
    FROM ({GEOCODED_RECORDS})
)
WHERE value IS NOT NULL
UNION ALL
SELECT 'zona', 'Todas', 0
"""

_PAGE_FILTER = f"zona = 'Urbano' AND departamento IN {PAGE_DEPARTMENTS}"

URBAN_PAGE = f"""
SELECT 'area' AS panel, nivel AS section, area AS item, registros AS n, rank, pct, lat, lon, rank <= 15 AS in_top
FROM ({_ranked_areas_sql(_PAGE_FILTER)})
UNION ALL BY NAME
SELECT 'option' AS panel, filter_name AS section, value AS item, ordinal AS rank FROM ({FILTER_OPTIONS})
UNION ALL BY NAME
SELECT 'coverage' AS panel, 'total' AS section,
       unnest(['registros', 'departamentos', 'provincias', 'distritos']) AS item,
       unnest([count(*), count(DISTINCT departamento), count(DISTINCT prov_cod), count(DISTINCT dist_cod)]) AS n
FROM ({GEOCODED_RECORDS})
WHERE {_PAGE_FILTER}
HAVING count(*) > 0
"""

PREVALENCE_BY_AREA = f"""
SELECT nivel, area, count(*) AS n_measured, count(*) FILTER (haz_score < -2) AS n_stunted,
       100 * n_stunted / n_measured AS pct_stunted, avg(haz_score) AS mean_haz
FROM ({_RECORDS_BY_AREA})
WHERE nivel_registro = 'nino' AND haz_score IS NOT NULL
GROUP BY nivel, area
"""
