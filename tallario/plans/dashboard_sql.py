"""The analytics dashboard queries in DuckDB SQL."""

from tallario import study
from tallario.functions.cells_sql import union_all
from tallario.plans.analytic_sql import ANALYTIC_ROWS
from tallario.plans.exploration_sql import SCORES_BY_BACKGROUND, iqr_fences_sql
from tallario.plans.master_sql import MASTER_TABLE

HEADLINE_METRICS = union_all(
    f"""
    SELECT '{source}' AS source, count(*) AS source_rows, count(*) FILTER (usable) AS usable_rows,
           avg(haz_score) FILTER (usable) AS mean_haz,
           avg(100 * (haz_score < -2)::INTEGER) FILTER (usable) AS pct_stunted,
           avg(edad_meses) FILTER (usable) AS mean_age,
           min(edad_meses) FILTER (usable) AS min_age,
           max(edad_meses) FILTER (usable) AS max_age
    FROM (SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in study.STUDY_COLUMNS)} AS usable FROM ({source_sql}))
    """
    for source, source_sql in (("master", MASTER_TABLE), ("analytic", ANALYTIC_ROWS))
)

PREVALENCE_BY_GROUP = f"""
SELECT CASE WHEN zona IS NOT NULL THEN 'zona' WHEN riqueza IS NOT NULL THEN 'riqueza'
            WHEN educacion_madre IS NOT NULL THEN 'educacion_madre' ELSE 'total' END AS dimension,
       coalesce(zona, riqueza, educacion_madre, 'total') AS category,
       count(*) AS n_children, count(*) FILTER (haz_score < -2) AS n_stunted,
       100 * n_stunted / nullif(n_children, 0) AS pct_stunted
FROM ({ANALYTIC_ROWS})
GROUP BY GROUPING SETS ((), (zona), (riqueza), (educacion_madre))
"""

PREVALENCE_BY_PROGRAMME = f"""
WITH memberships AS (
    SELECT unnest({list(study.ROSTERS)}) AS roster, unnest([{", ".join(study.ROSTER_FLAGS.values())}]) AS enrolled,
           riqueza, haz_score
    FROM ({MASTER_TABLE})
    WHERE nivel_registro = 'nino' AND haz_score IS NOT NULL AND riqueza IS NOT NULL
)
SELECT roster, riqueza, enrolled, count(*) AS n_measured, count(*) FILTER (haz_score < -2) AS n_stunted,
       100 * n_stunted / n_measured AS pct_stunted
FROM memberships
GROUP BY roster, riqueza, enrolled
"""

HISTOGRAMS = f"""
WITH cells AS MATERIALIZED (
    SELECT unnest(['haz_score', 'edad_meses']) AS column_name, unnest([50, 60]) AS bins,
           unnest([haz_score, edad_meses]) AS v
    FROM ({ANALYTIC_ROWS})
), ranges AS (
    SELECT column_name, bins, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS low, max(v) + pad AS high,
           unnest(range(bins)) AS bin_no
    FROM cells
    GROUP BY column_name, bins
), edges AS (
    SELECT *, low + bin_no * (high - low) / bins AS lower, low + (bin_no + 1) * (high - low) / bins AS upper FROM ranges
)
SELECT e.column_name, bin_no::INTEGER AS bin_no, round(lower, 6) AS bin_low, round(upper, 6) AS bin_high, count(v) AS n
FROM edges e
LEFT JOIN cells c ON c.column_name = e.column_name AND v >= lower - 1e-9 AND (v < upper - 1e-9 OR bin_no = e.bins - 1)
GROUP BY ALL
"""

_SCORES_BY_ZONE = f"SELECT 'zona' AS dimension, zona AS category, haz_score, caseid, llave_ninio FROM ({ANALYTIC_ROWS})"

BOX_STATS = f"""
SELECT dimension, category, count(*) AS n, q1, median(haz_score) AS median, q3,
       min(haz_score) FILTER (NOT below) AS whisker_low, max(haz_score) FILTER (NOT above) AS whisker_high,
       count(*) FILTER (below) AS n_below, count(*) FILTER (above) AS n_above
FROM ({iqr_fences_sql(union_all([_SCORES_BY_ZONE, SCORES_BY_BACKGROUND]))})
WHERE haz_score IS NOT NULL
GROUP BY ALL
"""

OUTLIER_CHILDREN = f"""
SELECT caseid, llave_ninio, category AS zona, haz_score, if(below, 'below', 'above') AS side,
       if(below, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
FROM ({iqr_fences_sql(_SCORES_BY_ZONE)})
WHERE below OR above
"""

TREND_LINES = union_all(f"""
    SELECT '{predictor}' AS predictor, count(*) AS n,
           CASE WHEN min({predictor}) < max({predictor}) THEN regr_slope(haz_score, {predictor}) END AS slope,
           avg(haz_score) - slope * avg({predictor}) AS intercept,
           CASE WHEN slope IS NOT NULL AND min(haz_score) < max(haz_score) THEN pow(corr(haz_score, {predictor}), 2) END AS r2
    FROM ({ANALYTIC_ROWS})
    """ for predictor in ("peso_nacer_kg", "talla_madre_cm"))
