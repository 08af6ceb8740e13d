"""DuckDB SQL queries for the exploratory analysis."""

from tallario.functions.cells_sql import label, union_all
from tallario.plans.assembly import ASSEMBLED_NUMBERS
from tallario.plans.assembly_sql import ASSEMBLED_CHILDREN
from tallario.plans.exploration import (
    CODE_DISPLAY_LABELS,
    GROUP_STATS,
    ORDERED_DIMENSIONS,
    SUMMARY_METRICS,
)


def iqr_fences_sql(scores_sql: str) -> str:
    """Build SQL that adds per-group quartiles and IQR outlier flags to ``(dimension, category, haz_score)`` rows."""
    return f"""
    SELECT *, haz_score < q1 - 1.5 * (q3 - q1) - 1e-9 AS below, haz_score > q3 + 1.5 * (q3 - q1) + 1e-9 AS above
    FROM (
        SELECT *, quantile_cont(haz_score, 0.25) OVER peers AS q1, quantile_cont(haz_score, 0.75) OVER peers AS q3
        FROM ({scores_sql})
        WHERE category IS NOT NULL
        WINDOW peers AS (PARTITION BY dimension, category)
    )
    """


SCORES_BY_BACKGROUND = f"""
SELECT unnest(['riqueza', 'educacion_madre']) AS dimension, unnest([riqueza, educacion_madre]) AS category, haz_score
FROM ({ASSEMBLED_CHILDREN})
"""

Z_SCORE_SUMMARY = f"""
SELECT unnest({list(SUMMARY_METRICS)}) AS metric,
       unnest([avg(haz_score), median(haz_score), stddev_samp(haz_score), min(haz_score), max(haz_score),
               max(q1), max(q3), max(q3 - q1), count(*) FILTER (below OR above),
               100 * count(*) FILTER (haz_score < -2) / nullif(count(*), 0)]) AS value
FROM ({iqr_fences_sql(f"SELECT '' AS dimension, '' AS category, haz_score FROM ({ASSEMBLED_CHILDREN})")})
"""

_LISTED_GROUPS = union_all(
    f"SELECT '{dimension}' AS dimension, unnest({labels}) AS category, generate_subscripts({labels}, 1)::INTEGER AS ordinal"
    for dimension, labels in ORDERED_DIMENSIONS.items()
)

Z_SCORE_BY_GROUP = f"""
WITH figures AS (
    SELECT dimension, category, count(haz_score) AS n, avg(haz_score) AS mean, median(haz_score) AS median,
           stddev_samp(haz_score) AS std, q1, q3, q3 - q1 AS iqr, count(*) FILTER (below OR above) AS outliers
    FROM ({iqr_fences_sql(SCORES_BY_BACKGROUND)})
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(outliers, 0) AS outliers)
FROM ({_LISTED_GROUPS}) LEFT JOIN figures USING (dimension, category)
"""

_PAIRS = union_all(
    f"SELECT '{x}' AS x, '{y}' AS y, count({x} + {y}) AS n, corr({x}, {y}) AS r FROM children"
    for x in ASSEMBLED_NUMBERS
    for y in ASSEMBLED_NUMBERS
)

CORRELATIONS = f"""
WITH children AS MATERIALIZED ({ASSEMBLED_CHILDREN})
SELECT x, y, coalesce({label("x", CODE_DISPLAY_LABELS)}, x) AS x_label, coalesce({label("y", CODE_DISPLAY_LABELS)}, y) AS y_label,
       n, CASE WHEN isfinite(r) THEN r END AS r
FROM ({_PAIRS})
"""

Z_SCORE_DENSITY = f"""
WITH scores AS (
    SELECT haz_score AS v, count(*) OVER () AS n, min(v) OVER () AS low, max(v) OVER () - min(v) OVER () AS span,
           stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM ({ASSEMBLED_CHILDREN})
    WHERE haz_score IS NOT NULL
), grid AS (
    SELECT *, low + point_no * span / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point_no FROM scores WHERE span > 0)
)
SELECT point_no::INTEGER AS point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * max(n * span / 50) AS scaled_count
FROM grid
GROUP BY point_no, x
"""

STUDY_TABLE_CELLS = f"""
SELECT 'haz' AS report, metric AS row_label, 'Valor' AS column_label, value FROM ({Z_SCORE_SUMMARY})
UNION ALL
SELECT 'correlation', x, y, r FROM ({CORRELATIONS})
UNION ALL
SELECT dimension, category, unnest({list(GROUP_STATS)}), unnest([{", ".join(GROUP_STATS)}])
FROM ({Z_SCORE_BY_GROUP})
"""
