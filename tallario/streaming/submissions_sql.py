"""DuckDB SQL for the daily submission counts."""

from tallario.plans.requests_sql import REQUEST_ANNOTATIONS

DAILY_REQUESTS = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS request_day, count(*) AS n_requests,
       count(*) FILTER (valid) AS n_valid, count(*) FILTER (peso_banda = 'bajo') AS n_low_weight,
       count(*) FILTER (talla_banda = 'baja') AS n_short_mother
FROM ({REQUEST_ANNOTATIONS}) JOIN (SELECT DISTINCT request_id, submitted_at FROM scoring_requests) USING (request_id)
GROUP BY ALL
"""
