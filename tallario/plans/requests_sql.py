"""DuckDB SQL for annotating form submissions."""

# Parquet statistics exclude NaN and a range predicate may be resolved from them alone, so check NaN explicitly.
VALIDATED_REQUESTS = """
SELECT DISTINCT *,
       (edad_meses BETWEEN 0 AND 59 AND peso_nacer_kg BETWEEN 0.5 AND 6 AND talla_madre_cm BETWEEN 100 AND 200
        AND NOT isnan(peso_nacer_kg + talla_madre_cm)) IS TRUE AS valid
FROM scoring_requests
"""

REQUEST_ANNOTATIONS = f"""
WITH worded AS (
    SELECT *, edad_meses // 12 || if(edad_meses // 12 = 1, ' año', ' años') AS years,
           edad_meses % 12 || if(edad_meses % 12 = 1, ' mes', ' meses') AS months
    FROM ({VALIDATED_REQUESTS})
)
SELECT request_id, valid,
       CASE WHEN NOT valid THEN NULL WHEN edad_meses = 0 THEN 'Recién nacido' WHEN edad_meses < 12 THEN months
            WHEN edad_meses % 12 = 0 THEN years ELSE years || ' y ' || months END AS edad_texto,
       CASE WHEN NOT valid THEN NULL WHEN peso_nacer_kg < 2.5 THEN 'bajo' WHEN peso_nacer_kg >= 3 THEN 'adecuado'
           END AS peso_banda,
       CASE WHEN NOT valid THEN NULL WHEN talla_madre_cm < 145 THEN 'baja' WHEN talla_madre_cm >= 150 THEN 'adecuada'
           END AS talla_banda
FROM worded
"""
