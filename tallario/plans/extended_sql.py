"""DuckDB SQL query for the modelling table with additional predictors."""

from tallario import study
from tallario.functions.cells_sql import null_if_missing_code, number
from tallario.plans.maps_sql import GEOCODED_RECORDS


def _illness_flag_sql(column: str) -> str:
    return f"CASE WHEN {null_if_missing_code(column)} = 0 THEN 0 WHEN {null_if_missing_code(column)} != 8 THEN 1 END"


EXTENDED_ROWS = f"""
FROM (
    SELECT {", ".join(study.ANALYTIC_COLUMNS)}, departamento, {number("h0_hv040")} AS altitud_m,
           CASE WHEN least(peso_madre_kg, talla_madre_cm) > 0 THEN peso_madre_kg / (talla_madre_cm / 100) ** 2 END
               AS imc_madre,
           {_illness_flag_sql("rec43_h11")} AS diarrea, {_illness_flag_sql("rec43_h31")} AS tos,
           CASE WHEN {null_if_missing_code("rec41_m4")} BETWEEN 0 AND 59 THEN {null_if_missing_code("rec41_m4")} END AS meses_lactancia,
           {null_if_missing_code("h0_hv009")} AS miembros_hogar, {null_if_missing_code("h0_hv014")} AS ninos_menores_5
    FROM ({GEOCODED_RECORDS})
)
WHERE COLUMNS(*) IS NOT NULL
"""
