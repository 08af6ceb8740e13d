"""DuckDB SQL queries for feature scaling, categorical encoding, class weights and cross-validation folds."""

from tallario.plans.analytic_sql import ANALYTIC_ROWS
from tallario.plans.features import PASSTHROUGH_COLUMNS, STANDARDIZED_NAMES
from tallario.plans.master_sql import MASTER_TABLE
from tallario.plans.requests_sql import VALIDATED_REQUESTS
from tallario.study import CATEGORICAL_INPUTS, NUMERIC_INPUTS

_Z_SCORES = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {alias}"
    for name, alias in STANDARDIZED_NAMES.items()
)
STANDARDIZED_INPUTS = f"SELECT caseid, llave_ninio, {_Z_SCORES} FROM ({ANALYTIC_ROWS})"

_UNNEST_NUMERIC_INPUTS = (
    f"unnest([0, 1, 2]) AS slot, unnest([{', '.join(NUMERIC_INPUTS)}]) AS number"
)
_UNNEST_CATEGORICAL_INPUTS = f"unnest({list(CATEGORICAL_INPUTS)}) AS feature, unnest([{', '.join(CATEGORICAL_INPUTS)}]) AS category"

CATEGORY_SLOTS = f"""
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY category)::INTEGER AS ordinal,
       2 + row_number() OVER (ORDER BY list_position({list(CATEGORICAL_INPUTS)}, feature), category)::INTEGER AS slot
FROM (SELECT DISTINCT {_UNNEST_CATEGORICAL_INPUTS} FROM ({ANALYTIC_ROWS}))
"""

REQUEST_VECTORS = f"""
WITH requests AS (SELECT * FROM ({VALIDATED_REQUESTS}) WHERE valid),
slots AS MATERIALIZED ({CATEGORY_SLOTS}),
scales AS (
    SELECT slot, avg(number) AS mean, coalesce(nullif(stddev_pop(number), 0), 1) AS deviation
    FROM (SELECT {_UNNEST_NUMERIC_INPUTS} FROM ({ANALYTIC_ROWS}))
    GROUP BY slot
), entries AS (
    SELECT request_id, slot, (number - mean) / deviation AS value
    FROM (SELECT request_id, {_UNNEST_NUMERIC_INPUTS} FROM requests) JOIN scales USING (slot)
    UNION ALL
    SELECT request_id, slot, 1 FROM (SELECT request_id, {_UNNEST_CATEGORICAL_INPUTS} FROM requests) JOIN slots USING (feature, category)
)
SELECT *, (SELECT 3 + count(*) FROM slots)::INTEGER AS n_slots FROM entries
"""

PASSTHROUGH_VECTORS = f"""
WITH slots AS MATERIALIZED ({CATEGORY_SLOTS}),
children AS MATERIALIZED (FROM ({MASTER_TABLE}) SEMI JOIN ({ANALYTIC_ROWS}) USING (caseid, llave_ninio)),
entries AS (
    SELECT caseid, llave_ninio, unnest([0, 1, 2]) AS slot, unnest({list(STANDARDIZED_NAMES)}) AS feature,
           unnest([{", ".join(STANDARDIZED_NAMES.values())}]) AS value
    FROM ({STANDARDIZED_INPUTS})
    UNION ALL
    SELECT caseid, llave_ninio, slot, feature, 1
    FROM (SELECT caseid, llave_ninio, {_UNNEST_CATEGORICAL_INPUTS} FROM children) JOIN slots USING (feature, category)
    UNION ALL
    SELECT caseid, llave_ninio, (SELECT max(slot) FROM slots) + unnest([1, 2, 3]), unnest({list(PASSTHROUGH_COLUMNS)}),
           unnest([{", ".join(PASSTHROUGH_COLUMNS)}])
    FROM children
)
SELECT *, (SELECT max(slot) + 1 FROM entries) AS n_slots FROM entries
"""

CLASS_BALANCE = f"""
SELECT label, n, n / sum(n) OVER () AS share, sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight,
       if(label = 0, 1, (sum(n) OVER () - n) / n) AS ratio_weight
FROM (SELECT desnutricion_cronica AS label, count(*) AS n FROM ({ANALYTIC_ROWS}) GROUP BY ALL)
"""

CLASS_SHARES_BY_SPLIT = f"""
WITH sizes AS (
    SELECT count(*) AS everyone, sum(desnutricion_cronica)::BIGINT AS positives, (everyone + 4) // 5 AS tested,
           (2 * tested * positives + everyone) // (2 * everyone) AS tested_positives
    FROM ({ANALYTIC_ROWS})
), splits AS (
    SELECT unnest(['all', 'test', 'train']) AS split, unnest([everyone, tested, everyone - tested]) AS size,
           unnest([positives, tested_positives, positives - tested_positives]) AS stunted
    FROM sizes
)
SELECT split, label, n, n / size AS share
FROM (SELECT *, unnest([0, 1]) AS label, unnest([size - stunted, stunted]) AS n FROM splits)
WHERE n > 0
"""

STRATIFIED_FOLDS = f"""
SELECT caseid, llave_ninio, desnutricion_cronica AS label,
       ntile(3) OVER (PARTITION BY desnutricion_cronica ORDER BY caseid, llave_ninio)::INTEGER AS fold
FROM ({ANALYTIC_ROWS})
"""
