"""DuckDB SQL for the measurement stream's final state. The other streams converge to their batch results."""

from tallario.plans.master_sql import first_row_per_key_sql
from tallario.study import REC44

FIRST_MEASUREMENTS = first_row_per_key_sql(REC44)
