"""DuckDB reference SQL for the individual pipeline steps."""

from wellcycle.queries.common_sql import EXAMPLES_CTES, FEATURE_LIST
from wellcycle.queries.extract_sql import JOINED_CYCLES
from wellcycle.queries.losses_sql import EPOCHS_CTE

DISTINCT_WELLS = "SELECT DISTINCT uwi FROM wells WHERE uwi IS NOT NULL"

WELLS_NOT_LANDED = f"""
{DISTINCT_WELLS} AND (length(uwi) != 10 OR 'landing/' || uwi || '.csv' NOT IN (SELECT object_key FROM stored_objects))
"""

CYCLE_PROJECTION = f"""
SELECT wellbore_id, uwi, well_name, cycle_index, start_time, {FEATURE_LIST} AS features
FROM ({JOINED_CYCLES}) WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL
"""

ORDER_CYCLES = """
SELECT row_id, uwi, cycle_index, start_time,
       row_number() OVER (PARTITION BY uwi ORDER BY start_time, cycle_index, row_id) - 1 AS position
FROM cycle_history
"""

FINITE_AUDIT = f"""
WITH {EXAMPLES_CTES}
SELECT uwi, count(*) AS n_examples, count(*) FILTER (len([v FOR v IN row_values IF isfinite(v)]) < 81) AS n_non_finite
FROM (SELECT uwi, {FEATURE_LIST} || [ctl_close, ctl_open, y_rate, y_speed] AS row_values FROM examples) GROUP BY uwi
"""

MIN_HISTORY_FILTER = f"""
WITH {EXAMPLES_CTES}
SELECT uwi, step, count(*) OVER (PARTITION BY uwi) AS num_steps, ctl_close, ctl_open, y_rate, y_speed
FROM examples QUALIFY num_steps >= 1000
"""

DECISION_POINT = f"""
WITH {EXAMPLES_CTES}
SELECT uwi, cycle_index, start_time, {FEATURE_LIST} AS features, ctl_close, ctl_open, y_rate, y_speed
FROM examples QUALIFY step = max(step) OVER (PARTITION BY uwi)
"""

SNAPSHOT_WRITE = f"""
WITH {EXAMPLES_CTES}
SELECT uwi, step, {FEATURE_LIST}::FLOAT[] AS features, ctl_close::FLOAT AS ctl_close, ctl_open::FLOAT AS ctl_open,
       y_rate::FLOAT AS y_rate, y_speed::FLOAT AS y_speed
FROM examples QUALIFY count(*) OVER (PARTITION BY uwi) >= 1000
"""

LATEST_SNAPSHOT = """
SELECT record_id, snapshot_date, uwi, num_steps FROM sequence_records QUALIFY snapshot_date = max(snapshot_date) OVER ()
"""

LOSS_HISTORY_SCAN = f"WITH {EPOCHS_CTE} SELECT * EXCLUDE (finite_loss) FROM epochs"

HISTORY_FRESHNESS = f"""
WITH {EPOCHS_CTE}
SELECT model_name, count(*) AS n_epochs,
       date_diff('microsecond', max(logged_at), TIMESTAMP '2024-03-01 06:00:00') / 6e7 AS minutes_since_update
FROM epochs GROUP BY model_name
"""
