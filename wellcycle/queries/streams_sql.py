"""DuckDB reference SQL for the final results of the streaming queries."""

from wellcycle.queries.common_sql import (
    MASKED_ERRORS,
    MERGED_CTES,
    render_per_feature,
    build_examples_ctes,
)
from wellcycle.queries.extract_sql import JOINED_CYCLES
from wellcycle.queries.ingest_sql import NEW_LINES
from wellcycle.queries.losses_sql import EPOCHS_CTE
from wellcycle.queries.policy_sql import REPORT_SELECT, SCORED_CTES, build_search_ctes

_N_STREAMED_EXPR = "(count_if(origin = 'delta') OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING))::INT AS n_streamed"
_EXAMPLES_CTE = f"WITH {MERGED_CTES}, {build_examples_ctes('merged', _N_STREAMED_EXPR)}"

STREAM_EXTRACT = f"""
WITH landed AS (
    SELECT uwi, start_time, cycle_index, date_calc, {render_per_feature("IF(isnan({f}), NULL, {f}) AS {f}")}
    FROM ({JOINED_CYCLES}) WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL AND date_calc >= DATE '2010-01-01'
)
SELECT uwi, start_time, cycle_index, count(*) OVER copies AS n_landed, date_calc AS first_calc,
       [{render_per_feature("{f}")}] AS features
FROM landed ANTI JOIN cycle_history USING (uwi, start_time, cycle_index)
WINDOW copies AS (PARTITION BY uwi, start_time, cycle_index)
QUALIFY row_number() OVER (copies ORDER BY date_calc, {render_per_feature("{f} NULLS FIRST")}) = 1
"""

STREAM_INGEST = NEW_LINES

STREAM_EXAMPLES = f"""{_EXAMPLES_CTE}
SELECT uwi, step, cycle_index, start_time, n_streamed, ctl_close, ctl_open, y_rate, y_speed
FROM examples WHERE n_streamed > 0
"""

STREAM_RECOMMENDATIONS = f"""{_EXAMPLES_CTE}, {build_search_ctes("is_newest")}
SELECT * FROM (SELECT uwi, count(*) AS rows_added FROM merged WHERE origin = 'delta' GROUP BY uwi)
JOIN ({REPORT_SELECT}) USING (uwi)
"""

STREAM_DAILY_PRODUCTION = f"""
WITH {MERGED_CTES}
SELECT uwi, start_time::DATE AS cycle_day, count(*) AS n_cycles,
       coalesce(sum(gas_per_cycle) FILTER (isfinite(gas_per_cycle)), 0) AS gas_total,
       count(*) FILTER (isfinite(plunger_speed) AND plunger_speed > 1) AS n_arrivals,
       avg(plunger_speed) FILTER (isfinite(plunger_speed) AND plunger_speed > 1) AS avg_speed
FROM first_arrivals GROUP BY ALL
"""

STREAM_PREDICTION_ERRORS = f"""{_EXAMPLES_CTE}, {SCORED_CTES}
SELECT cycle_day, {MASKED_ERRORS}
FROM scored JOIN (SELECT uwi, step, start_time::DATE AS cycle_day FROM examples WHERE n_streamed > 0) USING (uwi, step)
GROUP BY cycle_day
"""

STREAM_LOSS_MONITOR = f"""
WITH {EPOCHS_CTE}
SELECT model_name, count(*) AS n_epochs, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT run_id) FILTER (NOT isfinite(loss)) AS n_diverged_runs,
       last(val_loss ORDER BY epoch_no) AS last_val_loss, max(logged_at) AS last_logged_at,
       min(finite_loss) AS best_val_loss,
       first(run_id ORDER BY finite_loss, epoch_no) FILTER (finite_loss IS NOT NULL) AS best_run_id,
       first(epoch ORDER BY finite_loss, epoch_no) FILTER (finite_loss IS NOT NULL) AS best_epoch
FROM epochs GROUP BY model_name
"""
