"""DuckDB reference SQL for the cleaning, example-building and profiling queries."""

from wellcycle.queries.common_sql import (
    EXAMPLES_CTES,
    FEATURE_LIST,
    FEATURE_NAMES,
    READINGS,
    render_per_feature,
)
from wellcycle.schema import INPUT_COLUMNS

CLEAN_CYCLES = f"""
WITH {EXAMPLES_CTES} SELECT row_id, uwi, step AS position, cycle_index, start_time, {FEATURE_LIST} AS features FROM clean
"""

BUILD_EXAMPLES = f"""
WITH {EXAMPLES_CTES}
SELECT uwi, step, cycle_index, start_time, {FEATURE_LIST} AS features, ctl_close, ctl_open, y_rate, y_speed
FROM examples
"""

CYCLE_REJECT_COUNTS = """
WITH judged AS (
    SELECT uwi, CASE WHEN coalesce(shutin_length, -1) <= 1 OR isnan(shutin_length) THEN 1
                     WHEN coalesce(flow_length, -1) <= 1 OR isnan(flow_length) THEN 2
                     WHEN coalesce(plunger_speed, -1) <= 1 OR isnan(plunger_speed) THEN 3
                     WHEN leaking_valve >= 0.5 THEN 4
                     WHEN coalesce(csg_line_diff_max_si, -1) <= 1 OR isnan(csg_line_diff_max_si) THEN 5
                     ELSE 0 END AS test
    FROM cycle_history
)
SELECT uwi, count(*) AS n_cycles, count(*) FILTER (test = 1) AS bad_shutin, count(*) FILTER (test = 2) AS bad_flow,
       count(*) FILTER (test = 3) AS no_arrival, count(*) FILTER (test = 4) AS leaking,
       count(*) FILTER (test = 5) AS bad_open_trigger, count(*) FILTER (test = 0) AS n_usable,
       greatest(n_usable - 2, 0) AS n_examples, n_examples >= 1000 AS has_min_history
FROM judged GROUP BY uwi
"""

FEATURE_PROFILE = f"""
WITH readings AS (SELECT uwi, {READINGS} FROM cycle_history),
     names AS (SELECT unnest({FEATURE_NAMES}) AS feature, unnest(range(77))::INT AS position)
SELECT feature, position, count(uwi) - count(v) AS n_null, count(*) FILTER (isnan(v)) AS n_nan,
       count(*) FILTER (isinf(v)) AS n_infinite, count(*) FILTER (isfinite(v)) AS n_finite,
       count(*) FILTER (isfinite(v) AND v < -100) AS n_below, count(*) FILTER (isfinite(v) AND v > 1e6) AS n_above,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
       count(DISTINCT uwi) - count(DISTINCT uwi) FILTER (NOT isnan(v)) AS n_empty_wells
FROM names LEFT JOIN readings USING (feature, position) GROUP BY feature, position
"""

CONTROL_RESPONSE = f"""
WITH {EXAMPLES_CTES}, points AS (
    SELECT uwi, unnest(['y_rate', 'y_rate', 'y_speed', 'y_speed']) AS label,
           unnest(['ctl_close', 'ctl_open', 'ctl_close', 'ctl_open']) AS setting,
           unnest([ctl_close, ctl_open, ctl_close, ctl_open]) AS x, unnest([y_rate, y_rate, y_speed, y_speed]) AS y
    FROM examples
)
SELECT uwi, label, setting, count(*) FILTER (y != 0) AS n,
       IF(count(DISTINCT x) FILTER (y != 0) > 1, regr_slope(nullif(y, 0), x), NULL) AS slope,
       avg(y) FILTER (y != 0) - slope * avg(x) FILTER (y != 0) AS intercept
FROM points GROUP BY uwi, label, setting
"""

_NAN_TO_NULL_TEMPLATE = "IF(isnan({f}), NULL, {f})"

FILL_EMPTY_COLUMNS = f"""
SELECT row_id, uwi, [{render_per_feature(f"IF(count({_NAN_TO_NULL_TEMPLATE}) OVER well = 0, 100, {_NAN_TO_NULL_TEMPLATE})")}] AS features
FROM cycle_history WINDOW well AS (PARTITION BY uwi)
"""

SPLITS_CTE = """
splits AS (
    SELECT uwi, row_number() OVER (ORDER BY md5('42:' || uwi), uwi) - 1 AS position,
           IF(position < count(*) OVER () - 9 * count(*) OVER () // 10, 'validation', 'train') AS split, num_steps
    FROM (SELECT uwi, count(*) AS num_steps FROM examples GROUP BY uwi)
)"""

SPLIT_WELLS = f"WITH {EXAMPLES_CTES}, {SPLITS_CTE} SELECT * FROM splits"

STANDARDIZE_FEATURES = f"""
WITH {EXAMPLES_CTES}, {SPLITS_CTE}, inputs AS (
    SELECT split, unnest({list(INPUT_COLUMNS)}) AS feature, unnest([{", ".join(INPUT_COLUMNS)}]) AS v
    FROM examples JOIN splits USING (uwi)
), fitted AS (
    SELECT feature, position, avg(v) AS train_mean, sqrt(var_pop(v) + 0.001) AS train_scale
    FROM (SELECT unnest({list(INPUT_COLUMNS)}) AS feature, unnest(range(79))::INT AS position)
    LEFT JOIN (SELECT * FROM inputs WHERE split = 'train') USING (feature) GROUP BY feature, position
)
SELECT fitted.*, sqrt(avg(((v - train_mean) / train_scale) ^ 2)) AS val_rms
FROM fitted LEFT JOIN (SELECT * FROM inputs WHERE split = 'validation') USING (feature) GROUP BY ALL
"""
