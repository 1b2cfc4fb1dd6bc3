"""SQL fragments shared by the DuckDB reference queries. They use plain windows and joins and are not tuned for scale."""

from wellcycle.schema import FEATURES


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each feature and join the results. ``{f}`` is the name and ``{i}`` the 1-based index."""
    return separator.join(
        template.format(f=name, i=i + 1) for i, name in enumerate(FEATURES)
    )


FEATURE_LIST = f"[{render_per_feature('{f}')}]"
FEATURE_NAMES = str(list(FEATURES))
READINGS = f"unnest({FEATURE_NAMES}) AS feature, unnest(range(77))::INT AS position, unnest({FEATURE_LIST}) AS v"

_CLEAN_READING_TEMPLATE = "CASE WHEN {f} IS NULL THEN -1 WHEN isnan({f}) THEN {f} ELSE least(greatest({f}, -1e6), 1e6) END AS {f}"
_MODEL_INPUT_TEMPLATE = (
    "CASE WHEN isnan({f}) THEN -1 ELSE greatest({f}, -100) END AS {f}"
)
VALID_CYCLE_PREDICATE = """
    shutin_length > 1 AND NOT isnan(shutin_length) AND flow_length > 1 AND NOT isnan(flow_length)
    AND plunger_speed > 1 AND NOT isnan(plunger_speed) AND coalesce(leaking_valve, -1) < 0.5
    AND csg_line_diff_max_si > 1 AND NOT isnan(csg_line_diff_max_si)"""


def build_examples_ctes(cycles_table: str, extra_exprs: str = "0 AS unused") -> str:
    """Build the ``clean`` and ``examples`` CTEs for ``cycles_table``. ``extra_exprs`` may use window ``w`` over ``clean``."""
    return f"""
clean AS (
    SELECT *, row_number() OVER (PARTITION BY uwi ORDER BY start_time, cycle_index, row_id) - 1 AS step
    FROM (SELECT * REPLACE ({render_per_feature(_CLEAN_READING_TEMPLATE)}) FROM {cycles_table}) WHERE {VALID_CYCLE_PREDICATE}
), ahead AS (
    SELECT *, lead(percent_cl_end_flow) OVER w AS ctl_close, lead(csg_line_diff_max_si, 2) OVER w AS ctl_open,
           lead(gas_per_cycle) OVER w / ((lead(flow_length) OVER w + lead(shutin_length, 2) OVER w) / 86400) AS y_rate,
           lead(plunger_speed, 2) OVER w AS y_speed, {extra_exprs}
    FROM clean WINDOW w AS (PARTITION BY uwi ORDER BY step)
), examples AS (
    SELECT * REPLACE ({render_per_feature(_MODEL_INPUT_TEMPLATE)}, {_MODEL_INPUT_TEMPLATE.format(f="ctl_close")},
                      CASE WHEN isnan(y_rate) THEN 0 ELSE least(greatest(y_rate, 0), 2000) END AS y_rate,
                      least(y_speed, 2000) AS y_speed)
    FROM ahead WHERE y_speed IS NOT NULL
)"""


EXAMPLES_CTES = build_examples_ctes("cycle_history")

MERGED_CTES = """
first_arrivals AS (
    SELECT * FROM cycle_deltas
    QUALIFY row_number() OVER (PARTITION BY uwi, start_time, cycle_index ORDER BY landed_at, row_id) = 1
), merged AS (
    SELECT 'history' AS origin, * FROM cycle_history
    UNION ALL BY NAME
    SELECT 'delta' AS origin, * EXCLUDE (landed_at)
    FROM first_arrivals ANTI JOIN cycle_history USING (uwi, start_time, cycle_index)
)"""

MASKED_ERRORS = """
    count(*) AS n_examples, count(nullif(y_rate, 0)) AS n_rate, count(nullif(y_speed, 0)) AS n_speed,
    coalesce(avg((pred_rate - y_rate) ^ 2) FILTER (y_rate != 0), 0) AS rate_mse,
    coalesce(avg((pred_speed - y_speed) ^ 2) FILTER (y_speed != 0), 0) AS speed_mse,
    (rate_mse * n_rate + speed_mse * n_speed) / greatest(n_rate + n_speed, 1) AS pooled_mse"""
