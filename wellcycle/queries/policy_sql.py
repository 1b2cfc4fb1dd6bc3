"""DuckDB reference SQL for the response model queries. The model is evaluated by joining to its terms table."""

from wellcycle.queries.common_sql import EXAMPLES_CTES, MASKED_ERRORS
from wellcycle.schema import INPUT_COLUMNS

# Requires a preceding ``examples`` CTE. Inputs are packed into the list ``x``, whose 80th element is the constant 1.
SCORED_CTES = f"""
terms AS (
    SELECT outcome, coefficient, coalesce(list_position({list(INPUT_COLUMNS)}, input_a), 80) AS a,
           coalesce(list_position({list(INPUT_COLUMNS)}, input_b), 80) AS b
    FROM response_terms
), rolling AS (
    SELECT uwi, step, start_time, y_rate, y_speed, fdt, [{", ".join(INPUT_COLUMNS)}, 1] AS x,
           step = max(step) OVER (PARTITION BY uwi) AS is_newest,
           count(*) OVER near AS n_recent, avg(y_rate) OVER near AS recent_rate, avg(y_speed) OVER near AS recent_speed,
           IF(step >= 2, least(greatest(0.99 * recent_speed, 650), 800), NULL) AS speed_floor,
           count(*) OVER far AS n_window, avg(fall_est_diff_mins) OVER far AS avg_excess_off_time,
           stddev_pop(shutin_length) OVER far AS shutin_std, avg(well_vent_sec) OVER far AS avg_vent_seconds
    FROM examples
    WINDOW near AS (PARTITION BY uwi ORDER BY step ROWS BETWEEN 21 PRECEDING AND 2 PRECEDING),
           far AS (PARTITION BY uwi ORDER BY step ROWS BETWEEN 199 PRECEDING AND 2 PRECEDING)
), scored AS (
    SELECT uwi, step, y_rate, y_speed,
           coalesce(sum(coefficient * x[a] * x[b]) FILTER (outcome = 'rate'), 0) AS pred_rate,
           coalesce(sum(coefficient * x[a] * x[b]) FILTER (outcome = 'speed'), 0) AS pred_speed
    FROM rolling LEFT JOIN terms ON true GROUP BY ALL
)"""


def _build_evaluation_sql(points_sql: str) -> str:
    """Build SQL for predictions, loss and gradients from rows of well, step, ``x``, speed floor and both settings."""
    a, b = (
        f"CASE {index_col} WHEN 78 THEN ctl_close WHEN 79 THEN ctl_open ELSE x[{index_col}] END"
        for index_col in "ab"
    )

    def sum_terms(term: str, outcome: str) -> str:
        return f"coalesce(sum(coefficient * {term}) FILTER (outcome = '{outcome}'), 0)"

    def loss_gradient(input_index: int) -> str:
        term = f"(IF(a = {input_index}, {b}, 0) + IF(b = {input_index}, {a}, 0))"
        return (
            f"-{sum_terms(term, 'rate')} - 2 * shortfall * {sum_terms(term, 'speed')}"
        )

    return f"""
    SELECT uwi, step, speed_floor, ctl_close, ctl_open,
           {sum_terms(f"{a} * {b}", "rate")} AS pred_rate, {sum_terms(f"{a} * {b}", "speed")} AS pred_speed,
           greatest(speed_floor - pred_speed, 0) AS shortfall, shortfall ^ 2 - pred_rate AS policy_loss,
           {loss_gradient(78)} AS by_close, {loss_gradient(79)} AS by_open, {loss_gradient(71)} AS by_time
    FROM ({points_sql}) LEFT JOIN terms ON true GROUP BY uwi, step, speed_floor, ctl_close, ctl_open"""


def build_search_ctes(predicate: str) -> str:
    """Return ``SCORED_CTES`` plus search iteration CTEs ``at0`` to ``at4`` for the examples matching ``predicate``."""
    initial_sql = f"SELECT *, x[78] AS ctl_close, x[79] AS ctl_open FROM rolling WHERE step >= 2 AND {predicate}"
    update_template = """
        SELECT uwi, step, x, r.speed_floor, ctl_close - least(greatest(100 * by_close, -2), 2) AS ctl_close,
               ctl_open - least(greatest(100 * by_open, -2), 2) AS ctl_open
        FROM at{} JOIN rolling r USING (uwi, step)"""
    point_queries = [initial_sql, *(update_template.format(i) for i in range(4))]
    return ", ".join(
        [
            SCORED_CTES,
            *(
                f"at{i} AS ({_build_evaluation_sql(query)})"
                for i, query in enumerate(point_queries)
            ),
        ]
    )


# Requires the CTEs from ``build_search_ctes``.
REPORT_SELECT = """
SELECT uwi, at4.pred_rate, at4.pred_rate - at0.pred_rate AS rate_gain,
       at4.pred_rate - recent_rate AS rate_gain_vs_recent,
       at4.pred_speed, at0.pred_speed AS base_speed, recent_speed,
       at4.ctl_close AS suggested_close, at0.ctl_close AS last_close, at4.ctl_close - at0.ctl_close AS diff_close,
       at4.ctl_open AS suggested_open, at0.ctl_open AS last_open, at4.ctl_open - at0.ctl_open AS diff_open,
       avg_excess_off_time, shutin_std, avg_vent_seconds, at4.by_time AS dloss_dtime, fdt AS last_cycle_time,
       at4.policy_loss
FROM rolling JOIN at0 USING (uwi, step) JOIN at4 USING (uwi, step)
"""

_WITH_SCORED = f"WITH {EXAMPLES_CTES}, {SCORED_CTES}"
_WITH_SEARCH = f"WITH {EXAMPLES_CTES}, {build_search_ctes('is_newest')}"

RECENT_OUTCOMES = f"{_WITH_SCORED} SELECT uwi, n_recent, recent_rate, recent_speed, speed_floor FROM rolling WHERE is_newest"

CONTROLLER_DIAGNOSTICS = f"""{_WITH_SCORED}
SELECT uwi, n_window, avg_excess_off_time, shutin_std, avg_vent_seconds, fdt AS last_cycle_time
FROM rolling WHERE is_newest
"""

ROLLING_WELL_STATS = f"""{_WITH_SCORED}
SELECT uwi, step, recent_rate, recent_speed, speed_floor, avg_excess_off_time, shutin_std, avg_vent_seconds FROM rolling
"""

SCORE_EXAMPLES = f"{_WITH_SCORED} SELECT * FROM scored"

WELL_ERRORS = f"{_WITH_SCORED} SELECT uwi, {MASKED_ERRORS} FROM scored GROUP BY uwi"

BASELINE_PREDICTION = f"""{_WITH_SCORED}
SELECT uwi, step AS history_steps, start_time, x[78] AS last_close, x[79] AS last_open,
       pred_rate AS base_rate, pred_speed AS base_speed
FROM rolling JOIN scored USING (uwi, step) WHERE is_newest
"""

POLICY_SEARCH = _WITH_SEARCH + " UNION ALL ".join(
    f" SELECT uwi, {i} AS iteration, ctl_close, ctl_open, speed_floor, pred_rate, pred_speed, policy_loss FROM at{i}"
    for i in range(5)
)

SEARCH_TRACE = f"""
SELECT iteration, count(*) AS n_wells, sum(policy_loss) AS loss_sum, sum(pred_rate - base_rate) AS gain_sum,
       count(*) FILTER (pred_speed < speed_floor) AS n_below_floor
FROM (SELECT *, first(pred_rate) OVER (PARTITION BY uwi ORDER BY iteration) AS base_rate FROM ({POLICY_SEARCH}))
GROUP BY iteration
"""

RECOMMENDATION_REPORT = _WITH_SEARCH + REPORT_SELECT

TOP_GAIN_WELLS = f"""
SELECT (row_number() OVER (ORDER BY rate_gain DESC, uwi))::INT AS gain_rank, uwi, rate_gain, pred_rate, pred_speed,
       last_close, suggested_close, last_open, suggested_open
FROM ({RECOMMENDATION_REPORT}) QUALIFY gain_rank <= 20
"""

FLEET_GAIN = f"""
SELECT count(*) AS n_wells, coalesce(sum(pred_rate), 0) AS total_pred_rate, coalesce(sum(rate_gain), 0) AS total_gain,
       count(*) FILTER (rate_gain > 1e-6) AS n_gaining, count(*) FILTER (rate_gain < -1e-6) AS n_losing,
       coalesce(sum(rate_gain) FILTER (rate_gain > 1e-6), 0) AS gaining_total
FROM ({RECOMMENDATION_REPORT})
"""

SETTING_HISTOGRAMS = f"""
WITH points AS (
    SELECT unnest(['rate_gain', 'pred_speed', 'base_speed', 'suggested_close', 'last_close',
                   'suggested_open', 'last_open']) AS series,
           unnest([rate_gain, pred_speed, base_speed, suggested_close, last_close,
                   least(greatest(suggested_open, 0), 200), least(greatest(last_open, 0), 200)]) AS v
    FROM ({RECOMMENDATION_REPORT})
), spans AS (
    SELECT series, min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi
    FROM points GROUP BY series
)
SELECT series, bin::INT AS bin, lo, hi, count(*) FILTER (least(floor(100 * (v - lo) / (hi - lo)), 99) = bin) AS n_wells
FROM (SELECT *, unnest(range(100)) AS bin FROM spans) JOIN points USING (series) GROUP BY ALL
"""

POLICY_BACKTEST = f"""
WITH {EXAMPLES_CTES}, {build_search_ctes("true")}
SELECT uwi, date_trunc('month', start_time)::DATE AS month_start, count(*) AS n_decisions,
       avg(at4.pred_rate - at0.pred_rate) AS avg_gain,
       avg(at4.ctl_close) AS avg_suggested_close, avg(at4.ctl_open) AS avg_suggested_open,
       count(*) FILTER (at0.shortfall > 0) AS n_slow_before, count(*) FILTER (at4.shortfall > 0) AS n_slow_after
FROM rolling JOIN at0 USING (uwi, step) JOIN at4 USING (uwi, step) GROUP BY ALL
"""

_GRID_CANDIDATES = """
SELECT *, (i // 17 - 8)::INT AS diff_close, (i % 17 - 8)::INT AS diff_open,
       x[78] + diff_close AS ctl_close, x[79] + diff_open AS ctl_open
FROM (SELECT *, unnest(range(289)) AS i FROM rolling WHERE is_newest AND step >= 2)"""

SETTINGS_GRID_SEARCH = f"""{_WITH_SEARCH}, grid AS ({_build_evaluation_sql(_GRID_CANDIDATES)})
SELECT uwi, diff_close, diff_open, grid.pred_rate, grid.pred_speed, grid.policy_loss AS grid_loss,
       at0.policy_loss AS base_loss, at4.policy_loss AS search_loss
FROM grid JOIN ({_GRID_CANDIDATES}) USING (uwi, ctl_close, ctl_open) JOIN at0 USING (uwi) JOIN at4 USING (uwi)
QUALIFY row_number() OVER (PARTITION BY uwi
                           ORDER BY grid_loss, abs(diff_close) + abs(diff_open), diff_close, diff_open) = 1
"""
