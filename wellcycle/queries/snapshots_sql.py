"""DuckDB reference SQL for the snapshot queries."""

from wellcycle.queries.common_sql import EXAMPLES_CTES
from wellcycle.schema import INPUT_COLUMNS

RECORDS_CTE = """
shaped AS (
    SELECT *, coalesce(num_steps >= 1 AND len(x) = num_steps AND len(y) = num_steps
                       AND len([s FOR s IN x IF len(s) = 79]) = num_steps
                       AND len([s FOR s IN y IF len(s) = 2]) = num_steps, false) AS well_formed
    FROM sequence_records
), steps AS (
    SELECT record_id, generate_subscripts(x, 1) - 1 AS step, unnest(x) AS inputs, unnest(y) AS labels
    FROM shaped WHERE well_formed
), faults AS (
    SELECT record_id, sum(bad)::BIGINT AS n_bad_values, min(step) FILTER (bad > 0) AS first_bad_step
    FROM (SELECT *, 81 - len([v FOR v IN inputs || labels IF isfinite(v)]) AS bad FROM steps) GROUP BY record_id
), audited AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed' WHEN n_bad_values > 0 THEN 'non_finite'
                   ELSE 'sound' END AS status,
           status = 'sound' AND snapshot_date = (SELECT max(snapshot_date) FROM sequence_records) AS is_current
    FROM shaped LEFT JOIN faults USING (record_id)
), current_split AS (
    SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS position,
           IF(position < count(*) OVER () - 9 * count(*) OVER () // 10, 'validation', 'train') AS split
    FROM audited WHERE is_current
)"""

SNAPSHOT_AUDIT = f"""
WITH {RECORDS_CTE} SELECT record_id, snapshot_date, uwi, status, n_bad_values, first_bad_step, is_current FROM audited
"""

SNAPSHOT_READ = f"""
WITH {RECORDS_CTE}
SELECT record_id, snapshot_date, uwi, step, inputs[:77] AS features, inputs[78] AS ctl_close, inputs[79] AS ctl_open,
       labels[1] AS y_rate, labels[2] AS y_speed
FROM audited JOIN steps USING (record_id) WHERE status = 'sound'
"""

SNAPSHOT_COUNTS = f"""
WITH {RECORDS_CTE}, sound AS (SELECT snapshot_date AS day, uwi, num_steps FROM audited WHERE status = 'sound'),
dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous,
           count(*) FILTER (status = 'sound') AS n_records,
           coalesce(sum(num_steps) FILTER (status = 'sound'), 0)::BIGINT AS n_steps
    FROM audited GROUP BY snapshot_date
)
SELECT snapshot_date, n_records, n_steps, 9 * n_records // 10 AS train_wells, n_records - train_wells AS val_wells,
       (train_wells + 3) // 4 AS train_batches, (n_records + 2) // 3 AS search_batches,
       (SELECT count(*) FROM (SELECT uwi FROM sound WHERE day = snapshot_date
                              EXCEPT SELECT uwi FROM sound WHERE day = previous)) AS wells_added,
       (SELECT count(*) FROM (SELECT uwi FROM sound WHERE day = previous
                              EXCEPT SELECT uwi FROM sound WHERE day = snapshot_date)) AS wells_dropped,
       snapshot_date = max(snapshot_date) OVER () AS is_latest
FROM dates
"""

LATEST_SNAPSHOT_SPLIT = f"""
WITH {RECORDS_CTE} SELECT record_id, snapshot_date, uwi, num_steps, position, split FROM current_split
"""

LEFT_PAD_BATCHES = f"""
WITH {RECORDS_CTE}, batched AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY record_id) - 1) // 4 AS batch_no FROM current_split
), sized AS (
    SELECT *, max(num_steps) OVER (PARTITION BY split, batch_no) AS padded_steps, padded_steps - num_steps AS pad_steps
    FROM batched
)
SELECT record_id, uwi, split, batch_no, padded_steps, pad_steps,
       repeat([repeat([0::FLOAT], 79)], pad_steps) || x AS x, repeat([[0::FLOAT, 0]], pad_steps) || y AS y
FROM sized
"""

_WEIGHTED_INPUTS = " + ".join(
    f"{i + 1} * abs({name}::FLOAT::DOUBLE)" for i, name in enumerate(INPUT_COLUMNS)
)

# Excludes the record number, which is assigned in shuffled order.
SNAPSHOT_CHECKSUMS = f"""
WITH {EXAMPLES_CTES}
SELECT uwi, count(step) AS num_steps, num_steps >= 1000 AS published,
       IF(published, sum((step + 1) * ({_WEIGHTED_INPUTS})), NULL) AS x_check,
       IF(published, sum((step + 1) * y_rate::FLOAT::DOUBLE), NULL) AS rate_check,
       IF(published, sum((step + 1) * y_speed::FLOAT::DOUBLE), NULL) AS speed_check
FROM (SELECT DISTINCT uwi FROM cycle_history) LEFT JOIN examples USING (uwi) GROUP BY uwi
"""
