"""DuckDB reference SQL for the network queries that do not require a forward pass."""

from wellcycle.queries.common_sql import EXAMPLES_CTES
from wellcycle.queries.snapshots_sql import RECORDS_CTE
from wellcycle.schema import INPUT_COLUMNS

INPUT_DRIFT = f"""
WITH {RECORDS_CTE}, {EXAMPLES_CTES}, baseline AS (
    SELECT unnest({list(INPUT_COLUMNS)}) AS feature, unnest(inputs) AS v
    FROM steps JOIN current_split USING (record_id) WHERE split = 'train'
), sorted AS (
    SELECT feature, list(v ORDER BY v) AS vs, count(*) AS m FROM baseline GROUP BY feature
), limits AS (
    SELECT feature, m, vs[1] AS lo, vs[m] AS hi, [vs[(k * m + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted
), expected AS (
    SELECT feature, len([e FOR e IN edges IF e < v]) AS bin, count(*) / max(m) AS share
    FROM baseline JOIN limits USING (feature) GROUP BY ALL
), found AS (
    SELECT month_start, feature, len([e FOR e IN edges IF e < v]) AS bin, count(*) AS n,
           sum((v < lo OR v > hi)::INT) AS outside
    FROM (SELECT date_trunc('month', start_time)::DATE AS month_start, unnest({list(INPUT_COLUMNS)}) AS feature,
                 unnest([{", ".join(INPUT_COLUMNS)}]::FLOAT[]) AS v FROM examples)
    LEFT JOIN limits USING (feature) GROUP BY ALL
), months AS (
    SELECT month_start, feature, sum(n)::BIGINT AS n_examples, sum(outside)::BIGINT AS n_outside FROM found GROUP BY ALL
), shares AS (
    SELECT *, greatest(n / n_examples, 0.0001) AS p, IF(n_outside IS NULL, NULL, greatest(share, 0.0001)) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM months)
    LEFT JOIN found USING (month_start, feature, bin) LEFT JOIN expected USING (feature, bin)
)
SELECT month_start, feature, n_examples, n_outside, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
"""
