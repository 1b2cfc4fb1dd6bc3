"""DuckDB reference SQL for the ingest queries."""

from wellcycle.queries.common_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    MERGED_CTES,
    render_per_feature,
    build_examples_ctes,
)
from wellcycle.schema import CSV_HEADER

FILES_CTES = rf"""
texts AS (
    SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x00+', ''), '\r?\n') AS lines FROM landed_files
), files AS (
    SELECT *, CASE WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv' WHEN lines IS NULL OR lines = [''] THEN 'empty'
                   WHEN upper(lines[1]) = '{",".join(CSV_HEADER)}' THEN 'accepted' ELSE 'bad_header' END AS status
    FROM texts
)"""

LINES_CTES = rf"""{FILES_CTES}, numbered AS (
    SELECT file_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files WHERE status = 'accepted'
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           [IF(r[1] = '"', replace(r[2:-2], '""', '"'), r) FOR r IN raw] AS f
    FROM numbered WHERE line_no > 1 AND line != ''
), judged AS (
    SELECT *, coalesce(
        len(f) = 81 AND array_to_string(raw, ',') = line AND f[1] != ''
        AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
        AND length(f[4]) = 19 AND try_cast(f[4] AS TIMESTAMP)::VARCHAR = f[4]
        AND list_bool_and([regexp_full_match(v, '|-?inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR v IN f[5:]]),
        false) AS good
    FROM cut
), good_lines AS (
    SELECT landed_at, file_id, line_no, f[1] AS uwi, nullif(f[2], '') AS well_name,
           try_cast(f[3] AS BIGINT) AS cycle_index, try_cast(f[4] AS TIMESTAMP) AS start_time,
           [try_cast(v AS DOUBLE) FOR v IN f[5:]] AS features
    FROM judged WHERE good
)"""

CYCLE_CSV_SCAN = f"WITH {LINES_CTES} SELECT * EXCLUDE (landed_at) FROM good_lines"

LANDED_FILE_AUDIT = f"""
WITH {LINES_CTES}
SELECT file_id, IF(status = 'not_csv', NULL, regexp_extract(file_path, '([^/]*)[.]csv$', 1)) AS path_uwi, status,
       count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
       min(line_no) FILTER (NOT good) AS first_bad_line
FROM files LEFT JOIN judged USING (file_id) GROUP BY ALL
"""

FEATURE_CATALOG = f"""
WITH {FILES_CTES}, named AS (
    SELECT unnest(names) AS feature, (generate_subscripts(names, 1) - 1)::INT AS position
    FROM (SELECT split(lower(lines[1]), ',')[5:] AS names FROM files WHERE status != 'not_csv')
)
SELECT position, feature, count(*) AS n_files, coalesce({FEATURE_NAMES}[position + 1] = feature, false) AS is_standard
FROM named GROUP BY position, feature
"""

NEW_LINES = f"""
WITH {LINES_CTES}
SELECT * EXCLUDE (landed_at) FROM good_lines ANTI JOIN cycle_history USING (uwi, start_time, cycle_index)
QUALIFY row_number() OVER (PARTITION BY uwi, start_time, cycle_index ORDER BY landed_at, file_id, line_no) = 1
"""

INGEST_LANDED_FILES = f"""
SELECT uwi, count(row_id) AS rows_before, count(file_id) AS rows_added, max(start_time) AS last_start,
       coalesce(sum(features[24]) FILTER (isfinite(features[24])), 0) AS added_gas
FROM (SELECT uwi, row_id, start_time FROM cycle_history UNION ALL BY NAME ({NEW_LINES})) GROUP BY uwi
"""

MERGE_INCREMENT = f"""
WITH {MERGED_CTES} SELECT origin, row_id, uwi, well_name, cycle_index, start_time, {FEATURE_LIST} AS features FROM merged
"""

OVERLAP_CONFLICTS = f"""
WITH variants AS (
    SELECT uwi, start_time, cycle_index, {FEATURE_LIST} AS v, min(row_id) AS row_id FROM cycle_history GROUP BY ALL
), compared AS (
    SELECT d.row_id AS delta_row_id, uwi, start_time, cycle_index, d.v AS pulled, arg_min(h.v, h.row_id) AS stored
    FROM (SELECT *, {FEATURE_LIST} AS v FROM cycle_deltas) d JOIN variants h USING (uwi, start_time, cycle_index)
    GROUP BY ALL HAVING bool_and(d.v IS DISTINCT FROM h.v)
)
SELECT * FROM (
    SELECT delta_row_id, unnest({FEATURE_NAMES}) AS feature, uwi, start_time, cycle_index,
           unnest(stored) AS stored_value, unnest(pulled) AS pulled_value
    FROM compared
) WHERE stored_value IS DISTINCT FROM pulled_value
"""

_SOURCES = "list(origin || row_id) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS sources"

UPSERT_EXAMPLES = f"""
WITH {MERGED_CTES}, stored AS (SELECT * FROM merged WHERE origin = 'history'),
     earlier AS (WITH {build_examples_ctes("stored", _SOURCES)} SELECT uwi, step, sources AS old_sources FROM examples),
     later AS (WITH {build_examples_ctes("merged", _SOURCES)} SELECT * FROM examples)
SELECT uwi, step, IF(old_sources IS NULL, 'insert', 'update') AS action, cycle_index, start_time,
       ctl_close, ctl_open, y_rate, y_speed
FROM later LEFT JOIN earlier USING (uwi, step) WHERE sources IS DISTINCT FROM old_sources
"""

PER_WELL_CSV_EXPORT = f"""
SELECT row_number() OVER (PARTITION BY uwi ORDER BY h.start_time, cycle_index, row_id) - 1 AS position, uwi,
       nullif(well_name, '') AS well_name, cycle_index, date_trunc('second', start_time) AS start_time,
       [{render_per_feature("IF(isnan({f}), NULL, {f})")}] AS features
FROM cycle_history h
"""
