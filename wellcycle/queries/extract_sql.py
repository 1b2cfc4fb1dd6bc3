"""DuckDB reference SQL for the extract queries."""

from wellcycle.queries.common_sql import render_per_feature

PULL_BOUNDS = """
SELECT uwi, max(modified_at) AS last_loaded, coalesce(max(modified_at)::DATE - 7, DATE '2010-01-01') AS start_date,
       DATE '2024-02-29' AS end_date
FROM wells LEFT JOIN stored_objects ON object_key = 'history/' || uwi || '.csv'
WHERE uwi IS NOT NULL GROUP BY uwi
"""

WELLS_WITH_SPUD_DATE = """
SELECT * EXCLUDE (p),
       try_strptime(p[1] || '-' || p[2] || '-' || IF(p[3] < '50', '20', '19') || p[3], '%d-%b-%Y')::DATE AS spud_on,
       (spud_on - DATE '1900-01-01')::DOUBLE AS fspuddate
FROM (SELECT *, IF(regexp_full_match(spud_date, ' *[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2} *'),
                   split(trim(spud_date), '-'), NULL) AS p FROM wells)
"""

SPUD_DAYS = f"SELECT * EXCLUDE (well_name) FROM ({WELLS_WITH_SPUD_DATE})"

JOINED_CYCLES = f"""
SELECT * REPLACE (date_trunc('second', start_time) AS start_time,
                  CASE plunger_arrival_flag WHEN 'Y' THEN plunger_speed ELSE 0 END AS plunger_speed),
       date_diff('second', TIMESTAMP '1900-01-01', date_trunc('second', start_time)) / 86400 AS fdt
FROM cycle_facts JOIN ({WELLS_WITH_SPUD_DATE}) USING (wellbore_id) LEFT JOIN downhole_sections USING (wellbore_id)
WHERE uwi IS NOT NULL
"""

INCREMENTAL_EXTRACT = f"""
SELECT uwi, nullif(well_name, '') AS well_name, cycle_index, start_time,
       [{render_per_feature("IF(isnan({f}), NULL, {f})")}] AS features
FROM ({JOINED_CYCLES}) JOIN ({PULL_BOUNDS}) USING (uwi)
WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL AND date_calc BETWEEN start_date AND end_date
"""

RESUME_EXTRACT = f"""
WITH ids AS (
    SELECT DISTINCT uwi,
           length(uwi) = 10 AND 'landing/' || uwi || '.csv' IN (SELECT object_key FROM stored_objects) AS done
    FROM wells WHERE uwi IS NOT NULL
)
SELECT ids.uwi, CASE WHEN done THEN 'skipped' WHEN count(start_time) > 0 THEN 'pulled' ELSE 'no_data' END AS status,
       count(start_time) AS n_rows, min(start_time) AS first_start, max(start_time) AS last_start
FROM ids LEFT JOIN ({INCREMENTAL_EXTRACT}) pulled ON pulled.uwi = ids.uwi AND NOT done
GROUP BY ids.uwi, done
"""

LANDED_FILE_INVENTORY = """
SELECT object_key[:7] AS folder, object_key[9:-5] AS uwi, length(object_key) = 22 AS is_well_id,
       count(DISTINCT o.modified_at) AS n_versions, max(o.modified_at) AS modified_at,
       first(o.size_bytes ORDER BY o.modified_at DESC, o.size_bytes DESC) AS size_bytes
FROM stored_objects o WHERE regexp_full_match(object_key, '(history|landing)/[^/]+[.]csv') GROUP BY object_key
"""

ARTIFACT_CATALOG = """
WITH keys AS (
    SELECT object_key, split(object_key, '/')[1] AS kind, split(object_key, '/')[-1] AS name,
           max(modified_at) AS modified_at
    FROM stored_objects WHERE regexp_matches(object_key, '^(snapshots|models|loss_curves|recommendations)/') GROUP BY 1
)
SELECT object_key, kind,
       IF(regexp_matches(name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND name >= '0001', try_cast(name[:10] AS DATE), NULL)
           AS artifact_date,
       try_cast(regexp_extract(name, '-([0-9]+)-Records[.]', 1) AS BIGINT) AS n_records,
       try_cast(regexp_extract(name, '_([0-9]+)-TrainableVars_', 1) AS BIGINT) AS n_parameters, modified_at,
       row_number() OVER (PARTITION BY kind ORDER BY object_key DESC) = 1 AS is_last_by_name,
       row_number() OVER (PARTITION BY kind ORDER BY modified_at DESC, object_key DESC) = 1 AS is_newest
FROM keys
"""

EXTRACT_AUDIT = """
WITH counts AS (
    SELECT wellbore_id, count(*) AS n_facts, count(*) FILTER (is_partial_cycle IS DISTINCT FROM 0) AS n_partial,
           count(*) FILTER (is_partial_cycle = 0 AND percent_cl_end_flow IS NULL) AS n_no_trigger,
           n_facts - n_partial - n_no_trigger AS n_complete,
           (SELECT count(uwi) FROM wells w WHERE w.wellbore_id = f.wellbore_id) AS n_headers,
           (SELECT count(*) FROM downhole_sections s WHERE s.wellbore_id = f.wellbore_id) AS n_sections
    FROM cycle_facts f GROUP BY wellbore_id
)
SELECT *, n_complete * n_headers * greatest(n_sections, 1) AS n_extracted FROM counts
"""

MISSED_CYCLES = f"""
WITH cycles AS (
    SELECT uwi, date_trunc('second', start_time) AS start_time, cycle_index, max(date_calc) AS last_calc
    FROM cycle_facts JOIN wells USING (wellbore_id)
    WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL AND date_calc >= DATE '2010-01-01' GROUP BY 1, 2, 3
)
SELECT cycles.*, start_date
FROM cycles JOIN ({PULL_BOUNDS}) USING (uwi) ANTI JOIN cycle_history USING (uwi, start_time, cycle_index)
WHERE last_calc < start_date
"""
