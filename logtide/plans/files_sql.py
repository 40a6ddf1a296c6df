"""Reference SQL (DuckDB dialect) for the landing listing, the ledger, the state and the ingest results.

The ingest queries state what a run publishes: the event records of the
selected files that did not fail.
"""

from logtide.operators.enrich_sql import ENRICHED_LINES
from logtide.operators.validate_sql import PARSED_LINES
from logtide.sources.events_sql import PARSED_EVENTS

LIST_SOURCE_FILES = "SELECT path, modified_at, length FROM landing_files WHERE ends_with(path, '.gz')"

SCAN_GZIP_LOGS = """
SELECT l.source_file, l.line_no,
       CASE WHEN ends_with(l.value, chr(13)) THEN left(l.value, length(l.value) - 1) ELSE l.value END AS value
FROM access_lines l WHERE l.source_file IN (SELECT path FROM landing_files WHERE ends_with(path, '.gz'))
"""

SOURCE_PATH_PARTITIONS = """
SELECT path,
       CASE WHEN len(string_split(path, '/')) >= 4 THEN string_split(path, '/')[-4] END AS year,
       CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[-3] END AS month,
       CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS day,
       string_split(path, '/')[-1] AS source_name
FROM landing_files
"""

DUPLICATE_BASE_NAMES = """
SELECT string_split(path, '/')[-1] AS base_name, count(*) AS n_paths, list_sort(list(path)) AS paths
FROM landing_files WHERE ends_with(path, '.gz') GROUP BY 1 HAVING count(*) >= 2
"""

REPEATED_UPLOADS = PARSED_LINES + """,
contents AS (
    SELECT source_file, list((line_no, value) ORDER BY line_no) AS content, count(*) AS n_lines,
           count(*) FILTER (WHERE reason IS NULL) AS n_events
    FROM parsed GROUP BY source_file
), uploads AS (
    SELECT c.*, first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_file
    FROM contents c JOIN landing_files ON path = source_file WHERE ends_with(path, '.gz') AND n_events > 0
)
SELECT source_file, original_file, n_lines, n_events FROM uploads WHERE source_file <> original_file
"""

_LEDGER = PARSED_LINES + """,
stats AS (
    SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
           count(*) FILTER (WHERE reason IN ('bad_timestamp', 'missing_user_agent')) AS n_poison
    FROM parsed GROUP BY source_file
), ledger AS (
    SELECT f.path AS source_file, CAST(epoch(f.modified_at) AS BIGINT) AS modified_at,
           coalesce(s.n_lines, 0) AS n_lines, coalesce(s.n_valid, 0) AS n_valid, coalesce(s.n_poison, 0) AS n_poison,
           CASE WHEN coalesce(s.n_valid, 0) = 0 THEN 'failed' ELSE 'processed' END AS status,
           CASE WHEN coalesce(s.n_valid, 0) = 0 OR coalesce(s.n_poison, 0) > 0 THEN 'failed' ELSE 'processed' END
               AS strict_status
    FROM landing_files f LEFT JOIN stats s ON s.source_file = f.path
    WHERE ends_with(f.path, '.gz')
)
"""

FILE_LEDGER = _LEDGER + "SELECT * FROM ledger"

FIRST_RUNS = """
runs AS (SELECT run_id, max(final_date) AS mark FROM ingest_state GROUP BY run_id),
every_run AS (SELECT run_id FROM runs UNION ALL SELECT coalesce(max(run_id), 0) + 1 FROM runs),
first_run AS (
    SELECT path, coalesce((SELECT min(run_id) FROM runs WHERE mark >= epoch(modified_at)),
                          (SELECT max(run_id) FROM every_run)) AS run_id
    FROM landing_files WHERE ends_with(path, '.gz')
)
"""

INGEST_LEDGER_HISTORY = _LEDGER + "," + FIRST_RUNS + """
SELECT r.run_id, l.source_file, (row_number() OVER by_file)::int AS attempt, l.modified_at, l.n_lines, l.n_valid,
       l.n_poison, l.status, r.run_id = max(r.run_id) OVER (PARTITION BY l.source_file) AS is_latest
FROM ledger l
JOIN first_run f ON f.path = l.source_file
JOIN every_run r ON r.run_id = f.run_id OR (l.status = 'failed' AND r.run_id > f.run_id)
WINDOW by_file AS (PARTITION BY l.source_file ORDER BY r.run_id)
"""

# A day's metrics after each run that has events of the day, from the events of this and all earlier runs.
UPDATE_DAILY_METRICS = ENRICHED_LINES + "," + FIRST_RUNS + """,
ev AS (
    SELECT f.run_id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, user_id,
           string_split(url, '/')[-2] AS domain, mobile
    FROM enriched JOIN first_run f ON f.path = source_file
), known AS (
    SELECT t.run_id, t.day, user_id, domain, mobile
    FROM (SELECT DISTINCT run_id, day FROM ev) t JOIN ev ON ev.day = t.day AND ev.run_id <= t.run_id
), u AS (
    SELECT run_id, day, count(*) AS users_distinct, count(*) FILTER (WHERE n = 1) AS users_seen_once
    FROM (SELECT run_id, day, user_id, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL
), m AS (
    SELECT run_id, day, count(*) AS domains_distinct, count(*) FILTER (WHERE n = 1) AS domains_seen_once
    FROM (SELECT run_id, day, domain, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL
), t AS (
    SELECT run_id, day, count(*) AS n_events, count(*) FILTER (WHERE mobile) * 100.0 / count(*) AS mobile_pct,
           count(*) FILTER (WHERE NOT mobile) * 100.0 / count(*) AS not_mobile_pct
    FROM known GROUP BY ALL
)
SELECT run_id, day, n_events, users_distinct, users_seen_once, domains_distinct, domains_seen_once, mobile_pct, not_mobile_pct
FROM t JOIN u USING (run_id, day) JOIN m USING (run_id, day)
"""

_STATE = """
current AS (SELECT * FROM ingest_state WHERE run_id = (SELECT max(run_id) FROM ingest_state)),
mark AS (SELECT max(final_date) AS mark FROM current),
failed_names AS (SELECT DISTINCT unnest(not_processed_files) AS base_name FROM current)
"""

LATEST_INGEST_STATE = "WITH " + _STATE + """,
names AS (
    SELECT unnest(processed_files) AS base_name, true AS p, false AS f FROM current
    UNION ALL
    SELECT unnest(not_processed_files), false, true FROM current
)
SELECT base_name, bool_or(p) AS processed, bool_or(f) AS failed, (SELECT mark FROM mark) AS mark
FROM names GROUP BY base_name
"""

FILES_SINCE_MARK = "WITH " + _STATE + """
SELECT path, modified_at FROM landing_files
WHERE ends_with(path, '.gz') AND epoch(modified_at) > (SELECT mark FROM mark)
"""

HIGH_WATER_MARK = "WITH " + _STATE + """
SELECT (SELECT mark FROM mark) AS old_mark,
       greatest((SELECT mark FROM mark), (SELECT max(epoch(modified_at)) FROM landing_files)) AS new_mark
"""

_NAME = "regexp_replace(string_split({}, '/')[-1], '[.]gz$', '')"

AUDIT_LOST_LOGS = _LEDGER + "," + PARSED_EVENTS.strip().removeprefix("WITH") + "," + _STATE + f""",
published AS (SELECT {_NAME.format("file_name")} AS name, count(*) AS n FROM events GROUP BY 1),
failed AS (SELECT {_NAME.format("x")} AS name FROM (SELECT unnest(not_processed_files) AS x FROM current)),
done AS (SELECT {_NAME.format("x")} AS name FROM (SELECT unnest(processed_files) AS x FROM current)),
logs AS (
    SELECT source_file, n_valid, {_NAME.format("source_file")} AS name, epoch(f.modified_at) AS modified
    FROM ledger JOIN landing_files f ON f.path = source_file
)
SELECT source_file, n_valid, coalesce(n, 0) AS n_published,
       CASE WHEN n_valid = 0 THEN 'no_events' WHEN n > 0 THEN 'published'
            WHEN modified > (SELECT coalesce(mark, 1000000000) FROM mark) THEN 'waiting'
            WHEN name IN (SELECT name FROM failed) THEN 'failed'
            WHEN name IN (SELECT name FROM done) THEN 'lost' ELSE 'skipped' END AS finding
FROM logs LEFT JOIN published USING (name)
"""

_PUBLISHED_COLUMNS = """source_file, url, user_id, timestamp, latitude, longitude, city, country,
       user_agent, browser_family, os_family, mobile"""

_INGEST = ENRICHED_LINES + """,
stats AS (
    SELECT source_file, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
           count(*) FILTER (WHERE reason IN ('bad_timestamp', 'missing_user_agent')) AS n_poison
    FROM parsed GROUP BY source_file
), files AS (
    SELECT f.path AS source_file, string_split(f.path, '/')[-1] AS base_name, epoch(f.modified_at) AS modified,
           coalesce(s.n_valid, 0) AS n_valid, coalesce(s.n_poison, 0) AS n_poison
    FROM landing_files f LEFT JOIN stats s ON s.source_file = f.path
    WHERE ends_with(f.path, '.gz')
), current AS (SELECT * FROM ingest_state WHERE run_id = (SELECT max(run_id) FROM ingest_state)),
failed_names AS (SELECT DISTINCT unnest(not_processed_files) AS base_name FROM current)
"""

_NEW_OR_FAILED = """
(modified > (SELECT max(final_date) FROM current) OR base_name IN (SELECT base_name FROM failed_names))
"""

INCREMENTAL_INGEST = _INGEST + f"""
SELECT {_PUBLISHED_COLUMNS} FROM enriched
WHERE source_file IN (SELECT source_file FROM files WHERE n_valid > 0 AND {_NEW_OR_FAILED})
"""

INCREMENTAL_INGEST_STRICT = _INGEST + f"""
SELECT {_PUBLISHED_COLUMNS} FROM enriched
WHERE source_file IN (SELECT source_file FROM files WHERE n_valid > 0 AND n_poison = 0 AND {_NEW_OR_FAILED})
"""

INGEST_BACKFILL_ALL = _INGEST + f"""
SELECT {_PUBLISHED_COLUMNS} FROM enriched WHERE source_file IN (SELECT source_file FROM files WHERE n_valid > 0)
"""

EXCLUDE_FAILED_FILES = _INGEST + """
SELECT source_file, line_no, url, user_id, timestamp FROM enriched
WHERE source_file NOT IN (SELECT source_file FROM files WHERE n_valid = 0 OR n_poison > 0)
"""

RETRY_FAILED_FILES = _INGEST + """
SELECT source_file, base_name, n_valid, CASE WHEN n_valid > 0 THEN 'processed' ELSE 'failed' END AS status
FROM files WHERE base_name IN (SELECT base_name FROM failed_names)
"""

SINK_EVENTS_JSON_GZIP = _INGEST + """
SELECT string_split(source_file, '/')[-4] AS year, string_split(source_file, '/')[-3] AS month,
       string_split(source_file, '/')[-2] AS day, string_split(source_file, '/')[-1] AS source_name,
       count(*) AS n_events
FROM enriched
WHERE source_file IN (SELECT source_file FROM files WHERE n_valid > 0 AND n_poison = 0)
GROUP BY ALL
"""

REFERENCE_SQL = {
    "audit_lost_logs": AUDIT_LOST_LOGS,
    "repeated_uploads": REPEATED_UPLOADS,
    "list_source_files": LIST_SOURCE_FILES,
    "scan_gzip_logs": SCAN_GZIP_LOGS,
    "source_path_partitions": SOURCE_PATH_PARTITIONS,
    "duplicate_base_names": DUPLICATE_BASE_NAMES,
    "file_ledger": FILE_LEDGER,
    "ingest_ledger_history": INGEST_LEDGER_HISTORY,
    "update_daily_metrics": UPDATE_DAILY_METRICS,
    "latest_ingest_state": LATEST_INGEST_STATE,
    "files_since_mark": FILES_SINCE_MARK,
    "high_water_mark": HIGH_WATER_MARK,
    "incremental_ingest": INCREMENTAL_INGEST,
    "incremental_ingest_strict": INCREMENTAL_INGEST_STRICT,
    "ingest_restart_after_stop": INCREMENTAL_INGEST,
    "ingest_backfill_all": INGEST_BACKFILL_ALL,
    "ingest_stream_available_now": INGEST_BACKFILL_ALL,
    "exclude_failed_files": EXCLUDE_FAILED_FILES,
    "retry_failed_files": RETRY_FAILED_FILES,
    "sink_events_json_gzip": SINK_EVENTS_JSON_GZIP,
}
