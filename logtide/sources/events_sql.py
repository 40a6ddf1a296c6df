"""Reference SQL (DuckDB dialect) for reading the event collection, used to test it.

``PARSED_EVENTS`` states the parsing rules: a line must be a JSON object with
a numeric ``timestamp``; detail fields must have the right JSON type and are
null when they hold the sentinel text.
"""

PARSED_EVENTS = r"""
WITH docs AS (
    SELECT file_name, TRY_CAST(value AS JSON) AS j FROM event_json
), typed AS (
    SELECT file_name, j,
           json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AS ts_ok
    FROM docs WHERE json_type(j) = 'OBJECT'
), events AS (
    SELECT file_name,
        CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS url,
        CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN j->>'$.user_id' END AS user_id,
        TRY_CAST(trunc(TRY_CAST(j->'$.timestamp' AS DOUBLE)) AS BIGINT) AS timestamp,
        CASE WHEN json_type(j, '$.location.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(j->'$.location.latitude' AS DOUBLE) END AS latitude,
        CASE WHEN json_type(j, '$.location.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(j->'$.location.longitude' AS DOUBLE) END AS longitude,
        CASE WHEN json_type(j, '$.location.city') = 'VARCHAR' AND j->>'$.location.city' <> 'Not available'
             THEN j->>'$.location.city' END AS city,
        CASE WHEN json_type(j, '$.location.country') = 'VARCHAR' AND j->>'$.location.country' <> 'Not available'
             THEN j->>'$.location.country' END AS country,
        CASE WHEN json_type(j, '$.user_agent.string') = 'VARCHAR' AND j->>'$.user_agent.string' <> 'Not available'
             THEN j->>'$.user_agent.string' END AS agent,
        CASE WHEN json_type(j, '$.user_agent.browser_family') = 'VARCHAR'
              AND j->>'$.user_agent.browser_family' <> 'Not available'
             THEN j->>'$.user_agent.browser_family' END AS browser_family,
        CASE WHEN json_type(j, '$.user_agent.os_family') = 'VARCHAR' AND j->>'$.user_agent.os_family' <> 'Not available'
             THEN j->>'$.user_agent.os_family' END AS os_family,
        CASE WHEN json_type(j, '$.user_agent.mobile') = 'BOOLEAN' THEN CAST(j->'$.user_agent.mobile' AS BOOLEAN) END
            AS mobile
    FROM typed WHERE ts_ok
)
"""

SCAN_EVENTS_JSON = PARSED_EVENTS + "SELECT * FROM events"

STRIP_APOSTROPHES = "SELECT file_name, replace(value, '''', '') AS value_clean FROM event_json"

URL_DOMAIN = PARSED_EVENTS + """
SELECT DISTINCT url, CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS domain
FROM events WHERE url IS NOT NULL
"""

PROJECT_EVENT_FIELDS = PARSED_EVENTS + """
SELECT user_id, timestamp,
       CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS domain,
       browser_family, os_family, mobile
FROM events
"""

EVENTS_BY_DAY = PARSED_EVENTS + """
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_events,
       count(DISTINCT file_name) AS n_files, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM events GROUP BY 1
"""

# The pruning jobs' default range: 2024-03-08 to 2024-03-22, UTC.
_STAMPED = PARSED_EVENTS + r""",
bounds AS (
    SELECT 1709856000 AS s, 1711151999 AS e
), stamps AS (
    SELECT DISTINCT file_name,
           TRY_CAST(nullif(regexp_extract(regexp_replace(string_split(file_name, '/')[-1], '\.gz$', ''),
                                          '-([0-9]+)$', 1), '') AS BIGINT) AS stamp
    FROM event_json
)
"""

SCAN_PRUNE_BY_STAMP = _STAMPED + """
SELECT file_name, stamp FROM stamps, bounds WHERE stamp IS NULL OR stamp BETWEEN s - 1 AND e + 1
"""

STAMP_PRUNING_LOSS = _STAMPED + """
SELECT count(*) AS n_in_range,
       count(*) FILTER (WHERE st.stamp IS NOT NULL AND NOT (st.stamp BETWEEN s - 1 AND e + 1)) AS n_lost
FROM events ev JOIN stamps st USING (file_name), bounds
WHERE ev.timestamp BETWEEN s AND e
"""

REFERENCE_SQL = {
    "compact_events_by_day": EVENTS_BY_DAY,
    "scan_events_json": SCAN_EVENTS_JSON,
    "filter_time_range": SCAN_EVENTS_JSON,
    "strip_apostrophes": STRIP_APOSTROPHES,
    "url_domain": URL_DOMAIN,
    "project_event_fields": PROJECT_EVENT_FIELDS,
    "scan_prune_by_stamp": SCAN_PRUNE_BY_STAMP,
    "stamp_pruning_loss": STAMP_PRUNING_LOSS,
}
