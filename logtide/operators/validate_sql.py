"""Reference SQL (DuckDB dialect) for the line-parsing jobs, used to test them.

Each constant is a complete query over tables registered under their own
names (``access_lines`` and so on).  ``PARSED_LINES`` is the shared first
step: split, field checks, timestamp and reject reason per line.
"""

PARSED_LINES = r"""
WITH cleaned AS (
    SELECT source_file, line_no, value,
           CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
    FROM access_lines
), pieces AS (
    SELECT *, string_split(line, chr(9)) AS p FROM cleaned
), fields AS (
    SELECT source_file, line_no, value, CAST(len(p) AS INTEGER) AS n_fields,
           p[1] AS date, p[2] AS time, p[3] AS user_id, p[4] AS url, p[5] AS ip, p[6] AS user_agent
    FROM pieces
), checked AS (
    SELECT *,
        coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS date_ok,
        coalesce(regexp_matches(time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}'), false) AS time_ok,
        coalesce(regexp_matches(user_id, '^[A-Za-z0-9]{40}'), false) AS user_id_ok,
        coalesce(regexp_matches(url, '^https?://[A-Za-z0-9]{40}/[A-Za-z0-9]{40}'), false) AS url_ok,
        coalesce(ip = '-' OR list_bool_and(list_transform(string_split(replace(ip, ' ', ''), ','),
            lambda x: regexp_full_match(x, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}'))), false) AS ip_ok
    FROM fields
), timed AS (
    SELECT *,
        CASE WHEN date_ok AND time_ok
              AND regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND NOT starts_with(date, '0000')
             THEN CAST(epoch(try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS timestamp
    FROM checked
), parsed AS (
    SELECT *,
        CASE WHEN n_fields < 5 THEN 'too_few_fields'
             WHEN NOT date_ok THEN 'bad_date'
             WHEN NOT time_ok THEN 'bad_time'
             WHEN NOT user_id_ok THEN 'bad_user_id'
             WHEN NOT url_ok THEN 'bad_url'
             WHEN NOT ip_ok THEN 'bad_ip'
             WHEN timestamp IS NULL THEN 'bad_timestamp'
             WHEN n_fields = 5 THEN 'missing_user_agent'
        END AS reason
    FROM timed
)
"""

SPLIT_LOG_FIELDS = PARSED_LINES + """
SELECT source_file, line_no, n_fields, date, time, user_id, url, ip, user_agent FROM parsed
"""

CHECK_DATE_SHAPE = PARSED_LINES + "SELECT source_file, line_no, date_ok AS ok FROM parsed"
CHECK_TIME_SHAPE = PARSED_LINES + "SELECT source_file, line_no, time_ok AS ok FROM parsed"
CHECK_USER_ID = PARSED_LINES + "SELECT source_file, line_no, user_id_ok AS ok FROM parsed"
CHECK_URL = PARSED_LINES + "SELECT source_file, line_no, url_ok AS ok FROM parsed"
CHECK_IP_LIST = PARSED_LINES + "SELECT source_file, line_no, ip_ok AS ok FROM parsed"

EVENT_TIMESTAMP = PARSED_LINES + """
SELECT source_file, line_no, timestamp FROM parsed WHERE date_ok AND time_ok
"""

FILTER_VALID_ROWS = PARSED_LINES + """
SELECT source_file, line_no, timestamp, user_id, url, ip, user_agent FROM parsed WHERE reason IS NULL
"""

EFFECTIVE_IP = PARSED_LINES + r""",
ips AS (
    SELECT source_file, line_no,
           CASE WHEN ip = '-' THEN NULL ELSE list_last(string_split(replace(ip, ' ', ''), ',')) END AS ip_text
    FROM parsed WHERE reason IS NULL
), octets AS (
    SELECT *, list_transform(string_split(ip_text, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS o FROM ips
)
SELECT source_file, line_no, ip_text,
       CASE WHEN len(o) = 4 AND list_bool_and(list_transform(o, lambda x: x BETWEEN 0 AND 255))
            THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_number
FROM octets
"""

REJECT_QUARANTINE = PARSED_LINES + """
SELECT source_file, line_no, reason, value FROM parsed WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS = PARSED_LINES + """
SELECT source_file, reason, count(*) AS n_lines FROM parsed WHERE reason IS NOT NULL GROUP BY ALL
"""

STREAM_REJECT_MONITOR = PARSED_LINES + """
SELECT coalesce(reason, 'valid') AS reason, count(*) AS n_lines FROM parsed GROUP BY ALL
"""

LATE_LINES_BY_FILE = PARSED_LINES + """,
valid AS (SELECT * FROM parsed WHERE reason IS NULL),
days AS (
    SELECT source_file,
           try_strptime(string_split(source_file, '/')[-4] || '-' || string_split(source_file, '/')[-3] || '-'
                        || string_split(source_file, '/')[-2], '%Y-%m-%d')::DATE AS file_day,
           CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS event_day
    FROM valid
)
SELECT source_file, count(*) AS n_valid,
       count(*) FILTER (WHERE event_day < file_day) AS n_earlier,
       count(*) FILTER (WHERE event_day > file_day) AS n_later
FROM days GROUP BY source_file
"""

REFERENCE_SQL = {
    "split_log_fields": SPLIT_LOG_FIELDS,
    "check_date_shape": CHECK_DATE_SHAPE,
    "check_time_shape": CHECK_TIME_SHAPE,
    "check_user_id": CHECK_USER_ID,
    "check_url": CHECK_URL,
    "check_ip_list": CHECK_IP_LIST,
    "event_timestamp": EVENT_TIMESTAMP,
    "filter_valid_rows": FILTER_VALID_ROWS,
    "effective_ip": EFFECTIVE_IP,
    "reject_quarantine": REJECT_QUARANTINE,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "stream_reject_monitor": STREAM_REJECT_MONITOR,
    "late_lines_by_file": LATE_LINES_BY_FILE,
}
