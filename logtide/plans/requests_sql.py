"""Reference SQL (DuckDB dialect) for answering the request log, stated request by request."""

from logtide.sources.events_sql import PARSED_EVENTS

ANSWER_RANGE_REQUESTS = PARSED_EVENTS + r""",
routes(route, metric) AS (VALUES
    ('/users/total/', 'users_distinct'), ('/users/unique/', 'users_seen_once'),
    ('/domains/total/', 'domains_distinct'), ('/domains/unique/', 'domains_seen_once'),
    ('/stats/browser/', 'browser_share'), ('/stats/os/', 'os_share'), ('/stats/device/', 'device_share')
), parsed_requests AS (
    SELECT r.request_id, m.metric,
           regexp_full_match(trim(r.start_date), '[+-]?[0-9]+') AS s_int,
           regexp_full_match(trim(r.end_date), '[+-]?[0-9]+') AS e_int,
           TRY_CAST(trim(r.start_date) AS BIGINT) AS s, TRY_CAST(trim(r.end_date) AS BIGINT) AS e,
           r.start_date IS NULL AS s_open, r.end_date IS NULL AS e_open
    FROM range_requests r LEFT JOIN routes m USING (route)
), status AS (
    SELECT *, CASE
        WHEN metric IS NULL THEN 'bad_route'
        WHEN NOT (s_open OR (s_int AND s IS NOT NULL)) OR NOT (e_open OR (e_int AND e IS NOT NULL))
             OR (s IS NOT NULL AND e IS NOT NULL AND s > e) THEN 'bad_bounds'
        ELSE 'ok' END AS status
    FROM parsed_requests
), ev AS (
    SELECT *, CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS domain FROM events
), hits AS (
    SELECT q.request_id, q.metric, ev.*
    FROM status q JOIN ev ON (q.s IS NULL OR ev.timestamp >= q.s) AND (q.e IS NULL OR ev.timestamp <= q.e)
    WHERE q.status = 'ok'
), keyed AS (
    SELECT request_id, metric,
           CASE WHEN metric LIKE 'users%' THEN user_id ELSE domain END AS k, count(*) AS n
    FROM hits WHERE metric IN ('users_distinct', 'users_seen_once', 'domains_distinct', 'domains_seen_once')
    GROUP BY ALL
), counts AS (
    SELECT q.request_id, CASE WHEN q.metric LIKE 'users%' THEN 'n_users' ELSE 'n_domains' END AS label,
           CAST(coalesce(CASE WHEN q.metric LIKE '%seen_once'
                             THEN (SELECT count(*) FROM keyed k WHERE k.request_id = q.request_id AND k.k IS NOT NULL AND k.n = 1)
                             ELSE (SELECT count(*) FROM keyed k WHERE k.request_id = q.request_id AND k.k IS NOT NULL) END, 0)
                AS DOUBLE) AS value
    FROM status q
    WHERE q.status = 'ok' AND q.metric IN ('users_distinct', 'users_seen_once', 'domains_distinct', 'domains_seen_once')
), fam AS (
    SELECT request_id,
           coalesce(CASE WHEN metric = 'browser_share' THEN browser_family ELSE os_family END, 'Not available') AS label,
           count(*) AS n
    FROM hits WHERE metric IN ('browser_share', 'os_share') GROUP BY ALL
), shares AS (
    SELECT request_id, label, n * 100.0 / sum(n) OVER (PARTITION BY request_id) AS value FROM fam
    UNION ALL
    SELECT request_id, NULL, NULL FROM status
    WHERE status = 'ok' AND metric IN ('browser_share', 'os_share')
      AND request_id NOT IN (SELECT request_id FROM fam)
), dev AS (
    SELECT q.request_id,
           count(h.request_id) AS n,
           count(*) FILTER (WHERE h.mobile) AS nm,
           count(*) FILTER (WHERE NOT h.mobile) AS nn
    FROM status q LEFT JOIN hits h USING (request_id)
    WHERE q.status = 'ok' AND q.metric = 'device_share'
    GROUP BY q.request_id
), devices AS (
    SELECT request_id, 'mobile' AS label, nm * 100.0 / nullif(n, 0) AS value FROM dev
    UNION ALL
    SELECT request_id, 'not_mobile', nn * 100.0 / nullif(n, 0) FROM dev
)
SELECT request_id, 'ok' AS status, label, value FROM counts
UNION ALL SELECT request_id, 'ok', label, value FROM shares
UNION ALL SELECT request_id, 'ok', label, value FROM devices
UNION ALL SELECT request_id, status, NULL, NULL FROM status WHERE status <> 'ok'
"""

REFERENCE_SQL = {"answer_range_requests": ANSWER_RANGE_REQUESTS}
