"""Reference SQL (DuckDB dialect) for the metrics over the whole event collection."""

from logtide.operators.enrich_sql import ENRICHED_LINES
from logtide.sources.events_sql import PARSED_EVENTS

_WITH_DOMAIN = PARSED_EVENTS + """,
ev AS (
    SELECT *, CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS domain FROM events
)
"""

USERS_DISTINCT = _WITH_DOMAIN + "SELECT count(DISTINCT user_id) AS n_users FROM ev"

USERS_SEEN_ONCE = _WITH_DOMAIN + """
SELECT count(*) AS n_users FROM (SELECT user_id FROM ev WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) = 1)
"""

DOMAINS_DISTINCT = _WITH_DOMAIN + "SELECT count(DISTINCT domain) AS n_domains FROM ev"

DOMAINS_SEEN_ONCE = _WITH_DOMAIN + """
SELECT count(*) AS n_domains FROM (SELECT domain FROM ev WHERE domain IS NOT NULL GROUP BY domain HAVING count(*) = 1)
"""

BROWSER_SHARE = _WITH_DOMAIN + """
SELECT coalesce(browser_family, 'Not available') AS browser_family, count(*) AS n_events,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM ev GROUP BY 1
"""

OS_SHARE = _WITH_DOMAIN + """
SELECT coalesce(os_family, 'Not available') AS os_family, count(*) AS n_events,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM ev GROUP BY 1
"""

DEVICE_SHARE = _WITH_DOMAIN + """
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE mobile) * 100.0 / count(*) END AS mobile,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT mobile) * 100.0 / count(*) END AS not_mobile
FROM ev
"""

DAILY_METRICS = _WITH_DOMAIN + """,
d AS (SELECT *, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day FROM ev),
u AS (SELECT day, user_id, count(*) AS n FROM d WHERE user_id IS NOT NULL GROUP BY ALL),
m AS (SELECT day, domain, count(*) AS n FROM d WHERE domain IS NOT NULL GROUP BY ALL),
t AS (SELECT day, count(*) AS n_events, count(*) FILTER (WHERE mobile) AS nm,
             count(*) FILTER (WHERE NOT mobile) AS nn FROM d GROUP BY day)
SELECT t.day, t.n_events,
       (SELECT count(*) FROM u WHERE u.day = t.day) AS users_distinct,
       (SELECT count(*) FROM u WHERE u.day = t.day AND n = 1) AS users_seen_once,
       (SELECT count(*) FROM m WHERE m.day = t.day) AS domains_distinct,
       (SELECT count(*) FROM m WHERE m.day = t.day AND n = 1) AS domains_seen_once,
       nm * 100.0 / n_events AS mobile_pct, nn * 100.0 / n_events AS not_mobile_pct
FROM t
"""

USER_RETENTION = PARSED_EVENTS + """,
d AS (SELECT DISTINCT user_id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day
      FROM events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT first_day, day, count(*) AS n_users,
       (SELECT count(*) FROM c AS whole WHERE whole.first_day = c.first_day) AS cohort_users
FROM d JOIN c USING (user_id) GROUP BY first_day, day
"""

METRICS_ON_INGESTED_EVENTS = ENRICHED_LINES + """,
ev AS (
    SELECT *, CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS domain FROM enriched
)
SELECT 'users_distinct' AS metric, NULL::VARCHAR AS label, CAST(count(DISTINCT user_id) AS DOUBLE) AS value FROM ev
UNION ALL
SELECT 'users_seen_once', NULL, CAST(count(*) AS DOUBLE)
FROM (SELECT user_id FROM ev WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) = 1)
UNION ALL
SELECT 'domains_distinct', NULL, CAST(count(DISTINCT domain) AS DOUBLE) FROM ev
UNION ALL
SELECT 'domains_seen_once', NULL, CAST(count(*) AS DOUBLE)
FROM (SELECT domain FROM ev WHERE domain IS NOT NULL GROUP BY domain HAVING count(*) = 1)
UNION ALL
SELECT 'browser_share', coalesce(browser_family, 'Not available'), count(*) * 100.0 / sum(count(*)) OVER ()
FROM ev GROUP BY 2
UNION ALL
SELECT 'os_share', coalesce(os_family, 'Not available'), count(*) * 100.0 / sum(count(*)) OVER ()
FROM ev GROUP BY 2
UNION ALL
SELECT 'device_share', 'mobile', count(*) FILTER (WHERE mobile) * 100.0 / nullif(count(*), 0) FROM ev
UNION ALL
SELECT 'device_share', 'not_mobile', count(*) FILTER (WHERE NOT mobile) * 100.0 / nullif(count(*), 0) FROM ev
"""

USER_SESSIONS = _WITH_DOMAIN + """,
placed AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) <= 1800 AS goes_on
    FROM ev WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE)
                  OVER (PARTITION BY user_id ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS session
    FROM placed
)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS n_events,
       count(DISTINCT domain) AS n_domains
FROM numbered GROUP BY user_id, session
"""

DOMAIN_AUDIENCE_OVERLAP = _WITH_DOMAIN + """,
visits AS (SELECT DISTINCT user_id, domain FROM ev WHERE user_id IS NOT NULL AND domain IS NOT NULL),
sizes AS (SELECT domain, count(*) AS n FROM visits GROUP BY domain),
pairs AS (
    SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS n_shared
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.domain < b.domain GROUP BY ALL HAVING count(*) >= 2
)
SELECT domain_a, domain_b, n_shared, a.n AS n_users_a, b.n AS n_users_b, n_shared / (a.n + b.n - n_shared) AS overlap
FROM pairs JOIN sizes a ON a.domain = domain_a JOIN sizes b ON b.domain = domain_b
"""

STREAM_USERS_DISTINCT = _WITH_DOMAIN + "SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_events FROM ev"

REFERENCE_SQL = {
    "user_retention": USER_RETENTION,
    "user_sessions": USER_SESSIONS,
    "domain_audience_overlap": DOMAIN_AUDIENCE_OVERLAP,
    "stream_users_distinct": STREAM_USERS_DISTINCT,
    "users_distinct": USERS_DISTINCT,
    "users_seen_once": USERS_SEEN_ONCE,
    "domains_distinct": DOMAINS_DISTINCT,
    "domains_seen_once": DOMAINS_SEEN_ONCE,
    "browser_share": BROWSER_SHARE,
    "os_share": OS_SHARE,
    "device_share": DEVICE_SHARE,
    "stream_browser_share": BROWSER_SHARE,
    "daily_metrics": DAILY_METRICS,
    "metrics_on_ingested_events": METRICS_ON_INGESTED_EVENTS,
}
