"""Reference SQL (DuckDB dialect) for the enrichment jobs, used to test them.

The geo lookup is stated directly as a range join (the largest ``ip_start``
wins), and the agent rules as "lowest priority among matching rules".
"""

from logtide.operators.validate_sql import PARSED_LINES

ENRICHED_LINES = PARSED_LINES + r""",
valid AS (
    SELECT *, CASE WHEN ip = '-' THEN NULL ELSE list_last(string_split(replace(ip, ' ', ''), ',')) END AS ip_text
    FROM parsed WHERE reason IS NULL
), numbered AS (
    SELECT *, list_transform(string_split(ip_text, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS o FROM valid
), addressed AS (
    SELECT * EXCLUDE (o),
           CASE WHEN len(o) = 4 AND list_bool_and(list_transform(o, lambda x: x BETWEEN 0 AND 255))
                THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_number
    FROM numbered
), located AS (
    SELECT a.source_file, a.line_no, arg_max(g.ip_start, g.ip_start) AS win
    FROM addressed a JOIN geo_ranges g ON a.ip_number BETWEEN g.ip_start AND g.ip_end
    GROUP BY a.source_file, a.line_no
), geo AS (
    SELECT a.*, l.win IS NOT NULL AS found, g.latitude, g.longitude, g.city, g.country
    FROM addressed a
    LEFT JOIN located l USING (source_file, line_no)
    LEFT JOIN geo_ranges g ON g.ip_start = l.win
), rules AS (
    SELECT DISTINCT dimension, priority, pattern, result FROM agent_rules
), agents AS (
    SELECT DISTINCT user_agent FROM valid
), matched AS (
    SELECT a.user_agent, r.dimension, arg_min(r.result, r.priority) AS result
    FROM agents a JOIN rules r ON regexp_matches(a.user_agent, r.pattern)
    GROUP BY a.user_agent, r.dimension
), classified AS (
    SELECT a.user_agent,
           coalesce(max(result) FILTER (WHERE dimension = 'browser'), 'Other') AS browser_family,
           coalesce(max(result) FILTER (WHERE dimension = 'os'), 'Other') AS os_family,
           coalesce(max(result) FILTER (WHERE dimension = 'mobile') = 'true', false) AS mobile
    FROM agents a LEFT JOIN matched m USING (user_agent)
    GROUP BY a.user_agent
), enriched AS (
    SELECT g.*, c.browser_family, c.os_family, c.mobile
    FROM geo g LEFT JOIN classified c ON g.user_agent IS NOT DISTINCT FROM c.user_agent
)
"""

ENRICH_GEO = ENRICHED_LINES + """
SELECT source_file, line_no, found, latitude, longitude, city, country FROM enriched
"""

ENRICH_USER_AGENT = ENRICHED_LINES + """
SELECT user_agent, browser_family, os_family, mobile FROM classified
"""

BUILD_EVENT_RECORD = ENRICHED_LINES + """
SELECT source_file, line_no, url, user_id, timestamp, latitude, longitude, city, country,
       user_agent, browser_family, os_family, mobile
FROM enriched
"""

ENRICHMENT_COVERAGE = ENRICHED_LINES + """
SELECT source_file, count(*) AS n_valid, count(*) FILTER (WHERE found) AS n_located,
       count(*) FILTER (WHERE browser_family = 'Other') AS n_browser_other,
       count(*) FILTER (WHERE mobile) AS n_mobile
FROM enriched GROUP BY source_file
"""

FILL_NOT_AVAILABLE = ENRICHED_LINES + """
SELECT source_file, line_no,
       CASE WHEN found THEN CAST(latitude AS VARCHAR) ELSE 'Not available' END AS latitude_text,
       CASE WHEN found THEN CAST(longitude AS VARCHAR) ELSE 'Not available' END AS longitude_text,
       CASE WHEN found THEN city ELSE 'Not available' END AS city,
       CASE WHEN found THEN country ELSE 'Not available' END AS country,
       coalesce(browser_family, 'Not available') AS browser_family,
       coalesce(os_family, 'Not available') AS os_family
FROM enriched
"""

GEO_RANGES_VALIDATION = """
WITH real AS (SELECT ip_start, ip_end FROM geo_ranges WHERE ip_end >= ip_start),
overlapping AS (
    SELECT DISTINCT a.ip_start, a.ip_end
    FROM real a JOIN real b ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
                           AND (a.ip_start, a.ip_end) <> (b.ip_start, b.ip_end)
)
SELECT g.ip_start, g.ip_end,
       CASE WHEN g.ip_end < g.ip_start THEN 'inverted'
            WHEN g.ip_start < 0 OR g.ip_end < 0 OR g.ip_start > 4294967295 OR g.ip_end > 4294967295 THEN 'out_of_range'
            ELSE 'overlap' END AS problem
FROM geo_ranges g LEFT JOIN overlapping o USING (ip_start, ip_end)
WHERE g.ip_end < g.ip_start
   OR g.ip_start < 0 OR g.ip_end < 0 OR g.ip_start > 4294967295 OR g.ip_end > 4294967295
   OR o.ip_start IS NOT NULL
"""

REFERENCE_SQL = {
    "enrich_geo": ENRICH_GEO,
    "enrich_user_agent": ENRICH_USER_AGENT,
    "build_event_record": BUILD_EVENT_RECORD,
    "enrichment_coverage": ENRICHMENT_COVERAGE,
    "fill_not_available": FILL_NOT_AVAILABLE,
    "geo_ranges_validation": GEO_RANGES_VALIDATION,
}
