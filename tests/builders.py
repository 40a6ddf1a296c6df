"""Small input tables built by the tests themselves.

All hashes, addresses and agents below are made up for the tests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "source_file string, line_no bigint, value string"
GEO_SCHEMA = "ip_start bigint, ip_end bigint, latitude double, longitude double, city string, country string"
RULE_SCHEMA = "dimension string, priority int, pattern string, result string"
LISTING_SCHEMA = "path string, modified_at timestamp, length bigint"
STATE_SCHEMA = (
    "run_id bigint, run_at timestamp, final_date double, processed_files array<string>, "
    "not_processed_files array<string>"
)
EVENT_JSON_SCHEMA = "file_name string, value string"


def h(text: str) -> str:
    """A made-up 40-character hex id."""
    return hashlib.sha1(text.encode()).hexdigest()


HOST = h("host")
PATH = h("path")
USER = h("user")
URL = f"http://{HOST}/{PATH}"
AGENT_CHROME = "Mozilla/5.0 (Windows NT 6.1) Chrome/37.0 Safari/537.36"


def line(date="2024-03-05", time="10:00:00", user=USER, url=URL, ip="1.2.3.4", agent=AGENT_CHROME, extra=()):
    parts = [date, time, user, url, ip, agent, *extra]
    return "\t".join(p for p in parts if p is not None)


def lines_df(spark: SparkSession, values: list[str], source_file: str = "s3a://b/data/2024/03/05/edge-1709596800.gz") -> DataFrame:
    rows = [(source_file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def rules_df(spark: SparkSession) -> DataFrame:
    rows = [
        ("browser", 1, "Chrome/.*Mobile", "Chrome Mobile"),
        ("browser", 2, "Chrome/", "Chrome"),
        ("browser", 3, "Firefox/", "Firefox"),
        ("browser", 4, "(?i)bot", "Robot"),
        ("os", 1, "Windows NT 6[.]1", "Windows 7"),
        ("os", 2, "Android", "Android"),
        ("mobile", 1, "iPad", "false"),
        ("mobile", 2, "iPhone|Android.*Mobile", "true"),
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def geo_df(spark: SparkSession, rows=None) -> DataFrame:
    if rows is None:
        rows = [
            (16909056, 16909311, 10.5, 20.25, "Alpha", "Aland"),  # 1.2.3.0 - 1.2.3.255
            (167772160, 184549375, -5.0, 7.0, None, "Tenland"),  # 10.0.0.0 - 10.255.255.255
        ]
    return spark.createDataFrame(rows, GEO_SCHEMA)
