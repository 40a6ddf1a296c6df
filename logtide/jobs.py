"""Ready-to-run jobs over a folder of the project's tables.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``access_lines``, ``landing_files``, ``event_json``, ``ingest_state``,
``range_requests``, ``geo_ranges``, ``agent_rules``, one Parquet file each)
and returns a DataFrame.  Jobs that publish files or keep state write under
a new folder of the session's checkpoint directory and return what they
wrote.  Range parameters are epoch seconds; a missing bound is unbounded.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import url_domain as domain_of
from logtide.operators import agents, audience, events, files, geo, metrics, sessions, validate
from logtide.plans import audit, collection, daily_store, erasure
from logtide.plans import requests as request_plan
from logtide.plans import state as state_ops
from logtide.plans.ingest import IngestInputs, read_published, read_published_table, run_ingest, write_events
from logtide.plans.ledger import first_runs, ledger_history, read_ledger, replayed_attempts
from logtide.plans.store import IngestStore, published_lines, save_runs
from logtide.session import materialize, new_work_dir
from logtide.sources import events as event_source
from logtide.sources import landing
from logtide.sources.tables import read_table
from logtide.streaming import monitors
from logtide.streaming.ingest_stream import run_ingest_stream
from logtide.streaming.runner import EVENT_LINE_SCHEMA, LINE_SCHEMA, table_stream

# Range that the two stamp-pruning jobs examine by default: 2024-03-08 to 2024-03-22, UTC.
PRUNING_RANGE = (1709856000, 1711151999)

# ---------------------------------------------------------------- helpers


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_source.scan_events_json(read_table(spark, data_dir, "event_json"))


def _rules(spark: SparkSession, data_dir: str) -> agents.AgentRules:
    return agents.load_rules(read_table(spark, data_dir, "agent_rules"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = validate.filter_valid_rows(_lines(spark, data_dir))
    return events.enrich_lines(valid, read_table(spark, data_dir, "geo_ranges"), _rules(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str) -> IngestInputs:
    return IngestInputs(
        lines=_lines(spark, data_dir),
        listing=read_table(spark, data_dir, "landing_files"),
        state=read_table(spark, data_dir, "ingest_state"),
        geo=read_table(spark, data_dir, "geo_ranges"),
        rules=read_table(spark, data_dir, "agent_rules"),
    )


# ------------------------------------------------------- line parsing


def split_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line split into its six positional tab-separated fields."""
    return validate.split_log_fields(_lines(spark, data_dir))


def check_date_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.field_check(_lines(spark, data_dir), "date_ok")


def check_time_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.field_check(_lines(spark, data_dir), "time_ok")


def check_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.field_check(_lines(spark, data_dir), "user_id_ok")


def check_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.field_check(_lines(spark, data_dir), "url_ok")


def check_ip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.field_check(_lines(spark, data_dir), "ip_ok")


def event_timestamp(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return validate.line_timestamps(_lines(spark, data_dir), zone)


def filter_valid_rows(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return validate.filter_valid_rows(_lines(spark, data_dir), zone)


def effective_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = validate.filter_valid_rows(_lines(spark, data_dir))
    return geo.with_ip_number(valid).select("source_file", "line_no", "ip_text", "ip_number")


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their first failing rule, written to a quarantine table and read back."""
    out = new_work_dir(spark, "quarantine")
    validate.reject_quarantine(_lines(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.reject_reason_counts(_lines(spark, data_dir))


# ------------------------------------------------------------ enrichment


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = validate.filter_valid_rows(_lines(spark, data_dir))
    located = geo.enrich_geo(geo.with_ip_number(valid), read_table(spark, data_dir, "geo_ranges"))
    return located.select("source_file", "line_no", "found", *geo.LOCATION_COLUMNS)


def geo_ranges_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_ranges_validation(read_table(spark, data_dir, "geo_ranges"))


def enrich_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = validate.filter_valid_rows(_lines(spark, data_dir))
    return agents.enrich_user_agent(valid, _rules(spark, data_dir))


def build_event_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select(*events.EVENT_RECORD_COLUMNS)


def fill_not_available(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.fill_not_available(_enriched(spark, data_dir))


def event_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_to_json(_enriched(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.enrichment_coverage(_enriched(spark, data_dir))


def late_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.late_lines_by_file(validate.filter_valid_rows(_lines(spark, data_dir)))


# ------------------------------------------------------- landing files


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.list_source_files(read_table(spark, data_dir, "landing_files"))


def scan_gzip_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = read_table(spark, data_dir, "landing_files")
    return landing.scan_gzip_logs(listing, _lines(spark, data_dir), files.listing_is_small(listing))


def source_path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.source_path_partitions(read_table(spark, data_dir, "landing_files"))


def duplicate_base_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_base_names(read_table(spark, data_dir, "landing_files"))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gzip logs uploaded again with unchanged content, whose events every metric would count twice."""
    parsed = validate.parse_lines(_lines(spark, data_dir))
    return files.repeated_uploads(read_table(spark, data_dir, "landing_files"), parsed)


def file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = validate.parse_lines(_lines(spark, data_dir))
    return files.file_ledger(read_table(spark, data_dir, "landing_files"), parsed)


def exclude_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events of every file whose strict status is not failed."""
    listing = read_table(spark, data_dir, "landing_files")
    parsed = validate.parse_lines(_lines(spark, data_dir))
    failed = files.failed_files(files.file_ledger(listing, parsed), strict=True)
    kept = files.exclude_failed_files(_enriched(spark, data_dir), failed, files.listing_is_small(listing))
    return kept.select("source_file", "line_no", "url", "user_id", "timestamp")


# ------------------------------------------------------------- state


def latest_ingest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_ops.latest_ingest_state(read_table(spark, data_dir, "ingest_state"))


def files_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    mark = state_ops.current_mark(read_table(spark, data_dir, "ingest_state"))
    return state_ops.files_since_mark(read_table(spark, data_dir, "landing_files"), mark)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    mark = state_ops.current_mark(read_table(spark, data_dir, "ingest_state"))
    return state_ops.high_water_mark(read_table(spark, data_dir, "landing_files"), mark)


def audit_lost_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gzip log with its events in the log and in the collection, and where they were lost if they were."""
    listing, state = read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "ingest_state")
    return audit.audit_lost_logs(file_ledger(spark, data_dir), listing, state, _events(spark, data_dir))


# ------------------------------------------------------------- ingest


def _published(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The events a store has published, from its Parquet copy of the JSON output."""
    return read_published_table(spark, store)


def incremental_ingest(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ingest files new since the stored mark or failed before; returns the events it published."""
    store = IngestStore(new_work_dir(spark, "ingest"))
    run_ingest(spark, _inputs(spark, data_dir), store, mode="incremental", strict=strict)
    return _published(spark, store)


def incremental_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``incremental_ingest``, failing any file that holds a poison line."""
    return incremental_ingest(spark, data_dir, strict=True)


def ingest_backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess every gzip log of the listing regardless of the stored mark."""
    store = IngestStore(new_work_dir(spark, "backfill"))
    run_ingest(spark, _inputs(spark, data_dir), store, mode="backfill")
    return _published(spark, store)


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run that stops after publishing part of its files, then a whole run on the same store.

    The first attempt records nothing; the second starts from the saved
    state, replaces the partial output and completes.  The published events
    equal one uninterrupted run.
    """
    store = IngestStore(new_work_dir(spark, "restart"))
    inputs = _inputs(spark, data_dir)
    middle = inputs.listing.agg(F.percentile_approx(F.unix_micros("modified_at"), 0.5)).first()[0]
    earlier = inputs.listing.where(F.unix_micros("modified_at") <= F.lit(middle))
    write_events(spark, replace(inputs, listing=earlier), store)
    run_ingest(spark, inputs, store, mode="incremental")
    return _published(spark, store)


def retry_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess files named as failed in the stored state; report which now succeed."""
    store = IngestStore(new_work_dir(spark, "retry"))
    run = run_ingest(spark, _inputs(spark, data_dir), store, mode="retry")
    if run.ledger is None:
        return spark.createDataFrame([], "source_file string, base_name string, n_valid bigint, status string")
    return run.ledger.select(
        "source_file",
        F.regexp_extract("source_file", r"([^/]*)$", 1).alias("base_name"),
        "n_valid",
        "status",
    )


def ingest_ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt that the saved runs and one more make at each landing file, from a stored ledger."""
    listing = read_table(spark, data_dir, "landing_files")
    attempts = replayed_attempts(file_ledger(spark, data_dir), listing, read_table(spark, data_dir, "ingest_state"))
    store = IngestStore(new_work_dir(spark, "ledger-history"))
    save_runs(attempts, store.ledger)
    return ledger_history(read_ledger(spark, store))


def ingest_stream_available_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest as a file stream over the landing lines, processing what is available, then stopping."""
    store = IngestStore(new_work_dir(spark, "stream-ingest"))
    inputs = _inputs(spark, data_dir)
    stream = table_stream(spark, data_dir, "access_lines", LINE_SCHEMA)
    run_ingest_stream(spark, stream, inputs.listing, inputs.geo, inputs.rules, store)
    return _published(spark, store)


def sink_events_json_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events of non-failed files as gzipped JSON lines; one row per output written."""
    store = IngestStore(new_work_dir(spark, "sink"))
    run_ingest(spark, _inputs(spark, data_dir), store, mode="backfill", strict=True)
    outputs = published_lines(spark, store).groupBy("year", "month", "day", "source_name", "path_hash")
    return outputs.agg(F.count("*").alias("n_events")).drop("path_hash")


def published_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven metrics over events read back from the gzipped JSON of a full strict ingest.

    This checks the whole path from raw lines to answers, the written files included.
    """
    store = IngestStore(new_work_dir(spark, "published-metrics"))
    inputs = _inputs(spark, data_dir)
    run_ingest(spark, inputs, store, mode="backfill", strict=True, columnar=False)
    return metrics.all_metrics(read_published(spark, store, inputs.listing))


# ------------------------------------------------------- event collection


def scan_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir)


def strip_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    ej = read_table(spark, data_dir, "event_json")
    return ej.select("file_name", event_source.strip_apostrophes(F.col("value")).alias("value_clean"))


def url_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = _events(spark, data_dir).select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", domain_of(F.col("url")).alias("domain"))


def project_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.project_event_fields(_events(spark, data_dir))


def filter_time_range(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.filter_time_range(_events(spark, data_dir), start, end)


def scan_prune_by_stamp(
    spark: SparkSession, data_dir: str, start: int | None = PRUNING_RANGE[0], end: int | None = PRUNING_RANGE[1]
) -> DataFrame:
    """Event files that name-stamp pruning keeps for a range."""
    metrics.check_bounds(start, end)
    return event_source.prune_by_stamp(read_table(spark, data_dir, "event_json"), start, end)


def stamp_pruning_loss(
    spark: SparkSession, data_dir: str, start: int | None = PRUNING_RANGE[0], end: int | None = PRUNING_RANGE[1]
) -> DataFrame:
    """How many events of a range stamp pruning misses."""
    metrics.check_bounds(start, end)
    return event_source.stamp_pruning_loss(read_table(spark, data_dir, "event_json"), start, end)


def compact_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event collection by event day, so that a range reads only its days; one summary row per day."""
    path = new_work_dir(spark, "events-by-day")
    collection.write_events_by_day(_events(spark, data_dir), path)
    return collection.day_summary(collection.read_events_by_day(spark, path))


def refresh_event_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current agent rules to the stored events and write them anew as JSON lines."""
    refreshed = agents.refresh_agent_details(_events(spark, data_dir), _rules(spark, data_dir))
    refreshed = materialize(refreshed, "refreshed-agents")
    collection.write_event_lines(refreshed, new_work_dir(spark, "refreshed-events"))
    return refreshed


# ---------------------------------------------------------------- metrics


def users_distinct(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.users_distinct(_events(spark, data_dir), start, end)


def users_seen_once(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.users_seen_once(_events(spark, data_dir), start, end)


def domains_distinct(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.domains_distinct(_events(spark, data_dir), start, end)


def domains_seen_once(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.domains_seen_once(_events(spark, data_dir), start, end)


def browser_share(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.browser_share(_events(spark, data_dir), start, end)


def os_share(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.os_share(_events(spark, data_dir), start, end)


def device_share(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.device_share(_events(spark, data_dir), start, end)


def users_distinct_approx(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.users_distinct_approx(_events(spark, data_dir), start, end)


def domains_distinct_approx(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return metrics.domains_distinct_approx(_events(spark, data_dir), start, end)


def daily_users_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_users_distinct_approx(_events(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_metrics(_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the day they were first seen, and how many of them come back on each later day."""
    return metrics.user_retention(_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, gap: int = sessions.GAP) -> DataFrame:
    """Every user's visits, cut where nothing happened for more than ``gap`` seconds."""
    return sessions.user_sessions(_events(spark, data_dir), gap)


def domain_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains that share visitors, and how much of their joint audience visits both."""
    return audience.domain_audience_overlap(_events(spark, data_dir))


def update_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics as every saved ingest run, and one more, brings them up to date from its own files."""
    listing = read_table(spark, data_dir, "landing_files")
    runs = materialize(first_runs(listing, read_table(spark, data_dir, "ingest_state")), "first-runs")
    valid = validate.filter_valid_rows(_lines(spark, data_dir))
    found = agents.with_agent_details(valid, _rules(spark, data_dir))
    found = found.join(F.broadcast(runs) if files.listing_is_small(listing) else runs, "source_file")
    run_ids = [r[0] for r in runs.select("run_id").distinct().collect()]  # one number per run
    return daily_store.update_daily_metrics(found, run_ids, new_work_dir(spark, "daily-metrics"))


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame) -> DataFrame:
    """Erase ``users(user_id)`` from the raw logs and the event collection; one row per file of either."""
    logs = _lines(spark, data_dir).select(F.col("source_file").alias("file"), "line_no", "value")
    stored = read_table(spark, data_dir, "event_json").select(F.col("file_name").alias("file"), F.lit(0).alias("line_no"), "value")
    reports = [
        erasure.erase_users(lines, users, new_work_dir(spark, f"erased-{name}")).select(F.lit(name).alias("collection"), "*")
        for name, lines in (("log", logs), ("event", stored))
    ]
    return reports[0].unionByName(reports[1])


def metrics_on_ingested_events(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """The seven metrics over events freshly enriched from the raw landing lines."""
    built = _enriched(spark, data_dir).select(*events.EVENT_RECORD_COLUMNS)
    return metrics.all_metrics(built, start, end)


def answer_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged metric request answered over its own range, in one plan."""
    return request_plan.answer_range_requests(read_table(spark, data_dir, "range_requests"), _events(spark, data_dir))


# -------------------------------------------------------------- streaming


def stream_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-users")
    out = monitors.run_users_distinct(table_stream(spark, data_dir, "event_json", EVENT_LINE_SCHEMA), root)
    return monitors.read_users_distinct(spark, out)


def stream_browser_share(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-browser")
    out = monitors.run_browser_share(table_stream(spark, data_dir, "event_json", EVENT_LINE_SCHEMA), root)
    return monitors.read_browser_share(spark, out)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-rejects")
    out = monitors.run_reject_monitor(table_stream(spark, data_dir, "access_lines", LINE_SCHEMA), root)
    return monitors.read_reject_monitor(spark, out)

