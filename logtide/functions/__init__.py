"""Column-level building blocks: parsing, validation shapes and text helpers."""

from logtide.functions.fields import (
    DATE_SHAPE,
    FIELD_NAMES,
    IP_ITEM_SHAPE,
    POISON_REASONS,
    REJECT_REASONS,
    TIME_SHAPE,
    URL_SHAPE,
    USER_ID_SHAPE,
    base_name,
    date_shape_ok,
    effective_ip,
    epoch_seconds_double,
    event_timestamp,
    field,
    ip_list_ok,
    ip_number,
    path_partitions,
    split_fields,
    strip_trailing_cr,
    time_shape_ok,
    url_domain,
    url_ok,
    user_id_ok,
    utc_day,
)

__all__ = [
    "DATE_SHAPE",
    "FIELD_NAMES",
    "IP_ITEM_SHAPE",
    "POISON_REASONS",
    "REJECT_REASONS",
    "TIME_SHAPE",
    "URL_SHAPE",
    "USER_ID_SHAPE",
    "base_name",
    "date_shape_ok",
    "effective_ip",
    "epoch_seconds_double",
    "event_timestamp",
    "field",
    "ip_list_ok",
    "ip_number",
    "path_partitions",
    "split_fields",
    "strip_trailing_cr",
    "time_shape_ok",
    "url_domain",
    "url_ok",
    "user_id_ok",
    "utc_day",
]
