"""Reference SQL (DuckDB dialect) stating the expected result of jobs, keyed by job name.

The statements live beside the code they describe; this module only
gathers them.  Each runs over the project's tables registered as views
under their own names.
"""

from logtide.operators import enrich_sql, metrics_sql, validate_sql
from logtide.plans import files_sql, requests_sql
from logtide.sources import events_sql

ORACLE_SQL: dict[str, str] = {
    **validate_sql.REFERENCE_SQL,
    **enrich_sql.REFERENCE_SQL,
    **events_sql.REFERENCE_SQL,
    **metrics_sql.REFERENCE_SQL,
    **files_sql.REFERENCE_SQL,
    **requests_sql.REFERENCE_SQL,
}
