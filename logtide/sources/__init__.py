"""Sources and sinks: tables, the landing zone and the event collection."""
