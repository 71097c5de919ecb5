"""Sources and sinks: raw tables, CSV feeds, safe table refresh and views."""
