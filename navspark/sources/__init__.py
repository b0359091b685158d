"""Sources and sinks: warehouse tables, landed feeds and bars, quote bodies,
CSV export and JDBC append."""
