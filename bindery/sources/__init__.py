"""Data sources and sinks: input tables, CSV files, change feeds and warehouse tables."""
