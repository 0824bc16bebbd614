"""Data sources and sinks: topics, warehouse tables and databases."""
