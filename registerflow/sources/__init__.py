"""Data sources and sinks: input tables, warehouse tables, files and the web."""
