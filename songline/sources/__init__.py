"""Sources and sinks: the raw zone, fetch logs and warehouse tables."""
