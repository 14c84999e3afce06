"""Sources and sinks: export archives, CSV hand-off folders and warehouse tables."""
