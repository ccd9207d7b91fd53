"""Sources and sinks: source tables, payload parsing, stores and exports."""
