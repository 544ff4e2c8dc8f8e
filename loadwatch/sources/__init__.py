"""Sources and sinks: topics, tables, CSV reports and replays of stored history."""
