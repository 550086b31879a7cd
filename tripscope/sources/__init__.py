"""Sources and sinks: landed tables, CSV folders, the message stream and the
key-value snapshot of window results."""
