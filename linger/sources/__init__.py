"""Sources and sinks: the message log, stored positions and stored totals."""
