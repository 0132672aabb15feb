"""DataFrame operators: decode, sessionize, arrival order, state and reports."""
