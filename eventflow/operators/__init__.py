"""DataFrame operators: windows, sessions, ordered scans and user hooks."""
