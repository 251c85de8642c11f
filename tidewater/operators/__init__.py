"""DataFrame operators: transforms, prefix scans, running aggregates, windows, word counts."""
