"""DataFrame-to-DataFrame operators; no work happens until an action runs."""
