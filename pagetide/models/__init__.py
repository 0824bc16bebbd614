"""Models trained on the event log. Features are aggregates, and training runs on the cluster."""
