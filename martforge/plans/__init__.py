"""Composite jobs: staging, mart publishing, training with run logs, and the daily refresh."""
