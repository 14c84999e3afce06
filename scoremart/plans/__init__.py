"""Multi-step jobs: loads, refreshes, incremental merges and restartable runs."""
