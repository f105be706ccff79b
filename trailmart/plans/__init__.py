"""Multi-step jobs that keep persisted tables up to date and can resume after an interruption."""
