"""Multi-step jobs that read tables and write their results to an output folder."""
