"""Runnable plans: batch jobs, incremental maintenance and queries over a data folder."""
