"""Scheduled batch jobs that write tables and can resume after an interruption."""
