"""Maintenance jobs and reports for the statistics table."""
