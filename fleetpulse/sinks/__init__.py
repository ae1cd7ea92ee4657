"""Sinks whose writes are safe to retry after an interruption."""
