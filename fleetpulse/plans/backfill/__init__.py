"""Backfill the stored statistics with late-arriving messages."""
