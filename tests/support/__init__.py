"""Synthetic test data and assertion helpers shared by all tests."""
