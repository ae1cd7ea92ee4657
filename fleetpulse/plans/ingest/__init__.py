"""Loading, merging, exporting and profiling messages."""
