"""Command-line interface: one command per job, with all paths and parameters as arguments."""
