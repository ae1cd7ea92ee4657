"""Per-device history reports: uptime, faults and co-fault groups."""
