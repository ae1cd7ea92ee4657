"""Reports on the sensor readings that devices send alongside heartbeats."""
