"""Readers for the Kafka topic, the archive, uploaded text files and tables in a data directory."""
