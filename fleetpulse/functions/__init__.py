"""Reusable scalar column expressions, all evaluated in the JVM."""
