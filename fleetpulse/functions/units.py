"""Unit normalization, so that readings are comparable across devices."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def normalize_unit(value: Column, unit: Column) -> Column:
    """Convert Fahrenheit readings to Celsius and leave all other readings unchanged."""
    return when(unit == "°F", (value - 32) / 1.8).otherwise(value)
