"""Temporary overrides of the Spark session configuration."""

from contextlib import contextmanager


@contextmanager
def configured(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
