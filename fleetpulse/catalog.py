"""Registry of queries by name. Each takes a session and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.backfill import queries as backfill
from fleetpulse.plans.devices import queries as devices
from fleetpulse.plans.fleet import queries as fleet
from fleetpulse.plans.ingest import queries as ingest
from fleetpulse.plans.lateness import queries as lateness
from fleetpulse.plans.models import queries as models
from fleetpulse.plans.sensors import queries as sensors
from fleetpulse.plans.store import queries as store
from fleetpulse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        streaming,
        backfill,
        store,
        ingest,
        fleet,
        lateness,
        devices,
        sensors,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
