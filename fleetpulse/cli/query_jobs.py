"""Register a CLI command for each query in the catalog."""

from argparse import Namespace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.catalog import QUERIES, Query
from fleetpulse.cli.options import RESULT_OPTIONS, CommandGroup, path_option, option

QUERY = CommandGroup(
    "query", "Run a report, or try out a job, on the tables of a data folder."
)

_DATA_OPTION = path_option("--data", "the data folder, which is only read")
_PERIOD_HELP = {
    "start": "the start of the period, in UTC",
    "end": "its end, itself excluded",
}


def _add_command(name: str, query: Query) -> None:
    defaults = query.__kwdefaults__ or {}
    bounds = [bound for bound in _PERIOD_HELP if bound in defaults]
    period_options = (
        option(f"--{b}", _PERIOD_HELP[b], dest=f"{b}_text", default=defaults[b])
        for b in bounds
    )

    @QUERY.command(name, _DATA_OPTION, RESULT_OPTIONS, *period_options)
    @wraps(query)
    def job(spark: SparkSession, args: Namespace) -> DataFrame:
        return query(
            spark, args.data, **{b: getattr(args, f"{b}_text") for b in bounds}
        )


for _name, _query in QUERIES.items():
    _add_command(_name, _query)
