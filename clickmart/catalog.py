"""Registry of queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickmart.ingest import queries as ingest
from clickmart.jobs import queries as jobs
from clickmart.models import queries as models
from clickmart.plans import queries as plans
from clickmart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, ingest, jobs, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
