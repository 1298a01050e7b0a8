"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlake.plans import content, details, operations, responses, results, streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (responses, results, details, streams, content, operations)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
