"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderflow.plans import (
    changes,
    gold,
    history,
    ingest,
    monitoring,
    quality,
    sales,
    trends,
    whole_job,
)

#: The public functions of the plan modules.
PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        whole_job,
        ingest,
        quality,
        history,
        changes,
        trends,
        gold,
        sales,
        monitoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
