"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    ads,
    feeds,
    items,
    logins,
    marketing,
    orders,
    pages,
    shoppers,
    traffic,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        feeds,
        items,
        traffic,
        shoppers,
        pages,
        ads,
        marketing,
        logins,
        orders,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
