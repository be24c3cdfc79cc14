"""Registry of all plans by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordersieve.plans.cleaning import queries as cleaning
from ordersieve.plans.gauges import queries as gauges
from ordersieve.plans.identity import queries as identity
from ordersieve.plans.ingest import queries as ingest
from ordersieve.plans.payments import queries as payments
from ordersieve.plans.quality import queries as quality
from ordersieve.plans.sales import queries as sales
from ordersieve.plans.validation import queries as validation

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        ingest,
        validation,
        cleaning,
        sales,
        payments,
        identity,
        quality,
        gauges,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
