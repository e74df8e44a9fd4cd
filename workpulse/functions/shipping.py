"""Make functions that run inside Spark tasks independent of how the package is installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions by value when Spark sends them to executors.

    Grouped-map and Pandas UDF functions then need only pyspark, numpy and
    pandas on the workers, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
