"""Making Python code run inside executors without installing this package there."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise functions of ``module_name`` by value when they are sent to executors.

    Executor Python workers then need only pandas, numpy and PySpark, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
