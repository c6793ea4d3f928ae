"""Shipping library code that runs inside Python workers (pandas UDFs, applyInPandas).

Functions from a registered module are serialised by value into each task, so
executors run them without the package being installed there. On a cluster the
package can equally be shipped with ``--py-files``; registering keeps both ways working.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialise the named module's functions by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
