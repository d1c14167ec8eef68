"""Shipping Python worker code with the tasks.

Grouped-map steps run inside Python workers on the executors. Registering the modules
that define them for pickling by value sends their code with each task, so executors
need only PySpark, pandas and NumPy, not this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle functions defined in ``module`` by value when tasks are serialised."""
    cloudpickle.register_pickle_by_value(module)
