"""Make Python code that runs on executors independent of the worker install.

Modules whose functions run inside Pandas UDFs or ``mapInPandas`` register here so
their functions and classes are pickled by value; executors then need only pyspark,
numpy and pandas, not this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
