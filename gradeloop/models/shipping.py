"""Pickle-by-value support, so executors can run this package's UDFs without installing it."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need to import the module."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
