"""stockplan: multi-site retail inventory, demand and replenishment analytics on Spark.

Every operator is a function from DataFrame to DataFrame, or from Column to Column,
so Catalyst can push filters into scans, prune columns and pick join strategies.
"""

import sys

__version__ = "0.3.0"


def _ship_code_by_value() -> None:
    """Send this package's functions to Python workers by value, so executors need no
    installed copy of it for ``mapInPandas`` and ``applyInPandas`` steps."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_code_by_value()
