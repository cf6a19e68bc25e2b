"""Ship this package's executor-side Python code by value.

Functions handed to ``mapInArrow`` or ``applyInPandas`` are pickled on the
driver and run in Python workers on the executors. Registering a module for
pickling by value embeds its functions in the task instead of importing the
package on every executor, so jobs run on clusters where only the driver has
the package installed.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
