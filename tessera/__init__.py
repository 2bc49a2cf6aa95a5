"""tessera: Spark-native jobs for transit position feeds, embedding similarity and plain-text books.

Every public function composes a lazy DataFrame plan; the heavy work runs on the executors.
Functions that Python workers call (the tile kernels of the all-pairs scorer, the custom
aggregate states) live in this package, so the package is pickled by value: executors do not
need it installed.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["config"]
