"""Text operators for preparing language-model training data.

Each module holds one operator over a DataFrame; ``queries`` applies them to the tables of a
folder. Nothing else in the library imports this package. Its functions travel to the Python
workers by value, so the executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
