"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a data
folder, and ``stages`` chains five of them.
"""

from pyspark import cloudpickle

import ordertrail

# Pickle task code by value so executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(ordertrail)
