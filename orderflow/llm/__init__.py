"""Operators that turn raw web text into a training corpus.

Each operator takes and returns DataFrames. ``queries`` applies them to an archive's tables, and
``stages`` defines the corpus pipeline stages. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
