"""Operators that turn a crawl into training data for language models.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
