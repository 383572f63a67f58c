"""Operators that turn raw text into training data for language models.

Unless documented otherwise, an operator returns its input DataFrame with additional columns.
An added column replaces an input column of the same name; all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
