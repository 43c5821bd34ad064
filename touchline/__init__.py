"""Spark jobs that turn scouts' ratings and verdicts into feature tables, models and shortlists."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
