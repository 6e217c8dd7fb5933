"""Jobs that turn raw text, pages, vectors and chat logs into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
