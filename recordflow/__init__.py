"""recordflow: composable PySpark operators and jobs for batch and streaming ELT on record tables.

Every operator is a plain function from DataFrames to a DataFrame, so pipelines compose with
``df.transform``. Planning, shuffles and spills are left to Spark; Python runs only inside the
user-function operators in :mod:`recordflow.operators.udx`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run on executors (user functions, reducers, sketches) are
# shipped with their code, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
