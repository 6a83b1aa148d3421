"""Text preprocessing operators for language model training.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import epiledger

# Pickle functions by value so executors only need the dependencies installed, not this library.
cloudpickle.register_pickle_by_value(epiledger)
