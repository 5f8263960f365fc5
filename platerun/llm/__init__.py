"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

from pyspark import cloudpickle

import platerun

# Pickle task code by value so that the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(platerun)
