"""Turn large collections of ZIP archives, DICOM images and zipped text into Spark tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize executor-side helpers into the task closure so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
