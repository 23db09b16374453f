"""Jobs that prepare text corpora for language-model training.

The Python functions of these jobs travel to the executors with the plan, so the executors need no
copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
