"""Text corpus preprocessing for language model training.

The operators take *documents*: rows with an integer ``doc_id``, a ``text`` and, where stated, a
``lang`` or a ``source``. All operators follow these conventions:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Ids may be null or duplicated. Each row is a separate document.
* Extra columns are passed through, unless an output column of the same name overwrites them.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
