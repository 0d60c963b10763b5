"""Text preprocessing for language model training: filtering, deduplicating, mixing and packing documents.

Operators take a DataFrame of documents with an integer `doc_id` and a `text`. Unless documented otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- Every input row gets a result, including duplicate rows and rows with null or duplicate ids.
- Extra columns are ignored. If an operator passes them through, a result column overwrites any
  input column with the same name.
- Empty input produces empty output with the usual schema.
"""

import sys

from pyspark import cloudpickle

from tiergate import errors

# Pickle by value to ship the code with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
