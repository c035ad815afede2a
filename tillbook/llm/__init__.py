"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Unless its docstring says otherwise, an operator handles edge cases as follows:

- Null text is treated as an empty string, and long text is never truncated.
- Every input row produces one output row, including duplicate rows and rows with a null id.
- An empty input produces an empty DataFrame with the usual output schema.
- Other columns pass through, unless overwritten by a result column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
