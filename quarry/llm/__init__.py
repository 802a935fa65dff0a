"""Operations on text corpora and embeddings for preparing training data.

Each module holds one operator on DataFrames and the job that applies it to
the ``documents`` or ``embeddings`` table of a folder.
"""

import sys

from quarry.session import ship_by_value

# Task-side functions travel with their tasks, so workers need no installed copy.
ship_by_value(sys.modules[__name__])
