"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

Documents are rows with a `text` column and, where an identifier is required, a `doc_id`. `queries` applies each
operator to the tables in a data folder.
"""

from pyspark import cloudpickle

import morbiscope

# Pickle task code by value so executors need only the third-party packages installed, not this library.
cloudpickle.register_pickle_by_value(morbiscope)
