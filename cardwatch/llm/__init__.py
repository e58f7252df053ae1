"""Operators that turn raw documents into training data for language models.

Each operator reads only the columns it documents, so other input columns can have any name. Its docstring describes
how it handles nulls, empty texts, ties and duplicate rows. Empty input produces empty output. Character-level
operators treat invalid UTF-8 bytes as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors don't need this package installed. Task code must import functions and classes by
# name: referencing a module would serialise all of it, including its references to the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
