"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; nothing else in the
library imports this subpackage. Each module also has a ``run_<name>(spark,
folder)`` function that applies its operator to the tables stored in a folder.
"""
