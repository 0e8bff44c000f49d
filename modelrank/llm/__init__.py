"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  Operators take and return DataFrames, keep the input's
columns and replace an input column only where its name equals one that they add.
``queries`` applies them to the tables of a data folder.
"""
