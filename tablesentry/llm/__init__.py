"""Operators that prepare document collections for language-model training.

Every operator takes DataFrames, the names of their id and text columns and
its own parameters, and returns a DataFrame keyed by that id; it never carries
other input columns along, so extra columns with any name are harmless.
``queries`` applies each operator to a folder of Parquet tables.
"""
