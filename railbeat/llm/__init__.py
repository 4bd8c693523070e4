"""Text corpus preparation for language model training. See README.md in this package for usage.

Operators that add columns preserve all input rows and other columns, and overwrite columns of the
same name. All other operators read only the specified columns.
"""
