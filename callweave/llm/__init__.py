"""Text corpus preprocessing for language model training.

Each module defines one DataFrame operator, and ``queries`` applies them to a directory of tables.
Operators that add columns preserve all input rows and columns, except that an output column
overwrites an input column of the same name. Nothing else in the library depends on
this package.
"""
