"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames. Operators that score or rewrite documents preserve all
input rows and columns and add their own columns, overwriting input columns of the same name.
``queries`` applies the operators to a directory of tables. The rest of Shelfline does not depend on
this package.
"""
