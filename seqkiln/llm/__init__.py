"""Operators that prepare large text collections for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to tables in a folder.
The rest of the library does not depend on this package.
"""
