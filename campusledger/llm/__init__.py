"""Preparing text corpora for training: tokens, packing, duplicates, quality, archives, shards.

Nothing else in the package imports this subpackage. Every operator takes
DataFrames and returns DataFrames, keeps all rows, and gives null, empty,
repeated and very long values the result that its docstring states.
"""
