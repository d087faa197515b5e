"""Operators that prepare text for training language models.

Every operator takes DataFrames and the names of the columns to use. Operators that *add* columns
pass the input columns through unchanged, whatever their names, except that an output column
overwrites an input column of the same name. All other operators document their output columns.
Ids may be null or duplicated. Per-task memory scales with the longest text and the documented
limits, not with corpus size; language models are memory-mapped rather than loaded.
"""
