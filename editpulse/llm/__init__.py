"""Text preprocessing for language model training: filtering, deduplication, scanning and packing.

Every operator takes a DataFrame and the names of its input columns. The following rules apply,
subject to any additions in the operator's own docstring:

- Null text is treated as empty. Text is never truncated.
- Every input row gets a result, including duplicate rows and rows with a null id.
- Other columns are ignored, regardless of name. Operators that return the input rows pass those
  columns through unchanged, except that an output column overwrites one of the same name.
- Empty input produces an empty result with the usual schema.
"""
