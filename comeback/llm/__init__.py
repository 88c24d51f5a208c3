"""Operators that turn a web crawl into training data for a language model.

The rest of the library does not depend on this subpackage. ``queries`` applies each operator to the
tables in a data directory; the operators themselves take and return DataFrames.

Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Each input row gets its own result, so duplicate rows produce duplicate results. Nulls in columns
  that an operator does not read are passed through.
- Extra columns are preserved, but are overwritten if they share a name with an output column.
- Empty input produces an empty DataFrame with the usual output schema.
"""
