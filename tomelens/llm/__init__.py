"""Operators that turn a corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with a ``text`` column and
returns the same rows with its results added as columns:

- Null text is treated as empty. Nulls in other columns are propagated.
- Each row is a document. Duplicate rows are preserved and get identical results.
- An output column overwrites an input column of the same name. All other columns pass through.
- Empty input produces empty output.
- Texts are always read in full. Task memory scales with the longest text, not the corpus size.
"""
