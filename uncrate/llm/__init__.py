"""Filter, deduplicate and tokenize a text corpus for language model training.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. The following rules
apply to all operators; see each operator's docstring for additional ones:

- Null text is treated as an empty string, and texts are always processed in full.
- Other columns are never read. Reports omit them, and filters pass them through unchanged, regardless of their names.
- Reports have one row per input row, including duplicates. Empty input produces an empty result.

Nothing else in the library imports this package.
"""
