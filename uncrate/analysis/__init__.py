"""DataFrame transformations for analyzing header tables, file listings, archives and transactions.

A *header table* (``catalog``) has the columns ``rowid``, ``path``, ``meta``, ``collection`` and ``ingested_at``.
Unless documented otherwise, functions that read tags exclude rows whose ``meta`` is not a single, strictly valid
JSON object, and strings are compared as stored, without normalization.
"""
