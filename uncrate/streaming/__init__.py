"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

None of them sets a watermark, so late data is never dropped. State therefore grows without bound, by a few bytes per
key, so run them with the RocksDB state store, as ``uncrate.session`` does.
"""
