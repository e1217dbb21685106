"""Streaming entry points. Each can be restarted at any point without data loss or duplicates.

Late events are never dropped, so no job sets a watermark. Results are stored in
:class:`cowatch.sources.store.TableStore` tables, into which each micro-batch merges its changes.
"""
