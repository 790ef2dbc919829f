"""shopstream: commerce event pipelines on Spark DataFrames.

Batch tables and Structured Streaming share one set of DataFrame operators:
order masking and routing, fraud flags, promotion rewriting, feedback word
counts, running ratings, inventory totals over event-time windows, changeable
votes, customer preference maps, order-payment interval joins, tier offers
and the ingest normalisation of raw API requests.
"""

__all__ = ["session"]
