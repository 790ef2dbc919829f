"""Structured Streaming forms of the pipelines.

Every job reads a streaming DataFrame, keeps its state in the checkpoint
folder, and writes each micro-batch through ``foreachBatch`` into a folder
named by the batch id.  A batch that is replayed after a failure overwrites
its own folder, so outputs are exactly-once even though the file commit of
several outputs is not one transaction.
"""
