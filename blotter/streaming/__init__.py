"""Structured Streaming versions of the feed and report jobs.

Every stream keeps its offsets and operator state in a checkpoint folder,
so a stopped job resumes where it stopped.  Micro-batches reach storage
through ``foreachBatch`` writers that replace exactly the partition of
their batch id: a batch replayed after a failure rewrites the same rows,
so nothing is applied twice and no other batch's rows are touched.
"""
