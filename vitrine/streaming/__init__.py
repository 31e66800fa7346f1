"""Structured Streaming versions of the loads.

Every job reads a folder of arriving parquet files as a stream and applies
each micro-batch with ``foreachBatch`` to partitioned targets, using the same
sinks as the batch loads. Progress lives in the stream's checkpoint folder, so
a stopped job resumes where it left off; each micro-batch is written so that
replaying it (after a failure between the write and the commit of the
progress) changes nothing.
"""
