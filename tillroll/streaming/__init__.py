"""Structured Streaming jobs over landed lines and loader requests.

Every stream keeps its progress in a checkpoint folder, so a stopped and
restarted query resumes where it stopped: file sources record which files
each micro-batch read, file sinks record which batches they committed, and
``foreachBatch`` writers make each batch's output idempotent by keying it on
the batch id.
"""
