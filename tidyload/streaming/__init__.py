"""Restartable Structured Streaming runs of the batch jobs.

Each run reads files as they land, handles every micro-batch inside
``foreachBatch`` with the same operators as the batch jobs, and records its
progress in a checkpoint location, so a restart reads only files it has not
yet read.  Every write a micro-batch makes is named by its batch id: a
micro-batch delivered again after a crash overwrites its own output.
"""
