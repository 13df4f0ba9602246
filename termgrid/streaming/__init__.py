"""Structured Streaming jobs that incrementally update stored tables as new lines arrive.

These jobs accept arbitrarily late data, so none of them sets a watermark. By default each processes
the available data and returns; given a ``poll`` interval such as ``"1 minute"`` it keeps running.
Restarted with the same ``output`` folder, a job resumes from its checkpoint with exactly-once
semantics: each micro-batch is one delivery, and a keyed table commits each delivery only once.
"""
