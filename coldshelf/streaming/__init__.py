"""Structured Streaming versions of the batch jobs.

None of them sets a watermark, because it would drop exactly the old rows that a retention job needs to find.
"""
