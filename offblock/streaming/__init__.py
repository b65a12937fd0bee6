"""Streaming jobs that update tables incrementally with exactly-once semantics.

By default, a job processes all available data and stops. When restarted with the same root, it resumes
from its checkpoint. Set `every` to a trigger interval, such as `"5 minutes"`, to keep it running.
"""
