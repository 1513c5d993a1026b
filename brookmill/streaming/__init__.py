"""Structured Streaming jobs.

Given a trigger `interval` such as `"4 seconds"`, a job runs until stopped. Without one, it processes all available
data and terminates. In both cases it returns the running query and resumes from its checkpoint.
"""
