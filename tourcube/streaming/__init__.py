"""Structured Streaming versions of cleaning and of the accommodation mart.

Both read extract files as they arrive in a folder and keep their progress in
a checkpoint, so a stopped job restarts where it left off. Each batch has a folder
of its own, which makes each row count exactly once.
"""
