"""Structured Streaming jobs.

Functions named ``start_*`` start a long-running query that resumes from its checkpoint. Functions named
``stream_*`` run those queries over an archived log until all available data is processed, and return the result.
"""
