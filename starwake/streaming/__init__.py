"""Structured Streaming versions of the batch jobs.

Each function returns a configured ``DataStreamWriter``. Call ``start()`` on it to run indefinitely, or pass it to
``feeds.run_available_now`` to process all available data and stop.
"""
