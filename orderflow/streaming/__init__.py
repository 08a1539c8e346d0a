"""Triggered streaming flows: each starts a query that processes new data, updates its tables and stops.

Every flow function returns the started ``StreamingQuery``; wait for it with ``awaitTermination``.
Calling a flow again with the same checkpoint resumes where the previous run finished or failed.
"""
