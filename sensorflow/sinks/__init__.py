"""Outputs: files, upsert targets (relational table, key-value hashes),
search documents and message topics.

Each output is split in two: a DataFrame function that computes exactly the
rows or the resulting state (tested), and a thin writer that ships those rows
to the external system.  Writers reduce each micro-batch to one row per key
before writing, so parallel writers never race on a key, and take endpoints
and clients as parameters.
"""
