"""regshift: migrate, clean and reconcile a registry of people, devices and MAC
addresses with Spark DataFrames.

Sub-packages:

- ``sources``: table snapshots, allow-list files, JDBC, delimited text and the
  target store.
- ``functions``: column expressions (canonical RUT and MAC, label rules,
  report lines).
- ``operators``: DataFrame-to-DataFrame steps (feed reconciliation, dimension
  crosswalks, user and device loads, clean-up, statistics, skew-aware joins,
  dense keys, identity clusters).
- ``plans``: runnable jobs over a snapshot folder, and the whole migration.
- ``streaming``: allow-list and registration checks as Structured Streaming.
"""
