"""DataFrame-to-DataFrame operators: change decoding and replica merges,
the change log, reconciliation, constraint checks, surrogate keys, the star
schema and its revenue reports. They build plans; the exceptions are
``replica.commit_changes`` (commits a table version) and ``keys.assign_ids``
(checkpoints the ordered rows)."""
