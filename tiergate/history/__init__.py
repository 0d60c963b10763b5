"""Load history of append-only tables: time travel, bad load detection and maintenance.

A load is the set of rows with the same load timestamp, and version n of a table contains its first n + 1 loads.
History is stored in the rows themselves, so it survives compaction. Overwritten tables have no history.
"""
