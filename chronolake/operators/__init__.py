"""Change-log and history operators: snapshots, type 2 merges, backfill, quality rules."""
