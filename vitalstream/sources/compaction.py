"""Compaction of an append-only table's many small loads into one part per partition.

A manifest of the load names is written first, then a new version of the compacted table is published atomically.
From then on, readers get those loads' rows from the compacted table and writers treat the loads as committed. A crash
at any point therefore neither loses nor duplicates rows, and a consumer can keep appending during compaction.
"""

from collections.abc import Sequence

from vitalstream.sources.outputs import AppendTable


def compact_loads(table: AppendTable, loads: Sequence[str]) -> None:
    """Compact ``loads`` of a partitioned table, first completing any interrupted compaction."""
    while pending_loads := sorted(set(loads) & set(table.loads())):
        version = max(table.parts.versions(), default=-1) + 1
        manifest = table.replaced_list(version)
        if not manifest.exists():
            manifest.write_lines(pending_loads)
        table.parts.merge(
            table.read_with_source(manifest.read_lines()), lambda df: df, version
        )


def get_expired_loads(table: AppendTable) -> list[str]:
    """Return the loads that have been compacted but whose directories still exist."""
    return sorted(set(table.folder.values_of("load")) - set(table.loads()))
