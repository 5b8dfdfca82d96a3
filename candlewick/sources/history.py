"""An SCD Type 2 table that stores open and closed versions in separate partitions."""

from __future__ import annotations

import datetime as dt

from candlewick.sources.table import Table, partition_id_expr


class HistoryTable(Table):
    """A table that partitions open versions as usual and closed versions by their ``valid_to`` date.

    Incoming versions are open, so a merge rewrites only open versions and appends the ones it closes. Partitions
    of closed versions have negative IDs.
    """

    def partition_formula(self) -> str:
        return f"if(valid_to IS NULL, {super().partition_formula()}, -{partition_id_expr('valid_to', 'day')})"

    def closed_after(self, cutoff_date: dt.date) -> list[int]:
        """Return the IDs of the partitions containing versions closed after ``cutoff_date``."""
        return [
            partition
            for partition in self.partitions()
            if -partition > int(f"{cutoff_date:%Y%m%d}")
        ]
