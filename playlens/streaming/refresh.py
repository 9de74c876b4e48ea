"""Incremental refresh of the processed table from newly landed files.

The daily rebuild rereads the whole raw zone. The incremental refresh instead
streams landed lines (one landing file per key) through the same rules: each
micro-batch validates its lines, quarantines the invalid ones, enriches the
valid records and appends them to the processed table.

The stream's checkpoint records which files were consumed. A batch that runs again
after a crash replaces what its earlier attempt appended. So a stop and restart
neither skips nor repeats a file, and the table equals a full rebuild over the history
plus every consumed file. Small files that batches leave are merged every so often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlens.operators import landed
from playlens.operators.enrich import REPORT_AS_OF, enrich
from playlens.schemas import RAW_COLUMNS
from playlens.sources.versions import VersionedTable
from playlens.streaming.batches import run_available, write_batch


class LandedFilesRefresh:
    """``foreachBatch`` step: load, quarantine, enrich and append one batch of landed lines."""

    def __init__(self, table: str, quarantine: str, as_of=REPORT_AS_OF, compact_every: int = 20):
        self.table, self.quarantine, self.as_of, self.compact_every = table, quarantine, as_of, compact_every

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        table, step = VersionedTable(lines.sparkSession, self.table), f"batch-{batch_id}"
        # Earlier batches are done for good. This one must stay apart: if it runs again, its rows are replaced.
        if batch_id and batch_id % self.compact_every == 0 and not table.holds(step):
            table.compact()
        lines = landed.classify_lines(lines.select("object_key", "line_no", "line")).persist()
        try:
            write_batch(landed.quarantine_lines(lines), self.quarantine, batch_id)
            table.append(enrich(landed.load_lines(lines).select(*RAW_COLUMNS), self.as_of), step)
        finally:
            lines.unpersist()


def refresh_incremental(lines: DataFrame, table: str, quarantine: str, checkpoint: str, as_of=REPORT_AS_OF,
                        compact_every: int = 20):
    """Consume every landed file ``lines`` (a streaming DataFrame of
    ``object_key, line_no, line``) has available, resuming from ``checkpoint``.
    ``table`` is the root of a ``VersionedTable``."""
    step = LandedFilesRefresh(table, quarantine, as_of, compact_every)
    return run_available(lines.writeStream.foreachBatch(lambda df, i: step(df, i)), checkpoint)
