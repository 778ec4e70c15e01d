"""An intermediate log in the checkpoint directory that connects two stages of a service."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from apronlog.sources.folders import Folder, FolderTracker
from apronlog.sources.logs import append_segment, stream_log
from apronlog.streaming.runtime import Pace, start_stages


class StageBuffer:
    """Buffer between two stages: the upstream stage calls ``append`` and the downstream stage reads ``stream``."""

    def __init__(self, like: DataFrame, path: str):
        self._log = Folder(like.sparkSession, path).create()
        self.stream = stream_log(like.sparkSession, self._log.path, like.schema)
        self._made = FolderTracker(like.sparkSession)
        self._appended_at: dict[str, datetime] = {}
        self._reader: StreamingQuery | None = None

    def start(
        self,
        pace: Pace,
        start_upstream: Callable[[], StreamingQuery],
        start_downstream: Callable[[], StreamingQuery],
    ) -> list[StreamingQuery]:
        """Start both stages."""
        queries = start_stages(pace, start_upstream, start_downstream)
        self._reader = queries[-1]
        return queries

    def append(self, batch_df: DataFrame, label: str) -> None:
        """Append a batch to the buffer, exactly once per ``label``."""
        append_segment(batch_df, self._log.path, label, self._made)
        self._appended_at[(self._log / label).path] = datetime.now(timezone.utc)
        # A completed downstream batch has consumed every segment that existed when it started.
        if progress := self._reader and self._reader.lastProgress:
            batch_start = datetime.fromisoformat(
                progress["timestamp"].replace("Z", "+00:00")
            )
            self._made.outgrow(
                [
                    path
                    for path, appended_at in self._appended_at.items()
                    if appended_at < batch_start
                ]
            )
            self._appended_at = {
                path: appended_at
                for path, appended_at in self._appended_at.items()
                if appended_at >= batch_start
            }
