"""Persist each request's result from the task that sent it, to avoid paying for the request twice.

Spark commits task output only when the whole job finishes. Each result is therefore also written to a small file
in a shared directory, where a retried task or a rerun after a crash can recover it.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from urllib.parse import quote

from pyarrow import fs


class RequestJournal:
    """A directory with one JSON Lines file per request and one line per attempt.

    ``folder`` must be a full URI on a file system that PyArrow supports: local or mounted, HDFS, S3, GCS or Azure.
    """

    def __init__(self, folder: str) -> None:
        uri = re.sub("^s3a:", "s3:", quote(folder, safe=":/@"))
        self._file_system, self._folder = fs.FileSystem.from_uri(uri)

    def save(self, batch_id: int, attempts: list[dict]) -> None:
        """Write a request's attempts to its journal file."""
        with self._file_system.open_output_stream(self._path(batch_id)) as stream:
            stream.write(
                "".join(
                    json.dumps(attempt, default=datetime.isoformat) + "\n"
                    for attempt in attempts
                ).encode()
            )

    def load(self, batch_id: int) -> list[dict]:
        """Return a request's saved attempts, or an empty list if the file is missing or truncated."""
        try:
            with self._file_system.open_input_stream(self._path(batch_id)) as stream:
                attempts = [json.loads(line) for line in stream.read().splitlines()]
        except (FileNotFoundError, ValueError):
            return []
        return [
            attempt | {"replied_at": datetime.fromisoformat(attempt["replied_at"])}
            for attempt in attempts
        ]

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id}.json"
