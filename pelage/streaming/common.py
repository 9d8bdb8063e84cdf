"""Where a stream keeps its progress and its output, and how it is run."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pelage.session import work_dir


def stream_dirs(spark: SparkSession, name: str, source: str, settings: bytes = b"") -> tuple[str, str]:
    """(checkpoint, output) folders of a stream over ``source`` in the shared
    work folder. The same job over the same source resumes where it stopped; with other
    ``settings`` it starts afresh."""
    tag = hashlib.sha1(source.encode("utf-8") + settings).hexdigest()[:12]
    base = work_dir(spark, "streams", f"{name}-v4-{tag}")
    return f"{base}/_checkpoint", f"{base}/table"


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop (a batch-style run of the
    stream that keeps its progress for the next run)."""
    query = (writer.option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
