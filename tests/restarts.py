"""Test helper that forces a streaming query to replay a micro-batch."""

from pathlib import Path

from motewatch.streaming.runner import await_all


def run_with_batch_replay(start_query, checkpoint):
    """Run a streaming query, then replay its last micro-batch to simulate a crash before commit."""
    await_all(start_query())
    commits = Path(checkpoint.path, "commits").glob("[0-9]*")
    max(commits, key=lambda commit: int(commit.name)).unlink()
    await_all(start_query())
