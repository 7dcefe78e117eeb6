"""Fault injection helpers for simulating job crashes."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tillstream.streaming.jobs import StreamJob, run_available_now


class PowerCut(Exception):
    """Raised to simulate a process crash."""


def cut_power(*_args, **_kwargs):
    raise PowerCut


def crash_before_commit(job: StreamJob) -> None:
    """Crash a job after it writes its next micro-batch but before the checkpoint commit."""

    def write_and_crash(batch_df, batch):
        job.write(batch_df, batch)
        cut_power()

    with pytest.raises(StreamingQueryException, match="PowerCut"):
        run_available_now(replace(job, write=write_and_crash))
