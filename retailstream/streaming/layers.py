"""Orchestration of dependent streaming jobs. A layer is a list of jobs that read the output of upstream layers."""

import logging
import time
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime

from retailstream.parallel import background
from retailstream.streaming.job import StreamJob
from retailstream.streaming.pairing import StreamJoinJob
from retailstream.streaming.waiting import BufferedStreamJob

log = logging.getLogger(__name__)

CATCH_UP_BATCH_SECONDS = 0.25
POLL_SECONDS = 0.05
MAX_RESTARTS = 3


def run_layers(*layers: Sequence[StreamJob]) -> None:
    """Run the layers sequentially, or concurrently if the jobs are configured to run until stopped."""
    context = layers[0][0].context
    if context.options.until == "stopped":
        run_concurrently(*layers)
        return
    for layer in layers:
        with background(context.spark) as submit:
            for job in layer:
                submit(job.run)


def run_concurrently(*layers: Sequence[StreamJob]) -> None:
    """Run all jobs concurrently until the stop condition in their options is met.

    In a catch-up run, a join starts only after its upstream jobs have published their backlog. Otherwise it would
    sort and buffer all of whichever side arrives first, then sort it again when the other side arrives.
    """
    jobs = [job for layer in layers for job in layer]
    options = jobs[0].context.options
    interval = (
        options.batch_seconds if options.until == "stopped" else CATCH_UP_BATCH_SECONDS
    )
    deferred_joins = [
        job
        for job in jobs
        if isinstance(job, StreamJoinJob) and options.until != "stopped"
    ]
    try:
        for job in jobs:
            # Make idle jobs report progress on every trigger, since await_next_batch polls for it.
            job.settings["spark.sql.streaming.noDataProgressEventInterval"] = "1ms"
            if job not in deferred_joins:
                job.start(interval)
        if options.until == "stopped":
            _restart_failed_jobs(jobs, interval)
            return
        for job in jobs:
            if job in deferred_joins:
                job.start(interval)
            _await_idle(job)
            if options.until == "end" and isinstance(job, BufferedStreamJob):
                job.flush()
                _await_idle(job)
    finally:
        for job in reversed(jobs):
            job.stop()


def await_next_batch(job: StreamJob) -> None:
    """Block until a running job completes a batch that started after this call."""
    called_at = datetime.now(UTC)
    while job.query and job.query.isActive:
        progress = job.query.lastProgress
        if progress and datetime.fromisoformat(progress.timestamp) > called_at:
            return
        time.sleep(POLL_SECONDS)
    if job.query and (error := job.query.exception()):
        raise error


def _await_idle(job: StreamJob) -> None:
    await_next_batch(job)
    job.query.processAllAvailable()


def _restart_failed_jobs(jobs: Sequence[StreamJob], interval: float) -> None:
    """Restart failed jobs until one stops cleanly or exceeds ``MAX_RESTARTS`` without making progress."""
    failure_counts: Counter[str] = Counter()
    while True:
        time.sleep(interval)
        for job in (job for job in jobs if not job.query.isActive):
            error = job.query.exception()
            if error is None:
                return
            failure_counts[job.name] = (
                1 if job.query.lastProgress else failure_counts[job.name] + 1
            )
            if failure_counts[job.name] > MAX_RESTARTS:
                raise error
            log.warning("restarting %s after: %s", job.name, error)
            job.start(interval)
