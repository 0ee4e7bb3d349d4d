"""Check each streaming job against its expected SQL, using batched input, two restarts and a replayed batch."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from retailstream.catalog import discover_entry_points
from retailstream.expected import load_expected_sql, has_expected_sql
from retailstream.schemas import DIMENSIONS
from retailstream.streaming.job import RUN_TO_END, StreamOptions
from tests import messy_shop
from tests.compare import assert_matches_sql
from tests.feeds import CAUGHT_UP, drop_last_commits, write_feeds

JOBS = {
    name: job
    for name, job in discover_entry_points("streaming").items()
    if has_expected_sql(job)
}

# These jobs enrich facts from a snapshot of the dimensions at the start of a run, and never update a published fact.
DIMENSION_DEPENDENT_JOBS = (
    "enrich_order_headers",
    "enrich_order_lines",
    "keep_trademark_leaderboard",
    "backfill_trademark_amounts",
)

# Batch boundaries as fractions of each feed. Orders lag the other feeds at first, then lead them.
CUTS = (0, 0.45, 0.62, 1)
ORDER_CUTS = (0, 0.38, 0.7, 1)


def make_delivery(
    batch_index: int, preloaded_feeds: tuple[str, ...]
) -> dict[str, list[dict]]:
    batch = {}
    for name, rows in messy_shop.tables().items():
        bounds = (
            (0, 1, 1, 1)
            if name in preloaded_feeds
            else ORDER_CUTS if name == "order_info" else CUTS
        )
        batch[name] = rows[
            round(len(rows) * bounds[batch_index]) : round(
                len(rows) * bounds[batch_index + 1]
            )
        ][::-1]
    return batch


def run_with_interruptions(spark: SparkSession, name: str, folder: Path) -> DataFrame:
    preloaded_feeds = (
        "user_status",
        *(DIMENSIONS if name in DIMENSION_DEPENDENT_JOBS else ()),
    )

    def write_batch_and_run(batch_index: int, options: StreamOptions) -> DataFrame:
        data_dir = write_feeds(
            folder / "feeds", **make_delivery(batch_index, preloaded_feeds)
        )
        return JOBS[name](
            spark, data_dir, str(folder / "output"), str(folder / "progress"), options
        )

    write_batch_and_run(0, CAUGHT_UP)
    write_batch_and_run(1, CAUGHT_UP)
    drop_last_commits(folder / "progress")
    return write_batch_and_run(2, RUN_TO_END)


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Yield each selected job's folder and future. Jobs run concurrently because tiny batches leave most cores idle."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    folders = {name: tmp_path_factory.mktemp(name) for name in selected_jobs}
    pool = ThreadPoolExecutor(4)
    yield {
        name: (folder, pool.submit(run_with_interruptions, spark, name, folder))
        for name, folder in folders.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_across_batches_restarts_and_replays(runs, name):
    folder, future = runs[name]
    assert_matches_sql(future.result(), folder / "feeds", load_expected_sql(JOBS[name]))
