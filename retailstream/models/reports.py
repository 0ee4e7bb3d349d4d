"""Model evaluation reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstream.storage import cached, resolve_folder

log = logging.getLogger(__name__)


def write_report(metrics: DataFrame, model_name: str, location: str | None) -> None:
    """Log a small ``metrics`` DataFrame and append it as JSON to ``location``, or to a new work folder."""
    folder = resolve_folder(metrics.sparkSession, location, f"{model_name}_report")
    with cached(metrics.withColumn("model", F.lit(model_name))) as metrics:
        metrics.withColumn("reported_at", F.current_timestamp()).write.mode(
            "append"
        ).json(folder.path)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s, written to %s",
                [row.asDict() for row in metrics.collect()],
                folder.path,
            )
