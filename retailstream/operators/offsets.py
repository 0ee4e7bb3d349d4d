"""Track consumer offsets as rows keyed by consumer group, topic and partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.operators.joins import join_dimension

OFFSET_KEY = ["group_id", "topic", "partition_id"]


def compute_offset_ranges(messages: DataFrame, group_id: str) -> DataFrame:
    """Compute the offset range of ``messages`` per partition; ``partition_offset`` is the next offset to read."""
    return messages.groupBy(
        F.lit(group_id).alias("group_id"), "topic", "partition_id"
    ).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("partition_offset"),
        F.count("*").alias("messages"),
    )


def merge_offset_ranges() -> list[Column]:
    """Return aggregate expressions that merge a partition's consecutive ranges without rewinding its offset."""
    return [
        F.min("first_offset").alias("first_offset"),
        F.max("partition_offset").alias("partition_offset"),
        F.sum("messages").alias("messages"),
    ]


def filter_unconsumed(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep each partition's messages at or after its committed offset, or all of them if it has no offset."""
    committed_offsets = offsets.select("topic", "partition_id", "partition_offset")
    joined = join_dimension(
        messages, committed_offsets, ["topic", "partition_id"], "left"
    )
    return joined.where(
        F.col("offset") >= F.coalesce("partition_offset", "offset")
    ).select(*messages.columns)
