"""Cluster near-duplicate documents.

1. Sketch every text in one pass. Exact duplicates are linked to the lowest id, and only that text is processed further.
2. Bucket texts by sketch value. Texts that share too few shingles with all other candidates combined cannot match
   any of them and are pruned, which eliminates buckets caused by a common passage.
3. Align the texts in each bucket, emitting one edge per text rather than per pair. Large buckets are split into
   blocks, with the most representative text (the pivot) replicated to each, so a group of near duplicates of any
   size is clustered in linear work.
4. Compare texts still outside the pivot's cluster against all other blocks of their bucket, so no match within a
   bucket is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.llm.arrays import counts_to_offsets, chunks, to_list_array, run_starts
from retailstream.llm.frames import (
    Materializer,
    left_join_as_struct,
    unique_column_name,
    text_or_empty,
    working_tables,
)
from retailstream.llm.order_minhash import OrderMinHash, hash_occurrences
from retailstream.operators.components import connected_components
from retailstream.operators.joins import join_dimension
from retailstream.operators.versions import first_per_key, union_all

BLOCK_TEXTS = 400
SHINGLES_PER_TEXT = 1000
"""A text with more shingles than this counts as multiple texts when sizing blocks."""

SKETCH_SCHEMA = "id long, row long, digest binary, length long, sketches array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = BLOCK_TEXTS,
    into: str = "class_id",
) -> DataFrame:
    """Add the cluster id column ``into``: the lowest id among each document's transitive near duplicates.

    Ids must be integers. Texts are compared in full; those without words, including nulls, are duplicates of each other.
    Rows with the same id belong to the same cluster. Rows with a null id are not compared and get a null cluster id.
    """
    doc_id = F.col(id_column).cast("long")
    texts = docs.select(doc_id.alias("id"), text_or_empty(text).alias("text")).where(
        F.col("id").isNotNull()
    )
    with working_tables(docs.sparkSession) as materialize:
        roots = _find_cluster_roots(texts, method, block_texts, materialize)
    joined, struct_column = left_join_as_struct(docs, doc_id, roots, roots.count())
    return joined.withColumn(into, F.coalesce(F.col(struct_column).root, doc_id)).drop(
        struct_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, plus rows with a null id.

    Rows with the same id and text are deduplicated.
    """
    cluster_column = unique_column_name(docs, "_class")
    clustered = cluster_near_duplicates(
        docs, id_column=id_column, text=text, method=method, into=cluster_column
    )
    deduplicated = clustered.where(
        F.col(cluster_column).eqNullSafe(F.col(id_column))
    ).drop(cluster_column)
    ids_are_unique = (
        docs.groupBy(F.col(id_column).alias("id"))
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    )
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates([id_column, text])
    )


def _find_cluster_roots(
    texts: DataFrame, method: OrderMinHash, block_texts: int, materialize: Materializer
) -> DataFrame:
    """Map each non-root id (``node``) to the lowest id in its cluster (``root``)."""
    # Ids may not be unique, so use a hash of the whole row as the join key for texts.
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    sketched = materialize(
        texts.mapInArrow(partial(_sketch_batches, method), SKETCH_SCHEMA)
    )
    digest_roots = sketched.groupBy("digest").agg(F.min("id").alias("root"))
    exact_edges = join_dimension(sketched, digest_roots, "digest").select(
        F.col("id").alias("node"), "root"
    )

    deduplicated = first_per_key(sketched, "digest", order=["id", "row"])
    entries = deduplicated.select(
        "id", "row", "length", F.explode("sketches").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    )
    entries = materialize(join_dimension(entries, shared_buckets, "bucket"))
    texts = materialize(
        join_dimension(
            texts, entries.select("row").distinct(), "row", "left_semi", entries.count()
        ).distinct()
    )
    members = materialize(
        _with_block_counts(
            _prune_candidates(entries, texts, method, materialize), block_texts
        )
    )

    roots = connected_components(
        exact_edges.union(
            _find_duplicate_edges(_build_pivot_blocks(members), texts, method)
        )
    )
    multi_block_members = members.where(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return roots
    missed_edges = materialize(
        _find_duplicate_edges(
            _build_remaining_block_pairs(
                multi_block_members, roots, block_texts, materialize
            ),
            texts,
            method,
        )
    )
    return (
        roots
        if missed_edges.isEmpty()
        else connected_components(roots.union(missed_edges))
    )


def _prune_candidates(
    entries: DataFrame,
    texts: DataFrame,
    method: OrderMinHash,
    materialize: Materializer,
) -> DataFrame:
    """Keep entries with enough shared shingles to match a best-case candidate in their bucket."""
    shingle_owners = texts.mapInArrow(
        partial(_find_shingle_owners, method), "shingle long, row long"
    )
    single_chunk_shingles = (
        shingle_owners.groupBy("shingle")
        .agg(F.count("*").alias("chunks"), F.min("row").alias("row"))
        .where("chunks = 1")
    )
    unshared_counts = (
        single_chunk_shingles.dropna().groupBy("row").agg(F.count("*").alias("private"))
    )
    length = F.col("length")
    n_shared = F.col("length") - F.col("private")
    entries = entries.join(unshared_counts, "row", "left").fillna({"private": 0})
    entries = materialize(
        entries.where(n_shared >= (length + n_shared) * method.match_share)
    )
    bucket_minimums = entries.groupBy("bucket").agg(
        F.min("length").alias("shortest"), F.min("private").alias("least_private")
    )
    best_case_length = F.greatest("shortest", n_shared + F.col("least_private"))
    candidates = join_dimension(entries, bucket_minimums, "bucket").where(
        n_shared >= (length + best_case_length) * method.match_share
    )
    return candidates.select(
        "bucket", "id", "row", F.ceil(length / SHINGLES_PER_TEXT).alias("room")
    )


def _with_block_counts(entries: DataFrame, block_texts: int) -> DataFrame:
    """Add each bucket's number of ``blocks``, deduplicating single-block buckets with identical members."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.least(F.ceil(F.sum("room") / block_texts), F.count("*")).alias("blocks"),
        F.min("id").alias("first"),
        F.bit_xor("row").alias("roster"),
    )
    dedup_key = F.when(F.col("blocks") == 1, F.col("roster")).otherwise(F.col("bucket"))
    bucket_groups = buckets.where(F.col("texts") > 1).groupBy(
        "texts", "blocks", "first", dedup_key
    )
    return join_dimension(
        entries,
        bucket_groups.agg(F.min("bucket").alias("bucket")).select(
            "bucket", "texts", "blocks"
        ),
        "bucket",
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select each bucket's pivot: the text whose buckets have the largest combined size."""
    bucket_size_totals = members.groupBy("row").agg(F.sum("texts").alias("company"))
    pivot = F.max(F.struct("company", "id", "row")).alias("best")
    return (
        members.join(bucket_size_totals, "row")
        .groupBy("bucket", "blocks")
        .agg(pivot)
        .select("bucket", "blocks", "best.*")
    )


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("row", "bucket"), F.col(block_count_column))


def _build_pivot_blocks(members: DataFrame) -> DataFrame:
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pivots = _select_pivots(members.where(F.col("blocks") > 1)).withColumn(
        "block", block_ids
    )
    assignments = union_all(
        [members.withColumn("block", _assign_block("blocks")), pivots]
    )
    return assignments.select(
        "id",
        "row",
        F.col("id").alias("class"),
        F.xxhash64("bucket", "block").alias("meeting"),
    )


def _build_remaining_block_pairs(
    members: DataFrame, roots: DataFrame, block_texts: int, materialize: Materializer
) -> DataFrame:
    """Pair blocks so that every text outside the pivot's cluster is compared with the rest of its bucket."""

    def with_cluster_id(df: DataFrame) -> DataFrame:
        joined = join_dimension(df, roots.withColumnRenamed("node", "id"), "id", "left")
        return joined.withColumn("class", F.coalesce("root", "id"))

    pivot_clusters = with_cluster_id(_select_pivots(members)).select(
        "bucket", F.col("class").alias("main")
    )
    members = materialize(
        join_dimension(with_cluster_id(members), pivot_clusters, "bucket")
    )
    outside_pivot_cluster = F.col("class") != F.col("main")
    block_counts = members.groupBy("bucket").agg(
        *(
            F.least(
                F.ceil(F.sum(F.col("room") * condition.cast("int")) / block_texts),
                F.count_if(condition),
            ).alias(name)
            for name, condition in (
                ("outer", outside_pivot_cluster),
                ("inner", ~outside_pivot_cluster),
            )
        )
    )
    block = F.when(outside_pivot_cluster, _assign_block("outer")).otherwise(
        F.col("outer") + _assign_block("inner")
    )
    n_paired_blocks = F.when(
        outside_pivot_cluster, F.col("outer") + F.col("inner")
    ).otherwise(F.col("outer"))
    assignments = join_dimension(
        members, block_counts.where(F.col("outer") > 0), "bucket"
    ).withColumn("block", block)
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    pair_key = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.select("id", "row", "class", pair_key.alias("meeting"))


def _find_duplicate_edges(
    comparison_groups: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges between clusters that match within each comparison group (the ``meeting`` column)."""
    partitioned = (
        join_dimension(comparison_groups, texts, ["id", "row"])
        .select("meeting", "class", "text")
        .repartition("meeting")
    )
    return partitioned.sortWithinPartitions("meeting").mapInArrow(
        partial(_generate_edge_batches, method), "node long, root long"
    )


def _shingle_batches(
    method: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            yield batch[chunk], *method.shingle(batch["text"][chunk])


def _sketch_batches(
    method: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, shingles, counts in _shingle_batches(method, batches):
        digests = [
            xxhash.xxh3_128_digest(sequence)
            for sequence in np.split(shingles, counts_to_offsets(counts)[1:-1])
        ]
        sketches = to_list_array(
            method.sketch(shingles, counts).ravel(),
            np.arange(len(rows) + 1) * method.sketches,
        )
        sketch_columns = {"digest": digests, "length": counts, "sketches": sketches}
        yield pa.record_batch({"id": rows["id"], "row": rows["row"], **sketch_columns})


def _find_shingle_owners(
    method: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct shingles with the ``row`` that contains them, or null if several texts do."""
    for rows, shingles, counts in _shingle_batches(method, batches):
        occurrence_hashes = hash_occurrences(shingles, counts).view(np.int64)
        order = np.argsort(occurrence_hashes)
        is_first, is_last = np.empty((2, len(order)), bool)
        is_first[order] = is_run_start = run_starts(occurrence_hashes[order])
        is_last[order] = np.roll(is_run_start, -1)
        row_keys = np.repeat(rows["row"].to_numpy(), counts)[is_first]
        yield pa.record_batch(
            {
                "shingle": occurrence_hashes[is_first],
                "row": pa.array(row_keys, mask=~is_last[is_first]),
            }
        )


def _generate_edge_batches(
    method: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_texts() -> Iterator[tuple]:
        for rows, shingles, counts in _shingle_batches(method, batches):
            sequences = np.split(shingles, counts_to_offsets(counts)[1:-1])
            yield from zip(
                rows["meeting"].to_numpy(), rows["class"].to_numpy(), sequences
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, group in groupby(iter_shingled_texts(), key=lambda text: text[0]):
            _, cluster_ids, sequences = zip(*group)
            merged_ids = method.merge_classes(sequences, np.array(cluster_ids))
            yield from {
                (node, root)
                for node, root in zip(cluster_ids, merged_ids)
                if node != root
            }

    for edges in batched(iter_edges(), 10_000):
        nodes, roots = np.array(edges).T
        yield pa.record_batch({"node": nodes, "root": roots})
