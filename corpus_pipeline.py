"""Build a training mix from raw documents: filter by quality, remove boilerplate, deduplicate, decontaminate, mix.

Each stage consumes the full output of the previous one. Columns that a stage does not read pass through regardless
of their names, and empty input produces empty output.
"""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.llm.boilerplate import remove_boilerplate
from retailstream.llm.decontamination import find_contamination
from retailstream.llm.frames import read_table, unique_column_name, load_or_compute
from retailstream.llm.mixing import build_cyclic_weights, plan_mixture
from retailstream.llm.near_duplicates import drop_near_duplicates
from retailstream.llm.quality import score_quality, train_quality_model
from retailstream.llm.queries import SOURCE_WEIGHTS
from retailstream.storage import resolve_folder

BOILERPLATE_MAX_RATIO = 0.002
"""Set low because a source spans many sites, so any one footer or licence notice is on a small share of its pages."""

BOILERPLATE_MIN_PAGES = 5
"""In a small source, the ratio alone would flag the text of a document with a few duplicates as boilerplate."""


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a model trained on ``sf_dir``, including null and empty texts."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    quality_col = unique_column_name(docs, "_verdict")
    return (
        score_quality(docs, model, into=quality_col)
        .where(F.col(quality_col).kept)
        .drop(quality_col)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, grouping null sources together. Preserve all rows and null texts."""
    count_col = unique_column_name(docs, "_dropped")
    cleaned = remove_boilerplate(
        docs,
        max_ratio=BOILERPLATE_MAX_RATIO,
        min_pages=BOILERPLATE_MIN_PAGES,
        into=count_col,
    )
    return _update_char_count(cleaned.drop(count_col))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row with the lowest id. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains a benchmark item. Null and empty texts are kept."""
    matches_col = unique_column_name(docs, "_leaks")
    annotated = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), into=matches_col
    )
    return annotated.where(F.size(matches_col) == 0).drop(matches_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and ``epoch`` in the mix, with ``n_words`` and ``draw``. Drop texts with no words."""
    return _update_char_count(
        plan_mixture(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)).rows()
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to ``output/<stage>``.

    A rerun with the same ``output`` resumes after the last completed stage, so the input must not change between
    runs. If ``output`` is omitted, a new folder under the shared folder is used.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = resolve_folder(spark, output, "corpus")
    input_path_hash = sha256(str(sf_dir).rstrip("/").encode()).hexdigest()
    if (folder / "_input").remember(input_path_hash) != input_path_hash:
        raise ValueError(
            f"{folder.path} holds the stages of another input than {sf_dir}"
        )
    for name, stage in STAGES:
        docs = load_or_compute(partial(stage, spark, docs, sf_dir), folder, name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
