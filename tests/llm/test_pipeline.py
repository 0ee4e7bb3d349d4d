import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from retailstream.llm.frames import read_table, stored
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    replace_words,
    generate_text,
    table,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    tables = {
        "documents": table(
            spark,
            [(n, text, None, "a" if n and n % 2 else None, None) for n, text in texts],
            DOCUMENT_SCHEMA,
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(
            spark, [(1, generate_text(900, 12))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (
            n,
            (
                f"Accept cookies\n{generate_text(n, 150)}"
                if n < 20
                else generate_text(n, 150)
            ),
        )
        for n in range(40)
    ]
    clean += [(None, generate_text(41, 150)), (42, generate_text(42, 50_000))]
    low_quality = [
        (n, generate_text(n, 150).replace(" ", "### ")) for n in range(100, 120)
    ]
    duplicates = [
        clean[30],
        (200, generate_text(1, 150)),
        (201, replace_words(generate_text(31, 150), 70)),
    ]
    contaminated = [(300, f"{generate_text(300, 80)} {generate_text(900, 12)}")]
    blank = [(400, None), (401, "")]
    labels = [(n, 1) for n, _ in clean[:30]] + [(n, 0) for n, _ in low_quality[:15]]
    data_dir = write_corpus(
        spark, tmp_path, clean + low_quality + duplicates + contaminated + blank, labels
    )

    docs = read_table(spark, data_dir, "documents")
    expected_by_stage = [
        clean + duplicates + contaminated,
        clean + duplicates + contaminated,
        clean + contaminated,
        clean,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_docs, docs = docs, stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            str(n) for n, _ in expected
        )

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert sum(row.n_words for row in mixed_rows) == 1.5 * (41 * 150 + 50_000)
    assert all(
        "cookies" not in row.text and row.n_chars == len(row.text) for row in mixed_rows
    )
    assert_extra_columns_unchanged(mixed_rows)


def test_strips_low_frequency_boilerplate_but_preserves_duplicate_documents(spark):
    bodies = [generate_text(n, 12) for n in range(496)] + [generate_text(999, 12)] * 4
    rows = [
        (n, f"{body}\nAll rights reserved." if n < 5 else body, None, "a", None)
        for n, body in enumerate(bodies)
    ]
    stripped = corpus_pipeline.strip_boilerplate(
        spark, table(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert {row.doc_id: row.text for row in stripped.collect()} == dict(
        enumerate(bodies)
    )


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        spark, tmp_path, [(n, generate_text(n, 5)) for n in range(4)], []
    )
    output_dir = str(tmp_path / "out")
    stage_calls = []

    def make_stage(name, condition):
        def filter_docs(spark, docs, sf_dir):
            stage_calls.append(name)
            return docs.where(condition)

        return name, filter_docs

    doc_id = F.col("doc_id")
    first_stage = make_stage("first", doc_id > 0)
    failing_stage = make_stage("second", F.assert_true(doc_id < 3).isNull())
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", doc_id != 2)]
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ) == [1, 3]
    assert stage_calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "other", [], []), output_dir
        )
