from retailstream.llm.__main__ import main
from tests.llm.corpus import table


def test_cli_runs_operator_and_saves_output(spark, tmp_path):
    # The password is a dummy test value.
    table(spark, [(1, "password = madeup1"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["document-secrets", str(tmp_path), "--save-to", str(tmp_path / "secrets")])
    output_df = spark.read.parquet(str(tmp_path / "secrets"))
    assert {row.doc_id: row.spans for row in output_df.collect()} == {
        1: "assign:0:18",
        2: "",
    }
