from pyspark.sql import functions as F

from retailstream.llm.boilerplate import remove_boilerplate
from retailstream.llm.queries import pages_without_boilerplate
from retailstream.llm.web import html_to_text
from tests.llm.corpus import assert_extra_columns_unchanged, table

PAGE_SCHEMA = "doc_id long, source string, text string"


def test_removes_line_only_from_sources_where_it_exceeds_frequency_threshold(spark):
    def build_page(index):
        return (
            f"own {index}"
            + "\nmenu" * (index < 5)
            + "\nat the ratio" * (index < 4)
            + "\nha" * 9 * (index == 9)
        )

    rows = [(n, "a", build_page(n)) for n in range(40)] + [
        (100 + n, "b", build_page(n)) for n in range(50)
    ]
    rows += [(200 + n, "tiny", build_page(n)) for n in range(2)]
    cleaned = (
        remove_boilerplate(table(spark, rows, PAGE_SCHEMA))
        .select("doc_id", "text", "n_dropped_lines")
        .collect()
    )
    assert sorted(cleaned) == [
        (n, text.replace("\nmenu", ""), 1) if n < 5 else (n, text, 0)
        for n, _, text in rows
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {number}" for number in range(100_000))
    texts = [
        None,
        "",
        "menu",
        "menu",
        "a\n\n menu\t\r\nb\n",
        f"{long_text}\nmenu\n" * 2,
    ]
    docs = table(spark, [(None, None, text) for text in texts], PAGE_SCHEMA)
    rows = remove_boilerplate(docs).collect()
    expected = [
        (None, 0),
        ("", 0),
        ("", 1),
        ("", 1),
        ("a\n\nb\n", 1),
        (f"{long_text}\n" * 2, 2),
    ]
    assert sorted(((row.text, row.n_dropped_lines) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert_extra_columns_unchanged(rows)
    assert remove_boilerplate(docs.limit(0)).collect() == []


def test_converts_html_blocks_to_lines(spark):
    html = '<head><script>var t="</p>";</script><!-- <p> --></head><p>1 < 2 <B>too</B></p>\n <li><a href="/">Home</a>'
    assert (
        spark.range(1).select(html_to_text(F.lit(html))).first()[0] == "1 < 2 too\nHome"
    )


def test_pages_are_grouped_by_host(spark, tmp_path):
    hosts = ["a.example", "A.example", "a.example", "b.example"]
    pages = [
        (n, f"https://{host}/{n}", f"<p>story {n}</p><footer>Imprint</footer>")
        for n, host in enumerate(hosts)
    ]
    table(spark, pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [(n, "a.example", f"story {n}", 1) for n in range(3)] + [
        (3, "b.example", "story 3\nImprint", 0)
    ]
    assert sorted(pages_without_boilerplate(spark, str(tmp_path)).collect()) == expected
