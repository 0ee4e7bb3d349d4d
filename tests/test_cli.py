import pytest

from retailstream.catalog import discover_entry_points
from retailstream.cli import build_parser, main
from retailstream.plans import dashboard
from tests.feeds import at, write_feeds


def test_every_entry_point_is_a_command():
    parser = build_parser()
    jobs_requiring_table = ("take_over_consumer", "repair_order_wide")
    for name, job in discover_entry_points().items():
        path_args = ["feeds", "table"] if name in jobs_requiring_table else ["feeds"]
        assert parser.parse_args([name.replace("_", "-"), *path_args]).job is job
    assert "run-warehouse" in parser.format_help()


def test_report_command_accepts_parameters(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "hourly-comparison",
            messy_dir,
            "--day",
            "2025-03-19",
            "--metrics",
            "dau",
            "--save-to",
            output_path,
        ]
    )
    actual = spark.read.parquet(output_path).select(
        "metric", "hour_of_day", "yesterday"
    )
    expected = (
        dashboard.hourly_comparison(spark, messy_dir, "2025-03-18")
        .where("metric = 'dau'")
        .drop("yesterday")
    )
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_streaming_command_accepts_paths_and_options(spark, tmp_path, capsys):
    data_dir = write_feeds(tmp_path, base_province=[at(0, id=1, name="North")])
    path_args = [
        "--output",
        str(tmp_path / "output"),
        "--progress",
        str(tmp_path / "progress"),
    ]
    main(
        [
            "load-provinces",
            data_dir,
            *path_args,
            "--until",
            "caught_up",
            "--max-per-batch",
            "1",
        ]
    )
    assert "North" in capsys.readouterr().out
    assert (
        tmp_path / "progress" / "provinces" / "checkpoint" / "commits" / "0"
    ).exists()


def test_rejects_invalid_parameters(spark, messy_dir):
    with pytest.raises(ValueError, match="metrics"):
        dashboard.hourly_comparison(spark, messy_dir, metrics=["visits"])
    with pytest.raises(ValueError, match="page"):
        dashboard.sale_search_page(spark, messy_dir, page=0)


def test_keyword_search_is_literal_and_ignores_only_ascii_case(spark, messy_dir):
    def search_sku_names(keyword):
        return {
            row.sku_name
            for row in dashboard.sale_search_page(
                spark, messy_dir, keyword=keyword, page=1
            ).collect()
        }

    assert search_sku_names('"HI", \\ then\n') == {'say "hi", \\ then\nlamp\r\u2028'}
    assert search_sku_names("l.mp") == search_sku_names("LÄMP") == set()
