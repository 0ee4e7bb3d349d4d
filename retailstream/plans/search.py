"""Dashboard sales search, served from the stored sale details table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import REPORT_DAY
from retailstream.functions.users import age_band
from retailstream.operators import panels
from retailstream.plans.dashboard import DEFAULT_KEYWORD
from retailstream.plans.orders import SALE_DETAIL_SCHEMA, build_sale_details
from retailstream.storage import resolve_folder


class SaleSearch:
    """Searches one daily partition of the table written by ``build_sale_details`` by SKU catalogue name."""

    def __init__(self, spark: SparkSession, table: str, day: str, keyword: str):
        details_df = (
            spark.read.schema(SALE_DETAIL_SCHEMA)
            .parquet(table)
            .where(F.col("dt") == day)
        )
        self._found = details_df.where(
            F.col("sku_name").rlike(f"(?i){re.escape(keyword)}")
        )

    def page(self, page: int, size: int) -> DataFrame:
        return panels.paginate_search_results(self._found.drop("dt"), page, size)

    def buyer_shares(self) -> DataFrame:
        """Return the buyers' gender and age distribution, using their age on the sale date."""
        return panels.buyer_shares(self._with_buyer_traits("user_id").distinct())

    def screen(self, size: int, page: int | None = None) -> DataFrame:
        """Return one or all result pages, with the match count and the shares of each buyer's gender and age bands."""
        sale_columns = [
            "user_id",
            "sku_id",
            "sku_name",
            "sku_category3_name",
            "sku_num",
            "order_count",
            "order_amount",
        ]
        view_df = panels.build_search_view(
            self._with_buyer_traits(*sale_columns), size, page
        )
        return view_df.select(
            "row_no",
            "page",
            *sale_columns,
            "total",
            "gender_band",
            "gender_share",
            "age_band",
            "age_share",
        )

    def _with_buyer_traits(self, *columns: str) -> DataFrame:
        demographic_columns = (
            F.col("user_gender").alias("gender"),
            age_band(F.col("user_age")).alias("age_group"),
        )
        return self._found.select(*columns, *demographic_columns)


def stored_search_screen(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    day: str = REPORT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    size: int = 10,
    page: int | None = None,
) -> DataFrame:
    """Return a day's matching sales, the match count and the buyer shares from the sale details ``table``.

    Builds the table if missing. An empty ``keyword`` matches every non-null SKU name. Omit ``page`` to get all pages.
    """
    return SaleSearch(
        spark, _ensure_sale_details_table(spark, data_dir, table), day, keyword
    ).screen(size, page)


def stored_search_page(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    day: str = REPORT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """Return one page of a day's sales of matching SKUs from the sale details ``table``, building it if missing."""
    return SaleSearch(
        spark, _ensure_sale_details_table(spark, data_dir, table), day, keyword
    ).page(page, size)


def stored_buyer_shares(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    day: str = REPORT_DAY,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Return buyer gender and age shares for a search of the sale details ``table``, building it if missing."""
    return SaleSearch(
        spark, _ensure_sale_details_table(spark, data_dir, table), day, keyword
    ).buyer_shares()


def _ensure_sale_details_table(
    spark: SparkSession, data_dir: str, table: str | None
) -> str:
    folder = resolve_folder(spark, table, "sale_details")
    if not folder.names():
        build_sale_details(spark, data_dir, folder.path)
    return folder.path
