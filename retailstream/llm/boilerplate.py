"""Removal of boilerplate lines repeated across a site's pages, such as menus, banners and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.llm.frames import left_join_as_struct, let, row_key, stored
from retailstream.operators.joins import join_dimension


def remove_boilerplate(
    pages: DataFrame,
    *,
    id_column: str = "doc_id",
    site: str = "source",
    text: str = "text",
    max_ratio: float = 0.1,
    min_pages: int = 3,
    into: str = "n_dropped_lines",
) -> DataFrame:
    """Remove lines from ``text`` that occur on more than ``max_ratio`` of their site's pages; count them in ``into``.

    A line must also occur on at least ``min_pages`` pages, so that small sites don't lose all their content. Text
    is split on line feeds, and lines are compared after replacing tabs and carriage returns with spaces and trimming.
    Blank lines are kept. A line repeated within a page counts once toward these thresholds.

    Every row counts as a page and is kept, even if it is a duplicate, has a null id or ends up empty. Null sites are
    grouped together, and null text stays null. Counting shuffles line hashes, not text, and never collects a site.
    """
    join_key = row_key(id_column, site, text)
    line_hashes = F.transform(F.split(text, "\n"), _hash_line)
    hashed = stored(
        pages.select(
            join_key.alias("key"),
            F.xxhash64(site).alias("site"),
            line_hashes.alias("lines"),
        )
    )

    page_counts = hashed.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_occurrences = hashed.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    frequent = (
        line_occurrences.groupBy("site", "line")
        .count()
        .where(F.col("count") >= min_pages)
    )
    over_ratio = join_dimension(frequent, page_counts, "site").where(
        F.col("count") / F.col("site_pages") > max_ratio
    )
    boilerplate = stored(over_ratio.select("site", "line"))

    lines = hashed.select("key", "site", F.posexplode("lines").alias("place", "line"))
    matches = join_dimension(
        lines, boilerplate, ["site", "line"], "left_semi", boilerplate.count()
    )
    joined, match_col = left_join_as_struct(
        pages,
        join_key,
        matches.groupBy("key").agg(F.collect_set("place").alias("places")),
    )
    drop_positions = F.col(match_col).places
    cleaned = F.when(drop_positions.isNull(), F.col(text)).otherwise(
        _remove_lines(F.col(text), drop_positions)
    )
    dropped_count = F.coalesce(F.array_size(drop_positions), F.lit(0)).cast("long")
    return joined.withColumns({text: cleaned, into: dropped_count}).drop(match_col)


def _hash_line(line: Column) -> Column:
    trimmed = F.trim(
        F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    )
    return let(trimmed, lambda value: F.when(value != "", F.xxhash64(value)))


def _remove_lines(text: Column, drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
