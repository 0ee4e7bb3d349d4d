"""Derived and denormalised attributes for the user and SKU dimensions, so facts need only one join to each."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstream.functions.users import age_group, gender_name
from retailstream.operators.joins import join_dimension
from retailstream.schemas import get_primary_key


class ParentDimension(NamedTuple):
    """A SKU's foreign key to a parent table, the parent's name column, and that column's alias on the SKU."""

    sku_column: str
    own_name: str
    name_on_sku: str


SKU_PARENTS = {
    "spu_info": ParentDimension("spu_id", "spu_name", "spu_name"),
    "base_category3": ParentDimension("category3_id", "name", "category3_name"),
    "base_trademark": ParentDimension("tm_id", "tm_name", "tm_name"),
}


def with_user_demographics(users: DataFrame, as_of: str) -> DataFrame:
    """Add ``age_group``, computed at the ``as_of`` date, and ``gender_name``."""
    return users.withColumns(
        {
            "age_group": age_group(F.col("birthday"), as_of),
            "gender_name": gender_name(F.col("gender")),
        }
    )


def with_parent_names(skus: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``has_parents`` and the names of each SKU's product, category and trademark.

    ``parents`` holds the current rows of the three parent tables. If any parent is missing, the SKU is kept and
    all three names are null.
    """
    enriched = skus
    has_parents = F.lit(True)
    for table, parent in SKU_PARENTS.items():
        # Wrap the name in a struct to distinguish a null name from a missing parent.
        name_lookup = parents[table].select(
            F.col(get_primary_key(table)).alias(parent.sku_column),
            F.struct(parent.own_name).alias(table),
        )
        enriched = join_dimension(enriched, name_lookup, parent.sku_column, "left")
        has_parents &= F.col(table).isNotNull()
    return enriched.select(
        *skus.columns,
        has_parents.alias("has_parents"),
        *(
            F.when(has_parents, F.col(table)[parent.own_name]).alias(parent.name_on_sku)
            for table, parent in SKU_PARENTS.items()
        ),
    )
