"""User age and gender segments for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard labels for age bands and genders.
UP_TO_20 = "20岁及以下"
UP_TO_30 = "21岁到 30 岁"
OVER_30 = "30岁及以上"
FEMALE, MALE = "女", "男"


def age(birthday: Column, as_of: Column) -> Column:
    """Return the age on ``as_of`` in whole 365-day years; negative if ``birthday`` is after that date."""
    return F.floor(F.datediff(as_of, birthday) / 365).cast("int")


def age_group(birthday: Column, as_of: str) -> Column:
    """Return the age band on ``as_of``, or null if ``birthday`` is null."""
    return age_band(age(birthday, F.lit(as_of).cast("date")))


def age_band(years: Column) -> Column:
    return (
        F.when(years <= 20, UP_TO_20)
        .when(years <= 30, UP_TO_30)
        .when(years > 30, OVER_30)
    )


def gender_name(gender: Column) -> Column:
    """Map exactly ``F`` to the female label and any other value, including null, to the male label."""
    return F.when(gender == "F", FEMALE).otherwise(MALE)
