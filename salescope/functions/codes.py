"""Codes of the activity log and profile table, and column expressions over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sale day as stored in ``time_stamp`` (month and day, no year).
SALE_DAY = "1111"

# action_type codes: 0 click, 1 add to cart, 2 purchase, 3 add to favourites.
CLICK = 0
CART = 1
PURCHASE = 2
FAVORITE = 3
ACTION_CODES = (CLICK, CART, PURCHASE, FAVORITE)

# "Engagement" is any cart, purchase or favourite action, each with weight 1.
ENGAGEMENT_ACTIONS = (CART, PURCHASE, FAVORITE)

# age_range codes 1 (under 18), 2 (18-24) and 3 (25-29) are "young".
YOUNG_AGE_CODES = (1, 2, 3)

# gender codes: 0 female, 1 male; 2 and null are unknown.
KNOWN_GENDERS = (0, 1)

# Values that stand for "unknown" once a profile is imputed.
UNKNOWN_AGE = 0
UNKNOWN_GENDER = 2

# Age bands: codes 1 to 6 keep their value, codes 7 and 8 (50 or over) share band 7.
OLDEST_BAND = 7


def is_day(day: str, column: str = "time_stamp") -> Column:
    """True when the stored day text equals ``day`` exactly (no trimming or padding)."""
    return F.col(column) == F.lit(day)


def is_action(code: int, column: str = "action_type") -> Column:
    return F.col(column) == F.lit(code)


def is_engagement(actions=ENGAGEMENT_ACTIONS, column: str = "action_type") -> Column:
    """True for the listed action codes; null and other codes are false or null."""
    return F.col(column).isin(*actions)


def is_non_click(column: str = "action_type") -> Column:
    """Any known or unknown action other than a click; a null action is left out."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(CLICK))


def is_known_gender(column: str = "gender") -> Column:
    return F.col(column).isin(*KNOWN_GENDERS)


def is_known_age(column: str = "age_range") -> Column:
    return F.col(column).between(1, 8)


def is_not_young(column: str = "age_range") -> Column:
    """True when the age is null or not a young code, so unknown ages count as not young."""
    return F.col(column).isNull() | ~F.col(column).isin(*YOUNG_AGE_CODES)


def age_band(column: str = "age_range") -> Column:
    """Band 1..6 for codes 1..6, band 7 for codes 7 and 8, null otherwise (null stays null)."""
    age = F.col(column)
    return (
        F.when(age.between(1, 6), age)
        .when(age.isin(7, 8), F.lit(OLDEST_BAND))
        .cast("int")
    )


def full_day(column: str = "time_stamp") -> Column:
    """The stored day, with the leading zero put back where only three digits are left ('511')."""
    day = F.col(column)
    return F.when(day.rlike(r"^[0-9]{3}\z"), F.concat(F.lit("0"), day)).otherwise(day)
