"""Customer business rules: age bands, loyalty and offer eligibility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Inclusive bounds of age band A. Younger customers are in band S and older ones in band R.
MIN_ADULT_AGE = 23
MAX_ADULT_AGE = 59

# Membership settings required for an offer. Values must match exactly.
OFFER_STATUS = "ACTIVE"
OFFER_NEWS_FREQUENCY = "Regularly"


def age_band(
    age: Column, min_age: int = MIN_ADULT_AGE, max_age: int = MAX_ADULT_AGE
) -> Column:
    """Return ``A`` from ``min_age`` to ``max_age``, ``R`` above, and ``S`` below or if null."""
    return when(age > max_age, "R").when(age >= min_age, "A").otherwise("S")


def is_active(status: Column) -> Column:
    """Check whether the club membership is active. Never null."""
    return status.eqNullSafe(OFFER_STATUS)


def is_reachable(status: Column, news_frequency: Column) -> Column:
    """Check offer eligibility: an active member subscribed to regular news. Never null."""
    return is_active(status) & news_frequency.eqNullSafe(OFFER_NEWS_FREQUENCY)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def loyalty_flags(
    streak: Column, level: Column | int, reachable: Column
) -> dict[str, Column]:
    """Return the loyalty flag (``streak >= level``) and the offer flag (loyal and reachable)."""
    is_loyal = streak >= level
    return {"customer_loyality": flag(is_loyal), "offer": flag(is_loyal & reachable)}


def validate_loyalty_level(level: int) -> int:
    """Validate and return ``level``, the consecutive active months required for loyalty."""
    if level < 1:
        raise ValueError(f"The loyalty level must be at least 1, got {level}")
    return level
