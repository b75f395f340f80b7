"""Predicates shared by batch and streaming jobs. String comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from ledgerhound.rules import LOW, PROMINENT_ROLES, RISKY_LEVELS, UNKNOWN, Rules


def has_sender() -> Column:
    """Check whether the transfer has a non-null sender."""
    return col("account_from").isNotNull()


def is_between_distinct_accounts() -> Column:
    """Check whether the sender and receiver are different accounts."""
    return col("account_from") != col("account_to")


def is_in_structuring_band(rules: Rules) -> Column:
    """Check whether the transfer is in the band just below the reporting threshold (inclusive)."""
    return (col("currency") == rules.band_currency) & col("amount").between(
        rules.band_low, rules.band_high
    )


def is_to_high_risk_country(rules: Rules) -> Column:
    """The transfer carries the code of a high-risk country."""
    return col("country").isin(*rules.listed_countries)


def is_risky(level_col: str = "level") -> Column:
    """Check whether the risk level requires a case."""
    return col(level_col).isin(*RISKY_LEVELS)


def is_prominent(role_col: str = "network_role") -> Column:
    """Check whether the account has a central role in the network."""
    return col(role_col).isin(*PROMINENT_ROLES)


def is_blind_spot(level_col: str = "level", role_col: str = "network_role") -> Column:
    """Check whether a prominent account is rated LOW or is unrated. Never null."""
    is_low_or_unrated = coalesce(level_col, lit(UNKNOWN)).isin(LOW, UNKNOWN)
    return coalesce(is_low_or_unrated & is_prominent(role_col), lit(False))
