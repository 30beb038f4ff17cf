"""Fundraising metrics: monetary totals, ROI and donor segmentation."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    datediff,
    lit,
    try_divide,
    when,
)

from almoner.functions.clock import day

# Individual amounts have decimal precision 18; all totals use precision 28.
MONEY_TOTAL = "decimal(28,2)"

DAYS_PER_YEAR = 365.25

# Giving tiers as (exclusive upper bound on lifetime giving, label).
NO_GIVING_TIER = "Non-Donor"
GIVING_TIERS = (
    (100, "Under $100"),
    (500, "$100 - $499"),
    (1000, "$500 - $999"),
    (5000, "$1,000 - $4,999"),
    (10000, "$5,000 - $9,999"),
)
TOP_GIVING_TIER = "$10,000+"

# Frequency categories as (inclusive upper bound on gift count, label).
FREQUENCY_CATEGORIES = (
    (0, "Never Donated"),
    (1, "One-Time Donor"),
    (5, "Occasional Donor"),
    (12, "Regular Donor"),
)
TOP_FREQUENCY_CATEGORY = "Major Donor"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return zero_if_null(amount).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact total, or 0 if there are none."""
    return to_money(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Aggregate partial counts into a total, or 0 if there are none."""
    return zero_if_null(F.sum(count))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is 0.

    Monetary amounts stay exact during aggregation and are only cast to floating point here.
    """
    operands = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(*(operand.cast("double") for operand in operands))


def revenue_per_donor(revenue: Column, donor_count: Column) -> Column:
    """Return the average revenue per donor, or null if there are no donors."""
    return safe_divide(revenue, donor_count)


def estimated_ltv(donor_count: Column, avg_ltv: Column) -> Column:
    """Estimate total lifetime value (LTV), assuming each donor reaches the average."""
    return donor_count * zero_if_null(avg_ltv)


def net_revenue(revenue: Column, cost: Column) -> Column:
    """Return revenue minus cost, treating a null cost as 0."""
    return (revenue - zero_if_null(cost)).cast(MONEY_TOTAL)


def roi_percent(revenue: Column, cost: Column) -> Column:
    """Return net revenue as a percentage of cost, or null if the cost is not positive."""
    return when(cost > 0, safe_divide(revenue - cost, cost) * 100)


def projected_roi_percent(donor_count: Column, avg_ltv: Column, cost: Column) -> Column:
    """Return the projected ROI percentage based on estimated lifetime value."""
    return roi_percent(estimated_ltv(donor_count, avg_ltv), cost)


def is_donor(gift_count: Column) -> Column:
    """Check whether at least one gift is recorded. Never returns null."""
    return zero_if_null(gift_count) > 0


def days_since_last_gift(
    last_gift_date: Column | str, as_of: date | None = None
) -> Column:
    """Return the days from the last gift to ``as_of`` (default: today). Negative if the gift is dated later."""
    return datediff(_resolve_reporting_date(as_of), last_gift_date)


def donor_tenure_years(
    first_gift_date: Column | str, as_of: date | None = None
) -> Column:
    """Return the years from the first gift to ``as_of`` (default: today), rounded to one decimal place."""
    return F.round(
        datediff(_resolve_reporting_date(as_of), first_gift_date) / DAYS_PER_YEAR, 1
    )


def giving_tier(amount: Column) -> Column:
    """Map lifetime giving to a tier. Negative totals (net refunds) get the lowest tier, and nulls get the top one."""
    label = when(amount == 0, NO_GIVING_TIER)
    for upper_bound, tier in GIVING_TIERS:
        label = label.when(amount < upper_bound, tier)
    return label.otherwise(TOP_GIVING_TIER)


def frequency_category(gift_count: Column) -> Column:
    """Map a gift count to a frequency category. Nulls get the top category."""
    matches = (
        when(gift_count <= max_gifts, category)
        for max_gifts, category in FREQUENCY_CATEGORIES
    )
    return coalesce(*matches, lit(TOP_FREQUENCY_CATEGORY))


def _resolve_reporting_date(as_of: date | None) -> Column:
    return current_date() if as_of is None else day(as_of)
