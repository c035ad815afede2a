"""Map recency, frequency and monetary (RFM) scores of 1 to 5 to customer codes and segments."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, least, lit, when

# The six customer segments.
CHAMPIONS = "Champions"
LOYAL = "Loyal"
NEW_CUSTOMERS = "New Customers"
AT_RISK = "At Risk"
BIG_SPENDERS = "Big Spenders"
OTHERS = "Others"
SEGMENT_NAMES = (CHAMPIONS, LOYAL, NEW_CUSTOMERS, AT_RISK, BIG_SPENDERS, OTHERS)

# Labels for buyers who have no segment.
GUEST = "Guest"
UNSCORED = "Unscored"


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """Concatenate the RFM scores into a code such as "543"."""
    return concat(r.cast("string"), f.cast("string"), m.cast("string"))


def assign_segment(r: Column, f: Column, m: Column) -> Column:
    """Return the first matching segment, so a recent one-time buyer is a new customer regardless of spend."""
    return (
        when(least(r, f, m) >= 4, CHAMPIONS)
        .when(least(r, f, m) >= 3, LOYAL)
        .when((r >= 4) & (f <= 2), NEW_CUSTOMERS)
        .when((r <= 2) & (f >= 3) & (m >= 3), AT_RISK)
        .when((m >= 4) & (f <= 2), BIG_SPENDERS)
        .otherwise(OTHERS)
    )


def resolve_buyer_segment(customer_id: Column, segment: Column) -> Column:
    """Return the segment a sale is attributed to, with fallback labels for guests and unscored customers."""
    return when(customer_id.isNull(), GUEST).otherwise(coalesce(segment, lit(UNSCORED)))
