"""Service-level predicates shared by the batch build, the refreshes and the reports.

Each predicate evaluates to null when its inputs are null. Callers treat null as false.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
CANCELED_STATUSES = ("canceled", "unavailable")

# The source has no data on wrong or damaged goods, so review score is a proxy for order accuracy.
SATISFIED_SCORE = 4


def is_delivered() -> Column:
    """Check whether the order status is exactly ``delivered``, without normalization."""
    return F.col("order_status") == DELIVERED


def is_delivered_normalized() -> Column:
    """Match ``delivered``, ignoring case and surrounding spaces. For data quality checks only."""
    return F.col("order_status").rlike(rf"(?i)\A *{DELIVERED} *\z")


def arrived_by_estimate() -> Column:
    """Check whether the order arrived at or before the estimated delivery time.

    Compares timestamps, so a noon delivery is late if the estimate is 00:00 on the same day.
    """
    return F.col("order_delivered_customer_date") <= F.col(
        "order_estimated_delivery_date"
    )


def has_delivery_timestamps() -> Column:
    """Check whether the order is delivered and has both actual and estimated delivery times."""
    return (
        is_delivered()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def is_in_progress() -> Column:
    """Check whether the order has no delivery time and is neither delivered nor canceled."""
    status = F.col("order_status")
    is_open = status.isNull() | ~status.isin(DELIVERED, *CANCELED_STATUSES)
    return F.col("order_delivered_customer_date").isNull() & is_open


def is_on_time() -> Column:
    """Check whether the order is delivered and arrived by the estimated delivery time."""
    return is_delivered() & arrived_by_estimate()


def is_satisfied() -> Column:
    """Check whether the review score meets the satisfaction threshold."""
    return F.col("review_score") >= SATISFIED_SCORE


def is_late_handover() -> Column:
    """Check whether the seller handed the order to the carrier after the shipping deadline."""
    return F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")


def is_delete() -> Column:
    """Check whether a change record is a delete. All other actions are treated as inserts."""
    return F.col("change_action") == "DELETE"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
