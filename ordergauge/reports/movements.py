"""KPI change analysis: cohort maturity, late-delivery alerts and rate/mix decomposition."""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.functions.flags import (
    flag,
    has_delivery_timestamps,
    is_on_time,
    is_satisfied,
    is_in_progress,
)
from ordergauge.functions.rates import percent, total
from ordergauge.functions.times import date_of, day_literal, month_of
from ordergauge.operators.dimensions import CUSTOMER, PRODUCT
from ordergauge.operators.frames import explode_rows, alias_columns
from ordergauge.operators.joins import skew_join
from ordergauge.operators.tallies import (
    select_order_measures,
    roll_up_counts,
    service_pcts,
    sum_per_order,
    total_orders,
)
from ordergauge.sources.scratch import materialize
from ordergauge.sources.star import open_star
from ordergauge.sources.tables import InputTables

_CATEGORY_COLUMN = "product_category_name"

# Up to this many late orders, an exact binomial test must confirm the normal approximation.
_SMALL_LATE_COUNT_THRESHOLD = 100


def infer_last_trading_day(orders: DataFrame) -> date | None:
    """Infer an export's end date from order volume, since outlier timestamps can be much later.

    Return the last day whose trailing 28-day window has at least three days with orders and 0.2%
    of all orders, and whose own volume is at least 25% of the window's daily mean. Fall back to
    the latest purchase date if no day qualifies.
    """
    day, count = F.col("day"), F.col("count")
    daily_counts = (
        orders.groupBy(date_of("order_purchase_timestamp").alias("day"))
        .count()
        .dropna()
    )
    # These windows are unpartitioned, but their input has only one row per day.
    trailing_window = Window.orderBy(F.unix_date(day)).rangeBetween(-27, 0)
    trailing_total = F.sum(count).over(trailing_window)
    overall_total = F.sum(count).over(Window.partitionBy())
    is_trading_day = (
        (F.count("*").over(trailing_window) >= 3)
        & (trailing_total * 500 >= overall_total)
        & (count * 112 >= trailing_total)
    )
    candidates = daily_counts.select(
        day, F.when(is_trading_day, day).alias("trading_day")
    )
    return candidates.agg(F.coalesce(F.max("trading_day"), F.max(day))).first()[0]


def compute_kpi_maturity(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    as_of: date,
    ages: Sequence[int] = (7, 14, 30, 60),
) -> DataFrame:
    """Compute monthly KPIs using only the data known at each age, in days since purchase.

    Undelivered and unreviewed rows count as failures, which biases recent months downward.
    Months are only comparable at equal ages, so a row is included at an age once it has reached
    that age by ``as_of``. Until then it is counted in ``immature_rows``.
    """
    one = F.lit(1)
    purchase_date = date_of("order_purchase_timestamp")
    on_time_delivery_days = F.when(
        is_on_time(), _days_until("order_delivered_customer_date", purchase_date)
    )
    dated_orders = orders.withColumns(
        {"bought": purchase_date, "punctual_after": on_time_delivery_days}
    )
    detail_cols = ["bought", "punctual_after"]
    order_measures = select_order_measures(
        dated_orders.where(purchase_date.isNotNull()), *detail_cols, copies=one
    )
    dated_reviews = reviews.withColumn("written", date_of("review_creation_date"))
    review_measures = select_order_measures(
        dated_reviews, "written", reviews=one, good=flag(is_satisfied())
    )
    orders_with_reviews = skew_join(
        sum_per_order(order_measures, details=detail_cols),
        sum_per_order(review_measures, details=["written"]),
        "order_id",
        "left",
    )

    item_rows = F.col("copies") * F.col("units")
    fact_rows = item_rows * F.coalesce("reviews", one)
    satisfied_rows = item_rows * F.col("good")
    aggs_by_age = []
    for age in ages:
        mature = F.datediff(day_literal(as_of), "bought") >= age
        on_time = mature & (F.col("punctual_after") <= age)
        reviewed = mature & (_days_until("written", F.col("bought")) <= age)
        aggs_by_age.append(
            {
                "age_days": F.lit(age),
                "fact_rows": total(fact_rows, mature),
                "immature_rows": total(fact_rows, ~mature),
                "on_time_rows": total(fact_rows, on_time),
                "satisfied_rows": total(satisfied_rows, reviewed),
                "perfect_rows": total(satisfied_rows, on_time & reviewed),
            }
        )
    return (
        skew_join(
            orders_with_reviews,
            sum_per_order(select_order_measures(items, units=one)),
            "order_id",
        )
        .groupBy(month_of("bought").alias("order_month"))
        .agg(explode_rows(aggs_by_age))
        .select(
            "order_month", "age_days", total_orders(), "immature_rows", *service_pcts()
        )
    )


def _days_until(end_col: str, start_date: Column) -> Column:
    return F.datediff(date_of(end_col), start_date)


def build_late_delivery_control_chart(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    baseline_weeks: int = 8,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Build a control chart of late orders per customer state and estimated delivery week.

    An order is due if its estimated delivery date is on or before ``as_of``. A due order is late
    if it arrived late or is still in progress. Each week is tested against the preceding
    ``baseline_weeks``, so a low-volume state needs a larger increase than a high-volume one to
    raise an ``alert``. A single late order never raises one.
    """
    estimated_date = date_of("order_estimated_delivery_date")
    as_of_date = day_literal(as_of)
    week = F.trunc(estimated_date, "week").alias("promise_week")
    order_flags = orders.where(
        estimated_date.isNotNull() & (has_delivery_timestamps() | is_in_progress())
    ).select(
        "customer_id",
        week,
        (estimated_date <= as_of_date).alias("due"),
        is_in_progress().alias("open"),
        (is_in_progress() | ~is_on_time()).alias("missed"),
    )
    count_aggs = {
        "due_orders": F.count_if("due"),
        "overdue_orders": F.count_if(F.col("due") & F.col("open")),
        "late": F.count_if(F.col("due") & F.col("missed")),
    }
    with_customers = skew_join(order_flags, customers, "customer_id")
    weekly = with_customers.groupBy("customer_state", "promise_week").agg(
        *alias_columns(count_aggs)
    )
    # Window partitions stay small: even the largest state has only one row per week.
    baseline_window = (
        Window.partitionBy("customer_state")
        .orderBy(F.unix_date("promise_week"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    due, late = F.col("due_orders"), F.col("late")
    baseline_due = F.col("usual_size")
    baseline_late = F.col("usual_late")
    baseline_cols = {
        "usual_size": F.sum(due).over(baseline_window),
        "usual_late": F.sum(late).over(baseline_window),
    }

    pooled_rate = F.try_divide(late + baseline_late, due + baseline_due)
    scaled_std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (due + baseline_due) * due * baseline_due
    )
    z_score = F.try_divide(
        late * 1.0 * baseline_due - baseline_late * 1.0 * due, scaled_std_error
    )
    p_value = _binomial_tail(late, due, pooled_rate)
    confirmed = F.when(late > _SMALL_LATE_COUNT_THRESHOLD, True).otherwise(
        p_value < NormalDist().cdf(-z_threshold)
    )
    alert = F.when(
        (F.round(z_score, 9) > z_threshold) & (late > 1), confirmed
    ).otherwise(False)
    return weekly.withColumns(baseline_cols).select(
        "customer_state",
        "promise_week",
        F.coalesce(F.date_add("promise_week", 6) <= as_of_date, F.lit(False)).alias(
            "week_is_over"
        ),
        "due_orders",
        "overdue_orders",
        percent(late, due).alias("late_pct"),
        percent(baseline_late, baseline_due).alias("usual_late_pct"),
        z_score.alias("z_score"),
        alert.alias("alert"),
    )


def _binomial_tail(
    min_successes: Column, trials: Column, probability: Column
) -> Column:
    """Return the binomial P(X >= ``min_successes``), using log-space terms to avoid underflow."""

    def add_term(acc: Column, successes: Column) -> Column:
        pmf_ratio = (
            (trials - successes) / (successes + 1) * probability / (1 - probability)
        )
        cdf = acc["fewer"] + F.exp(acc["term"])
        return F.struct(
            cdf.alias("fewer"), (acc["term"] + F.log(pmf_ratio)).alias("term")
        )

    initial = F.struct(
        F.lit(0.0).alias("fewer"), (trials * F.log1p(-probability)).alias("term")
    )
    return (
        1
        - F.aggregate(F.sequence(F.lit(0), min_successes - 1), initial, add_term)[
            "fewer"
        ]
    )


def decompose_monthly_change(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in the perfect-order rate by product category.

    ``rate_points`` is the effect of a change in the category's own rate, and ``mix_points`` the
    effect of a change in its share of sales (Kitagawa, 1955). Summed over categories, the two
    equal the month's total change. Unknown products are grouped under the null category.
    """
    product_counts = roll_up_counts(
        counts.where(F.col("order_month").isNotNull()), "order_month", "product_id"
    )
    category_counts = roll_up_counts(
        skew_join(product_counts, products, "product_id", "left"),
        "order_month",
        _CATEGORY_COLUMN,
    )
    # Emit each row twice: for its own month (lag 0) and as the next month's baseline (lag 1).
    lagged_months = explode_rows(
        {"order_month": F.add_months("order_month", lag), "lag": F.lit(lag)}
        for lag in (0, 1)
    )
    count_aggs = {
        f"{prefix}{lag}": total(column, F.col("lag") == lag)
        for prefix, column in (("rows", "fact_rows"), ("perfect", "perfect_rows"))
        for lag in (0, 1)
    }
    month_pairs = materialize(
        category_counts.select(
            _CATEGORY_COLUMN, "fact_rows", "perfect_rows", lagged_months
        )
        .groupBy("order_month", _CATEGORY_COLUMN)
        .agg(*alias_columns(count_aggs))
    )
    monthly_totals = month_pairs.groupBy("order_month").agg(
        *[F.sum(c).alias(f"all_{c}") for c in count_aggs]
    )

    share, prev_share = (
        F.col(f"rows{lag}") / F.col(f"all_rows{lag}") for lag in (0, 1)
    )
    rate, prev_rate = (F.try_divide(f"perfect{lag}", f"rows{lag}") for lag in (0, 1))
    overall_rate, prev_overall_rate = (
        F.col(f"all_perfect{lag}") / F.col(f"all_rows{lag}") for lag in (0, 1)
    )
    # A category with sales in only one of the two months has a mix effect but no rate effect.
    rate, prev_rate = F.coalesce(rate, prev_rate), F.coalesce(prev_rate, rate)
    # Safe to broadcast: there is only one row per month.
    comparable_months = F.broadcast(
        monthly_totals.where("all_rows0 > 0 AND all_rows1 > 0")
    )
    return month_pairs.join(comparable_months, "order_month").select(
        "order_month",
        _CATEGORY_COLUMN,
        F.col("rows0").alias("total_orders"),
        (50 * (rate - prev_rate) * (share + prev_share)).alias("rate_points"),
        (
            50
            * (share - prev_share)
            * (rate + prev_rate - overall_rate - prev_overall_rate)
        ).alias("mix_points"),
        (100 * (overall_rate - prev_overall_rate)).alias("month_points"),
    )


def kpi_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's KPIs mature as its deliveries and reviews arrive."""
    raw = InputTables(spark, data_dir)
    return compute_kpi_maturity(
        raw.orders, raw.items, raw.reviews, infer_last_trading_day(raw.orders)
    )


def late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly late-delivery rates by state, flagging statistically significant increases."""
    raw = InputTables(spark, data_dir)
    return build_late_delivery_control_chart(
        raw.orders, CUSTOMER.rows(raw.customers), infer_last_trading_day(raw.orders)
    )


def kpi_change_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's rate and mix effects on the monthly change in perfect-order rate."""
    star = open_star(spark, data_dir)
    return decompose_monthly_change(
        star.tallies("order_month", "product_id"), star.dimension(PRODUCT)
    )
