"""Per-product results of sale request fulfillment: closing inventory, unmet demand and audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from lotkeeper.functions.availability import (
    is_active,
    is_low_stock,
    derive_product_status,
)
from lotkeeper.functions.numbers import coalesce_zero, sum_where
from lotkeeper.operators.depletion import deplete
from lotkeeper.operators.lots import aggregate_stock
from lotkeeper.operators.ordered import SkewAwareWindow, adjacent_row
from lotkeeper.operators.requests import (
    BY_TIME,
    QUEUE_ORDER,
    is_accepted,
    is_sellable,
    get_price_and_availability,
)
from lotkeeper.rules import Mode
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import MONEY_SUM, MONEY_WIDE


def compute_closing_inventory(
    outcomes: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return each product's sales, revenue, alerts and closing state after ``fulfill_requests``."""
    sales_totals = (
        outcomes.filter(is_accepted())
        .groupBy("product_id")
        .agg(
            count("*").alias("sales"),
            F.sum("total").alias("revenue"),
            F.sum("quantity").alias("units"),
            count_if(is_low_stock("balance_after")).alias("alerts"),
        )
    )
    closing_balance = col("total") - coalesce_zero("units")
    status = when(col("sales") > 0, derive_product_status(closing_balance)).otherwise(
        col("status")
    )
    return (
        products.join(sales_totals, "product_id", "left")
        .join(aggregate_stock(stock), "product_id", "left")
        .select(
            "product_id",
            coalesce_zero("sales").alias("sale_count"),
            coalesce_zero("revenue").cast(MONEY_SUM).alias("revenue"),
            coalesce_zero("alerts").alias("alert_count"),
            closing_balance.alias("active_total"),
            status.alias("status"),
        )
    )


def unmet_demand(outcomes: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each product's demand rejected by ``fulfill_requests`` and units in its other lots."""
    rejected_demand = (
        outcomes.filter("outcome = 'insufficient' AND quantity > 0")
        .groupBy("product_id")
        .agg(
            count("*").alias("refused_count"),
            F.sum("quantity").alias("refused_units"),
            (F.sum("quantity") * F.max("price")).cast(MONEY_WIDE).alias("lost_revenue"),
            F.min("requested_at").alias("first_refused_at"),
            greatest(F.max("on_hand"), lit(0)).alias("in_current_lot"),
        )
    )
    available_stock = (
        stock.filter(is_active() & (col("quantity") > 0))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("usable"))
    )
    return (
        rejected_demand.join(available_stock, "product_id", "left")
        .withColumn("spare_units", coalesce_zero("usable") - col("in_current_lot"))
        .drop("usable", "in_current_lot")
    )


def double_decrement_audit(
    requests: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Measure the stock and revenue impact of literal mode's double decrement on each product.

    Only products with exactly one lot, which must be active, are compared, since for them the
    double decrement is the only difference between the modes.
    """
    eligible_products = get_price_and_availability(
        products, stock, Mode.LITERAL
    ).filter("lot_active")
    depleted = deplete(
        requests.distinct(),
        SkewAwareWindow(requests, ["product_id"], BY_TIME),
        opening=col("on_hand"),
        attempts=when(is_sellable(), 1),
        per_product=eligible_products.select("product_id", "price", "on_hand"),
        literal=when(is_sellable(), 2),
    )
    processed = depleted.filter("balance_after IS NOT NULL").withColumnRenamed(
        "takes", "intended"
    )

    intended_units, literal_units, double_decremented_units = (
        sum_where(expr(condition), col("quantity"))
        for condition in ("intended > 0", "literal > 0", "literal > 1")
    )
    return processed.groupBy("product_id").agg(
        count_if(col("intended") > 0).alias("intended_accepted"),
        count_if(col("literal") > 0).alias("literal_accepted"),
        (F.max("on_hand") - intended_units).alias("intended_balance"),
        (F.max("on_hand") - literal_units - double_decremented_units).alias(
            "literal_balance"
        ),
        double_decremented_units.alias("units_taken_twice"),
        (F.max("price") * (intended_units - literal_units))
        .cast(MONEY_WIDE)
        .alias("revenue_gap"),
    )


def count_variances(depleted: DataFrame) -> DataFrame:
    """Compare each stock count from ``deplete_with_recounts`` with the book balance at that time.

    Direct updates log no stock movement, so this is the only record of shrinkage or overage
    between counts. Variances are valued at catalogue price, or null if the product is unknown.
    """
    events = materialize(
        depleted.filter("balance_after IS NOT NULL").drop("payment_method")
    )
    product_window = SkewAwareWindow(events, ["product_id"], QUEUE_ORDER)
    counts = product_window.scan(events, earlier=adjacent_row("balance_after")).filter(
        "NOT is_request"
    )
    with_book_quantity = counts.withColumn(
        "book_quantity", coalesce("earlier.balance_after", "on_hand")
    )
    return with_book_quantity.selectExpr(
        "source_id AS update_id",
        "lot_id",
        "product_id",
        "at AS counted_at",
        "book_quantity",
        "quantity AS counted_quantity",
        "quantity - book_quantity AS variance",
        f"CAST(price * (quantity - book_quantity) AS {MONEY_WIDE}) AS variance_value",
    )
