"""Predict which recently sold products will go dormant and become candidates for cleanup."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from lotkeeper.functions.calendar import to_calendar_date, timestamp_lit, months_ago
from lotkeeper.rules import OBSOLETE_MONTHS
from lotkeeper.sources.scratch import materialize


def backtest_dormancy(
    sales: DataFrame, cutoff: date, months: int = OBSOLETE_MONTHS
) -> DataFrame:
    """Estimate each product's probability of having no sales in the ``months`` after the cutoff.

    Only products sold in the ``months`` before the cutoff are scored. A logistic regression is
    trained on examples from one period earlier, whose labels are all known by the cutoff. The
    returned ``went_dormant`` is the actual outcome and is not used for training or scoring.
    """
    examples = materialize(
        sales.select("product_id", to_calendar_date("sold_at").alias("day"))
        .groupBy("product_id")
        .agg(
            array(
                *(
                    _build_training_example(cutoff, offset, months)
                    for offset in (0, months)
                )
            ).alias("examples")
        )
        .select("product_id", inline("examples"))
        .filter("recent_sales > 0")
    ).withColumn("features", array_to_vector(col("inputs")))
    train_df = examples.filter("months_back > 0")
    test_df = examples.filter("months_back = 0")

    if train_df.select("went_dormant").distinct().count() == 2:
        labelled_df = train_df.withColumn("label", col("went_dormant").cast("double"))
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(labelled_df)
        test_df = model.transform(test_df)
        risk = vector_to_array(col("probability"))[1]
    else:
        # Training needs both classes. Fall back to assuming a constant sales rate, under which
        # each sale is equally likely to fall in either period.
        risk = F.pow(0.5, "recent_sales")
    return test_df.select(
        "product_id", "recent_sales", risk.alias("risk"), "went_dormant"
    )


def _build_training_example(cutoff: date, months_back: int, months: int) -> Column:
    """Build an aggregate of a product's features and label as of ``months_back`` before the cutoff."""

    def boundary(offset: int) -> Column:
        return months_ago(timestamp_lit(cutoff), months_back + offset)

    def count_sales(start_offset: int, end_offset: int) -> Column:
        return count_if(
            (col("day") >= boundary(start_offset)) & (col("day") < boundary(end_offset))
        )

    last_sale_date = F.max(when(col("day") < boundary(0), col("day")))
    idle_fraction = datediff(boundary(0), last_sale_date) / datediff(
        boundary(0), boundary(months)
    )
    recent_sales = count_sales(months, 0)
    features = [
        log1p(count_sales(1, 0)),
        log1p(count_sales(max(months // 2, 1), 0)),
        log1p(recent_sales),
        log1p(count_sales(2 * months, months)),
        idle_fraction,
        # Expected sales during the idle time: inactivity is a stronger signal for fast sellers.
        log1p(idle_fraction * recent_sales),
    ]
    return struct(
        lit(months_back).alias("months_back"),
        recent_sales.alias("recent_sales"),
        array(*features).alias("inputs"),
        (count_sales(0, -months) == 0).alias("went_dormant"),
    )
