"""Predict repeat purchase probability with logistic regression on purchase recency and frequency features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.reports.customers import filter_known_customers
from starmill.sources.scratch import materialize

# Added to a customer's active span so that a single purchase gives a moderate purchase rate, not an infinite one.
_SPAN_PADDING_DAYS = 90
_RECENT_MONTHS = (6, 12)

# Floating-point sums depend on task order, so weights are rounded to this many digits for reproducibility.
_WEIGHT_DIGITS = 4


def repeat_purchase_scores(
    sales: DataFrame, customers: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """For each known customer who bought before `cutoff`, `score` the probability of buying in the next `months`.

    The model is trained on the same target one period earlier, so no data from the cutoff onward leaks into
    the scores. `bought_again` is the actual outcome, for evaluation.
    """
    score_date, day = F.lit(cutoff), F.col("day")
    train_date = F.add_months(score_date, -months)
    purchase_days = sales.select(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day")
    ).distinct()
    histories = purchase_days.groupBy("customer_id").agg(
        _build_features(day, train_date).alias("earlier_features"),
        (F.count_if((day >= train_date) & (day < score_date)) > 0).alias("bought_then"),
        _build_features(day, score_date).alias("features"),
        (
            F.count_if((day >= score_date) & (day < F.add_months(score_date, months)))
            > 0
        ).alias("bought_again"),
    )
    buyers = materialize(
        filter_known_customers(histories.filter(F.isnotnull("features")), customers)
    )
    training_data = buyers.filter(F.isnotnull("earlier_features")).select(
        array_to_vector("earlier_features").alias("features"),
        F.col("bought_then").cast("double").alias("label"),
    )
    return buyers.select(
        "customer_id",
        _fit_and_predict(training_data, F.col("features")).alias("score"),
        "bought_again",
    )


def _build_features(day: Column, as_of: Column) -> Column:
    """Aggregate a customer's purchase days before `as_of` into a feature array, or null if there are none."""
    past_day = F.when(day < as_of, day)
    recency = F.datediff(as_of, F.max(past_day))
    tenure = F.datediff(as_of, F.min(past_day))
    frequency = F.count(past_day)
    purchase_rate = frequency / (tenure - recency + _SPAN_PADDING_DAYS)
    recent_frequencies = [
        F.count_if(past_day >= F.add_months(as_of, -months))
        for months in _RECENT_MONTHS
    ]
    missed_purchases = purchase_rate * recency
    log_features = [
        F.log1p(value)
        for value in (recency, tenure, frequency, missed_purchases, *recent_frequencies)
    ]
    return F.when(frequency > 0, F.array(*log_features, F.log(purchase_rate)))


def _fit_and_predict(training_data: DataFrame, features: Column) -> Column:
    """Fit a logistic regression and return the predicted probability for the `features` array column."""
    count, positives = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5).fit(training_data)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    margin = sum(
        (features[i] * weight for i, weight in enumerate(weights)), F.lit(intercept)
    )
    return 1 / (1 + F.exp(-margin))
