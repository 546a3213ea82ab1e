"""Customer segmentation based on buying behavior."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import or_zero
from salesmart.measures.core import aggregate
from salesmart.model.star import CUSTOMER, DATE, Star
from salesmart.session import materialize

SEGMENTS = ("Enterprise", "Mid-Market", "SMB")

_CLUSTER_TRAITS = ("recency_days", "order_count", "net_revenue")
_CLUSTERING_ATTEMPTS = 5
_MAX_ITERATIONS = 300
# One in this many labeled customers is held out as the test set.
_HOLD_OUT_EVERY = 5


def _check_convergence(model_name: str, iterations: int) -> None:
    if iterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"{model_name} did not converge in {_MAX_ITERATIONS} iterations"
        )


def buying_profiles(star: Star, as_of: date) -> DataFrame:
    """Compute recency, order count and revenue per known customer from positive-revenue lines."""
    purchases = star.where("net_amount > 0").known(CUSTOMER, DATE)
    last_purchase_date = F.to_date(F.max("date_key").cast("string"), "yyyyMMdd")
    return purchases.totals(
        ["customer_key"],
        F.datediff(F.lit(as_of), last_purchase_date).cast("long").alias("recency_days"),
        aggregate("order_count"),
        aggregate("net_revenue"),
    )


def cluster_customers(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on standardized log features; add `cluster_no`, 1..k by rising mean revenue."""
    profiles = materialize(profiles, "buying-profiles")
    log_features = [F.log1p(name) for name in _CLUSTER_TRAITS]
    stats = profiles.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("cluster_no", F.lit(1))
    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features = profiles.withColumn("features", array_to_vector(F.array(*scaled)))

    # Random initialization can leave a cluster empty, so retry with more initialization steps.
    for attempt in range(_CLUSTERING_ATTEMPTS):
        k_means = KMeans(k=k, seed=attempt, initSteps=2 + k * attempt, tol=0.01)
        model = k_means.setMaxIter(_MAX_ITERATIONS).fit(features)
        _check_convergence("clustering", model.summary.numIter)
        clustered = model.transform(features)
        revenue = clustered.groupBy("prediction").agg(F.avg("net_revenue")).collect()
        if len(revenue) == k or len(revenue) == len(
            profiles.select(log_features).distinct().take(k)
        ):
            break
    else:
        raise ArithmeticError(
            f"{_CLUSTERING_ATTEMPTS} attempts all left a cluster empty"
        )
    clusters_by_revenue = [
        cluster for cluster, _ in sorted(revenue, key=lambda row: row[1])
    ]
    cluster_no = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast(
        "int"
    )
    return clustered.select(*profiles.columns, cluster_no.alias("cluster_no"))


def _build_customer_features(star: Star) -> DataFrame:
    """Return every customer with `habits`, an array of purchase volume and discount features."""
    # The log dampens bulk orders regardless of unit; abs gives a return the same size as its sale.
    log_quantity = F.log1p(F.abs(F.col("quantity").cast("double")))
    discount_rate = F.try_divide(
        F.col("discount_amount").cast("double"), F.col("gross_amount")
    )
    sales = star.totals(
        ["customer_key"],
        F.log1p(F.count("*")).alias("activity"),
        F.avg(log_quantity).alias("quantity"),
        F.avg(F.tanh(discount_rate)).alias("discount_rate"),
    )
    features = [
        F.col("quantity").isNotNull().cast("double"),
        F.col("activity"),
        F.col("quantity"),
        # Interaction term: a mean quantity is more informative when based on more lines.
        F.col("quantity") * F.col("activity"),
        F.col("discount_rate"),
    ]
    customers = star.members(CUSTOMER).join(sales, "customer_key", "left")
    feature_array = F.array(*map(or_zero, features))
    return customers.select("customer_key", "segment", feature_array.alias("habits"))


def predict_segments(star: Star) -> DataFrame:
    """Return `predicted_segment` for customers without a valid segment and for the holdout set."""
    label = (
        F.nullif(F.array_position(F.lit(list(SEGMENTS)), F.col("segment")), F.lit(0))
        - 1
    )
    is_held_out = label.isNotNull() & (F.col("customer_key") % _HOLD_OUT_EVERY == 0)
    customers = materialize(
        _build_customer_features(star), "buying-habits"
    ).withColumns(
        {
            "label": label,
            "is_held_out": is_held_out,
            "features": array_to_vector("habits"),
        }
    )
    is_training = F.col("label").isNotNull() & ~F.col("is_held_out")
    training_set = customers.where(is_training)
    scoring_set = customers.where(~is_training)

    training_labels = [
        row.label for row in training_set.select("label").distinct().collect()
    ]
    if len(training_labels) > 1:
        classifier = LogisticRegression(family="multinomial", regParam=0.001, tol=1e-4)
        model = classifier.setMaxIter(_MAX_ITERATIONS).fit(training_set)
        _check_convergence("the segment model", model.summary.totalIterations)
        scoring_set = model.transform(scoring_set)
    else:
        scoring_set = scoring_set.withColumn(
            "prediction", F.lit(min(training_labels, default=0))
        )
    predicted_segment = F.get(F.lit(list(SEGMENTS)), F.col("prediction").cast("int"))
    return scoring_set.select(
        "customer_key",
        "segment",
        "is_held_out",
        predicted_segment.alias("predicted_segment"),
    )
