"""Ready-to-run jobs: each takes a session and the folder holding the five inputs.

Every job reads ``order_products``, ``shop_orders``, ``products``,
``departments`` and ``aisles`` from ``root`` (as ``<root>/<name>.parquet``)
and returns its result as a lazy DataFrame, except where it must write tables
(those write under a new run folder of the session's checkpoint directory and
return what they wrote, read back from storage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import advisor, behavior_neighbors, clustering, features, neighbors, next_order, profiling, quality
from cartlens.operators import joins
from cartlens.operators.sampling import distinct_customers as _distinct_customers
from cartlens.operators.sampling import sample_customers as _sample_customers
from cartlens.plans import purchase, sample, segmentation
from cartlens.plans.workspace import materialize, reliable_checkpoint, run_folder
from cartlens.sources import load_table, read_raw, scan_raw_order_lines, table_path
from cartlens.streaming import jobs as streaming_jobs

SAMPLE_SIZE = 50_000
SEED = 42


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines as a lazy plan, for jobs that read them once."""
    return purchase.purchase_lines_from(spark, root)


def _shared_lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """These columns of the purchase lines (or all) written once, for jobs that read them several times."""
    lines = _lines(spark, root)
    return materialize(lines.select(*columns) if columns else lines, f"{run_folder(spark, 'shared')}/lines")


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user_id, product_id) written once: all that the purchase statistics need."""
    return materialize(_lines(spark, root).select("user_id", "product_id").distinct(), f"{run_folder(spark, 'shared')}/purchases")


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    """Behavior vectors over checkpointed features (the mean fill reads them twice)."""
    return features.behavior_vectors(reliable_checkpoint(features.customer_features(_lines(spark, root))))


def vectors_and_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Behavior vectors and purchase sets of all customers, from one pass over the purchase lines."""
    customers = materialize(features.customer_features(_lines(spark, root), with_products=True),
                            f"{run_folder(spark, 'shared')}/customers")
    sets = customers.select("user_id", "products", F.col("unique_products_count").alias("n_products"))
    return features.behavior_vectors(customers), sets


def _vectors_and_purchases(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Behavior vectors and distinct (user_id, product_id), with a null product for customers without any."""
    vectors, sets = vectors_and_sets(spark, root)
    return vectors, sets.select("user_id", F.explode_outer("products").alias("product_id"))


def _sets(spark: SparkSession, root: str) -> DataFrame:
    """Checkpointed purchase sets: the neighbor and medoid searches read them several times."""
    return reliable_checkpoint(features.purchase_sets(_lines(spark, root)))


# ---------------------------------------------------------------- scans and joins


def scan_order_products(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "order_products")


def scan_orders(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "shop_orders")


def scan_products(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "products")


def scan_aisles(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "aisles")


def scan_departments(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "departments")


def join_orders(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_orders(load_table(spark, root, "order_products"), load_table(spark, root, "shop_orders"))


def join_products(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_products(load_table(spark, root, "order_products"), load_table(spark, root, "products"))


def join_departments(spark: SparkSession, root: str) -> DataFrame:
    products = load_table(spark, root, "products").select("product_id", "product_name", "aisle_id", "department_id")
    return joins.join_departments(products, load_table(spark, root, "departments"))


def join_aisles(spark: SparkSession, root: str) -> DataFrame:
    products = load_table(spark, root, "products").select("product_id", "product_name", "aisle_id", "department_id")
    return joins.join_aisles(products, load_table(spark, root, "aisles"))


def filter_prior(spark: SparkSession, root: str) -> DataFrame:
    return joins.filter_prior(join_orders(spark, root))


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines written as a table under a new run folder, read back."""
    return materialize(_lines(spark, root), f"{run_folder(spark, 'purchase_lines')}/purchase_lines")


# ---------------------------------------------------------------- sampling


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_customers(_lines(spark, root))


def sample_customers(spark: SparkSession, root: str) -> DataFrame:
    return _sample_customers(_lines(spark, root), SAMPLE_SIZE, SEED)


def sample_and_validate(spark: SparkSession, root: str) -> DataFrame:
    """The checked sample; the drift and health reports are computed and warned on."""
    return sample.sample_and_validate(_shared_lines(spark, root), SAMPLE_SIZE, SEED).sample


def prepare_sample(spark: SparkSession, root: str) -> DataFrame:
    """From the five inputs to a written, checked sample (with its two reports written beside it)."""
    return sample.prepare_sample(spark, root, n=SAMPLE_SIZE, seed=SEED).sample


# ---------------------------------------------------------------- profiles and checks


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_raw(spark, table_path(root, name)) for name in
              ["order_products", "shop_orders", "products", "aisles", "departments"]}
    tables["purchase_lines"] = _lines(spark, root)
    return profiling.table_profile(tables)


def eval_set_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.eval_set_counts(load_table(spark, root, "shop_orders"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    return profiling.filter_audit(join_orders(spark, root))


def sample_retention(spark: SparkSession, root: str) -> DataFrame:
    lines = _shared_lines(spark, root, "user_id")
    return profiling.sample_retention(lines, _sample_customers(lines, SAMPLE_SIZE, SEED))


def reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return profiling.reorder_rate(_lines(spark, root))


def avg_orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return profiling.avg_orders_per_customer(_lines(spark, root))


def department_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profiling.department_coverage(_lines(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile(_lines(spark, root))


def preview_lines(spark: SparkSession, root: str) -> DataFrame:
    return profiling.preview_lines(_lines(spark, root))


def approx_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_table_profile(_lines(spark, root))


def product_reach(spark: SparkSession, root: str) -> DataFrame:
    return profiling.product_reach(_lines(spark, root))


def purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return profiling.purchase_pairs(_lines(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_lines(spark, root))


def check_binary(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_binary(_lines(spark, root))


def check_min_departments(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_min_departments(_lines(spark, root))


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicates(_lines(spark, root))


def health_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.health_report(_lines(spark, root))


def representativeness(spark: SparkSession, root: str) -> DataFrame:
    lines = _shared_lines(spark, root, "user_id", "order_id", "reordered", "department")
    return quality.representativeness(lines, _sample_customers(lines, SAMPLE_SIZE, SEED))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines with their reason; clean and quarantined lines are written as two tables."""
    raw = scan_raw_order_lines(read_raw(spark, table_path(root, "order_products")))
    clean, bad = quality.quarantine_bad_lines(
        raw, load_table(spark, root, "shop_orders"), load_table(spark, root, "products")
    )
    out = run_folder(spark, "quarantine_bad_lines")
    materialize(clean, f"{out}/clean_lines")
    return materialize(bad, f"{out}/quarantined_lines")


# ---------------------------------------------------------------- features and advisor


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return features.customer_features(_lines(spark, root))


def department_share(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's share of lines per department."""
    return features.department_share(_lines(spark, root))


def order_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's orders per weekday and their share."""
    return features.order_rhythm(_lines(spark, root))


def order_hours(spark: SparkSession, root: str) -> DataFrame:
    """How each customer's orders spread over the hours of the day."""
    return features.order_hours(_lines(spark, root))


def category_spread(spark: SparkSession, root: str) -> DataFrame:
    return features.category_spread(_lines(spark, root))


def purchase_sets(spark: SparkSession, root: str) -> DataFrame:
    return features.purchase_sets(_lines(spark, root))


def behavior_vectors(spark: SparkSession, root: str) -> DataFrame:
    return _vectors(spark, root)


def scaled_behavior_vectors(spark: SparkSession, root: str) -> DataFrame:
    return features.scaled_behavior_vectors(_vectors(spark, root))


def behavior_covariance(spark: SparkSession, root: str) -> DataFrame:
    return features.behavior_covariance(_vectors(spark, root))


def sparsity(spark: SparkSession, root: str) -> DataFrame:
    return advisor.sparsity(*_vectors_and_purchases(spark, root), repeats=False)


def scale_variance(spark: SparkSession, root: str) -> DataFrame:
    return advisor.scale_variance(*_vectors_and_purchases(spark, root), repeats=False)


def binary_ratio(spark: SparkSession, root: str) -> DataFrame:
    return advisor.binary_ratio(*_vectors_and_purchases(spark, root), repeats=False)


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    return advisor.feature_correlation(*_vectors_and_purchases(spark, root), repeats=False)


def recommend_metric(spark: SparkSession, root: str) -> DataFrame:
    return advisor.recommend_metric(*_vectors_and_purchases(spark, root), repeats=False)


def product_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return advisor.product_cooccurrence(_purchases(spark, root), repeats=False)


# ---------------------------------------------------------------- neighbors and clustering


def similar_customers(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest customers by Jaccard distance of 100 hash-ranked probe customers."""
    return neighbors.similar_customers(_sets(spark, root), k=10, m=100, seed=SEED)


def similar_by_behavior(spark: SparkSession, root: str) -> DataFrame:
    """The 10 customers nearest to each customer in the behavior space, under Mahalanobis distance."""
    return behavior_neighbors.similar_by_behavior(_vectors(spark, root), k=10)


def similar_pairs_within(spark: SparkSession, root: str) -> DataFrame:
    """All customer pairs within Jaccard distance 0.5."""
    return neighbors.similar_pairs_within(_sets(spark, root), threshold=0.5)


def kmeans_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Six k-means segments of the unscaled behavior vectors."""
    return clustering.kmeans(_vectors(spark, root), k=6, seed=SEED).assignment.select("user_id", "cluster", "distance")


def kmedians_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Six k-medians segments of the behavior vectors under Manhattan distance."""
    return clustering.kmedians(_vectors(spark, root), k=6, seed=SEED).assignment.select("user_id", "cluster", "distance")


def kmedoids_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Six k-medoids segments of the purchase sets under Jaccard distance."""
    return clustering.kmedoids(_sets(spark, root), k=6, seed=SEED).assignment


def cluster_customers(spark: SparkSession, root: str) -> DataFrame:
    """Six segments in the behavior space under the metric the advisor recommends for it."""
    vectors = _vectors(spark, root)
    metric = advisor.recommend(advisor.behavior_fingerprint(vectors)).first()["metric"]
    fit = clustering.cluster_customers(vectors, "behavior", metric, k=6, seed=SEED)
    return fit.assignment.select(
        F.lit("behavior").alias("space"), F.lit(metric).alias("metric"), "user_id", "cluster", "distance"
    )


# ---------------------------------------------------------------- next orders


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products new to each customer, chosen without their last order.

    Written beside them: ``hits`` (of the last orders, with those of the most bought products) and
    ``coming_orders``, the recommendations from all orders.
    """
    out = run_folder(spark, "recommend_products")
    orders = materialize(next_order.ordered_products(_lines(spark, root)), f"{out}/orders")
    history, last = next_order.split_last_order(orders)
    sets = materialize(next_order.purchase_history(history), f"{out}/history")
    recommended = materialize(next_order.recommend(sets), f"{out}/recommended")
    materialize(next_order.recommendation_hits(recommended, sets, last), f"{out}/hits")
    everything = materialize(next_order.purchase_history(orders), f"{out}/all_orders")
    materialize(next_order.recommend(everything), f"{out}/coming_orders")
    return recommended


def predict_reorders(spark: SparkSession, root: str) -> DataFrame:
    """The chance that a customer's last order holds each product of their earlier orders.

    Written beside it: ``losses`` (mean log loss, with that of the plain share of orders) and ``coming_orders``,
    the chances for the order after the last one.
    """
    out = run_folder(spark, "predict_reorders")
    orders = materialize(next_order.ordered_products(_lines(spark, root)), f"{out}/orders")
    history, last = next_order.split_last_order(orders)
    history = materialize(history, f"{out}/history")
    weights = next_order.fit_reorders(history)
    predicted = materialize(next_order.reorder_probabilities(history, weights), f"{out}/predicted")
    materialize(next_order.reorder_losses(predicted, history, last), f"{out}/losses")
    materialize(next_order.reorder_probabilities(orders, weights), f"{out}/coming_orders")
    return predicted


# ---------------------------------------------------------------- streams over the order-line files


def _stream_run(spark: SparkSession, job: str) -> streaming_jobs.StreamRun:
    folder = run_folder(spark, job)
    return streaming_jobs.StreamRun(output=f"{folder}/output", checkpoint=f"{folder}/checkpoint")


def stream_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines built by streaming the order-line file(s) of ``root``."""
    return streaming_jobs.stream_purchase_lines(
        spark, f"{root}/order_products*", root, _stream_run(spark, "stream_purchase_lines")
    )


def stream_health_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running health counts over the streamed order lines of ``root``."""
    return streaming_jobs.stream_health_counts(
        spark, f"{root}/order_products*", _stream_run(spark, "stream_health_counts")
    )


def stream_customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Customer features maintained over the streamed order lines of ``root``."""
    return streaming_jobs.stream_customer_features(
        spark, f"{root}/order_products*", root, _stream_run(spark, "stream_customer_features")
    )


def approx_similar_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10 nearest customers by Jaccard distance for every customer."""
    return neighbors.approx_similar_customers(_sets(spark, root), k=10)


# ---------------------------------------------------------------- end to end


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """Six segments of every customer under the advisor's metric for the behavior space."""
    return segmentation.segment_customers(_lines(spark, root), k=6, seed=SEED)


def metric_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Clusterings under all five metrics, each scored by a 1000-probe silhouette."""
    return segmentation.metric_scoreboard(_vectors(spark, root), k=6, seed=SEED, probes=1000)


def customer_atlas(spark: SparkSession, root: str) -> DataFrame:
    """A two-dimensional layout of at most 5000 customers with their segment."""
    return segmentation.atlas_of_segments(_lines(spark, root), k=6, seed=SEED, max_rows=5000)
