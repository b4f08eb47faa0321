"""Connected components of the messaging graph (circles), for cluster-randomized experiments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from pulsemill.operators.activity import addressed
from pulsemill.scratch import checkpoint_to_parquet

# Salting spreads one user's edges, or one component's members, over up to this many tasks.
NUM_SALTS = 4096


def mutual_links(messages: DataFrame) -> DataFrame:
    """Return one edge (``high`` id, ``low`` id) per pair of users who messaged each other."""
    sender = col("user_id")
    receiver = col("receiver_id")
    return (
        addressed(messages)
        .groupBy(
            greatest(sender, receiver).alias("high"),
            least(sender, receiver).alias("low"),
        )
        .agg((bool_or(sender < receiver) & bool_or(sender > receiver)).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return edges from each non-root user (``high``) to their component's minimum id (``low``).

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path converges in a number of
    iterations roughly logarithmic in its length.
    """
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _small_star(checkpoint_to_parquet(_large_star(edges)))
        )
    return edges


def find_message_communities(messages: DataFrame) -> DataFrame:
    """Return the degree (``links``), ``circle_id`` and ``circle_size`` of each connected user."""
    edges = checkpoint_to_parquet(mutual_links(messages))
    roots = connected_components(edges).toDF("user_id", "root")
    members = (
        _symmetrize_edges(edges)
        .groupBy(col("user").alias("user_id"))
        .agg(count("*").alias("links"))
        .join(roots, "user_id", "left")
        .select("user_id", "links", coalesce("root", "user_id").alias("circle_id"))
        .withColumn("salt", _salt("user_id"))
    )
    component_size = F.sum("count").over(Window.partitionBy("circle_id"))
    sizes = (
        members.groupBy("circle_id", "salt")
        .count()
        .withColumn("circle_size", component_size)
    )
    members_with_size = members.join(sizes, ["circle_id", "salt"])
    return members_with_size.select("user_id", "links", "circle_id", "circle_size")


def _salt(column: str) -> Column:
    return pmod(xxhash64(column), NUM_SALTS)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("user", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum id of each ``user`` and their neighbours, salted to avoid skew."""
    salted = edges.withColumn("salt", _salt("other"))
    partial_mins = salted.groupBy("user", "salt").agg(F.min("other").alias("least"))
    user_mins = partial_mins.groupBy("user").agg(
        least("user", F.min("least")).alias("least")
    )
    return salted.join(
        partial_mins.drop("least").join(user_mins, "user"), ["user", "salt"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each user's higher-id neighbours to the minimum id in the user's neighbourhood."""
    directed = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("user")
    )
    return directed.select(col("other").alias("high"), col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each user and their lower-id neighbours to the minimum id among them."""
    directed = _with_min_neighbour(edges.toDF("user", "other"))
    source = when(col("other") == col("least"), col("user")).otherwise(col("other"))
    return directed.select(source.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every user with a lower-id neighbour has exactly one edge."""
    not_converged = (F.min("other") < col("user")) & (count("*") > 1)
    users = (
        _symmetrize_edges(edges).groupBy("user").agg(not_converged.alias("unsettled"))
    )
    return users.filter("unsettled").isEmpty()
