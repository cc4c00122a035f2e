"""Community detection on the tag co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadmill.analytics.tags import count_tag_pairs
from threadmill.graph.communities import detect_communities
from threadmill.graph.network import Network, add_group_name_and_size
from threadmill.model import Dump


def tag_communities(dump: Dump) -> DataFrame:
    """Assign each tag that co-occurs with another to a community, identified by its lexicographically first tag."""
    network = Network.from_pairs(
        count_tag_pairs(dump.posts), "tag_a", "tag_b", "pair_count"
    )
    communities = add_group_name_and_size(
        detect_communities(network), "community_tag", "size"
    )
    return communities.select(
        "site",
        col("name").alias("tag"),
        col("volume").alias("link_weight"),
        "community_tag",
    )
