"""Identity resolution: group user ids that belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from clickmart.feeds import DEVICE, ZERO_UUID
from clickmart.operators.components import connected_components
from clickmart.operators.joins import salted_lookup_join
from clickmart.plans.clickstream import Clickstream
from clickmart.session import materialize


def visitor_identity_groups(clickstream: Clickstream) -> DataFrame:
    """Group users that are transitively linked by shared cookies. Each group's id is its minimum user id.

    A cookie's owner is its minimum user id, and its other users are connected only to that owner. A shared cookie
    therefore adds one edge per user rather than one per pair, and a single-user cookie adds none.
    """
    user = col("user_custom_id")
    owner = col("owner")
    cookies = materialize(
        clickstream.current(DEVICE)
        .where(user != "")
        .select(user, "user_domain_id")
        .distinct()
    )
    owners = (
        cookies.where(col("user_domain_id") != ZERO_UUID)
        .groupBy("user_domain_id")
        .agg(F.min(user).alias("owner"))
    )
    user_owners = materialize(
        salted_lookup_join(
            cookies, owners, "user_domain_id", ["user_custom_id"], "left"
        ).select(user, owner)
    )

    edges = user_owners.where(user != owner).toDF("a", "b")
    members = materialize(
        user_owners.groupBy(user)
        .agg(count_if(user == owner).alias("owned_cnt"))
        .join(
            connected_components(edges).withColumnRenamed("node", "user_custom_id"),
            "user_custom_id",
            "left",
        )
        .withColumn("component", coalesce("component", user))
    )
    groups = members.groupBy("component").agg(
        F.min(user).alias("group_id"),
        count("*").alias("user_cnt"),
        F.sum("owned_cnt").alias("cookie_cnt"),
    )
    user_groups = salted_lookup_join(members, groups, "component", ["user_custom_id"])
    return user_groups.select(user, "group_id", "user_cnt", "cookie_cnt")
