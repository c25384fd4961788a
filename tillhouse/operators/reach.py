"""Exact distinct counts across a many-to-many relationship, limiting join fan-out on hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup, skew_inner_join
from tillhouse.storage.scratch import materialize

# Affects only the join strategy, not the result. Keys linked to fewer groups are joined directly.
_HUB_MIN_GROUPS = 128


def count_reachable(
    links: DataFrame, members: DataFrame, group_col: str, join_key: str, member_col: str
) -> DataFrame:
    """Count the distinct members linked to each group, e.g. a city's orders through its customers.

    `links` holds distinct (group_col, join_key) rows and `members` holds (join_key, member_col) rows, with no nulls.
    Returns `group_col` and a `reached` count for each group with at least one member.

    Joining on a hub (a join key shared by many groups) would duplicate all its members for each of those groups.
    Instead, each group starts from the precomputed member count of its largest hub (its anchor) and adds
    only the members that are not in that hub.
    """
    hub_keys = (
        links.groupBy(join_key)
        .count()
        .filter(F.col("count") >= _HUB_MIN_GROUPS)
        .select(join_key)
    )
    if hub_keys.isEmpty():
        return (
            skew_inner_join(members, links, join_key)
            .groupBy(group_col)
            .agg(F.count_distinct(member_col).alias("reached"))
        )

    hub_members = materialize(
        join_lookup(
            members, materialize(hub_keys, "hubs"), join_key, "left_semi"
        ).distinct(),
        "hub-members",
    )
    largest_hubs = (
        join_lookup(links, hub_members.groupBy(join_key).count(), join_key, "inner")
        .groupBy(group_col)
        .agg(
            F.max(F.struct("count", join_key))[join_key].alias("anchor"),
            F.max("count").alias("reached"),
        )
    )
    largest_hubs = materialize(largest_hubs, "anchors")
    other_links = join_lookup(links, largest_hubs.drop("reached"), group_col).filter(
        ~F.col(join_key).eqNullSafe(F.col("anchor"))
    )
    extra_members = (
        skew_inner_join(members, other_links, join_key)
        .select(group_col, "anchor", member_col)
        .distinct()
        .join(
            hub_members.select(F.col(join_key).alias("anchor"), member_col, join_key),
            ["anchor", member_col],
            "left",
        )
        .filter(F.col(join_key).isNull())
        .select(group_col, F.lit(1).alias("reached"))
    )
    return (
        extra_members.unionByName(largest_hubs.drop("anchor"))
        .groupBy(group_col)
        .agg(F.sum("reached").alias("reached"))
    )
