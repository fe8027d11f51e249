"""Cluster similar items from hash buckets using only DataFrame operations.

Two items are linked if they share a bucket and match. The clusters are exactly the connected components
of those links, computed without enumerating all pairs within a cluster:

1. Compare each item with the leader (lowest node id) of each of its buckets. This connects most near duplicates.
2. In buckets that still contain several components, compare the items outside the largest component with the
   items of other components. No other pair could change the result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from swipewatch.llm.workspace import Workspace
from swipewatch.operators.skew import salted_lookup_join

# Large buckets are split into tiles of about this many items to spread them across tasks.
_TILE_ITEMS = 256
# Up to this size, enumerating a bucket's pairs is cheaper than screening the whole bucket.
_SMALL_BUCKET_SIZE = 16


@dataclass(frozen=True)
class PairMatcher:
    """Callbacks for comparing two items. ``may_match`` prefilters on sketches, then ``matches`` verifies contents.

    ``load`` adds the ``content`` column to a subset of the item table. If sketches would pass many false positives,
    ``screen_crowds`` replaces the prefilter in large buckets: given members with ``bucket, node, component, main,
    content``, it returns ``one, other`` pairs that yield the same components as the full set of matches.
    """

    load: Callable[[DataFrame], DataFrame]
    may_match: Callable[[Column, Column], Column]
    matches: Callable[[Column, Column], Column]
    screen_crowds: Callable[[DataFrame], DataFrame] | None = None


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    joined = salted_lookup_join(
        df, labels.toDF(column, "_label"), column, xxhash64(*df.columns)
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _cross_component_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(links, "one", labels), "other", labels).filter(
        "one != other"
    )
    return relabelled.select(
        greatest("one", "other").alias("one"), least("one", "other").alias("other")
    ).distinct()


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, component`` for each endpoint of materialized ``one, other`` links, using node ids as labels.

    In each round, every node takes the minimum label in its neighbourhood, and nodes sharing a label are contracted.
    Ordering by id collapses a star around a leader in one round; a random order in every third round halves chains.
    """
    endpoint_pairs = [
        struct(col(a).alias("node"), col(b).alias("seen"))
        for a, b in product(links.columns, repeat=2)
    ]
    round_labels = []
    for round_index in count():
        sort_key = (
            xxhash64("seen", lit(round_index)) if round_index % 3 == 2 else col("seen")
        )
        neighbours = links.select(inline(array(*endpoint_pairs))).groupBy("node")
        round_labels.append(
            workspace.store(neighbours.agg(min_by("seen", sort_key).alias("component")))
        )
        links = workspace.store(_cross_component_links(links, round_labels[-1]))
        if links.isEmpty():
            break
    labels = round_labels.pop()
    while round_labels:
        labels = workspace.store(_relabel(round_labels.pop(), "component", labels))
    return labels


def merge_components(
    labels: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``node, component`` after merging components along materialized links. Unlabelled nodes are singletons."""
    merged = connected_components(links, workspace)
    return _relabel(labels, "component", merged).union(
        merged.join(labels, "node", "left_anti")
    )


def _select_side(loaded_items: DataFrame, side: str, *columns: str) -> DataFrame:
    return loaded_items.select(
        col("node").alias(side),
        *(col(name).alias(f"{side}_{name}") for name in columns),
    )


def _verify_pairs(
    pairs: DataFrame, loaded_items: DataFrame, matcher: PairMatcher
) -> DataFrame:
    """Return the matching ``one, other`` pairs. They carry ``one_sketch``, so content is shuffled only for likely pairs."""
    other_side = _select_side(loaded_items, "other", "sketch", "content")
    candidates = salted_lookup_join(
        pairs, other_side, "other", xxhash64("one", "other"), "inner"
    )
    candidates = candidates.filter(
        matcher.may_match(col("one_sketch"), col("other_sketch"))
    )
    loaded_pairs = candidates.join(_select_side(loaded_items, "one", "content"), "one")
    return loaded_pairs.filter(
        matcher.matches(col("one_content"), col("other_content"))
    ).select("one", "other")


def _filter_mixed_buckets(
    members: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return members of buckets that span several components, ignoring the leader. ``main`` is the largest component."""
    labelled = workspace.store(
        members.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        max_by("component", struct("count", "component")).alias("main"),
        F.sum("count").alias("size"),
        F.count("*").alias("components"),
    )
    mixed_buckets = workspace.store(
        bucket_stats.filter("components > 1").drop("components")
    )
    return workspace.store(
        salted_lookup_join(
            labelled, mixed_buckets, "bucket", xxhash64("bucket", "node"), "inner"
        )
    )


def _candidate_pairs(members: DataFrame, matcher: PairMatcher) -> DataFrame:
    """Return the pairs that share a bucket, belong to different components and pass the sketch prefilter."""
    num_tiles = ceil(col("size") / _TILE_ITEMS)
    tiled_members = members.withColumn("tile", pmod(xxhash64("node"), num_tiles)).alias(
        "one"
    )
    tile = explode(sequence(lit(0), num_tiles - 1))
    non_main_members = (
        members.filter("component != main").withColumn("tile", tile).alias("other")
    )
    pairs = tiled_members.join(non_main_members, ["bucket", "tile"])
    pairs = pairs.filter("one.component = one.main or one.component < other.component")
    pairs = pairs.filter(matcher.may_match(col("one.sketch"), col("other.sketch")))
    return pairs.selectExpr(
        "one.node as one", "other.node as other", "one.sketch as one_sketch"
    )


def _remaining_pairs(
    members: DataFrame,
    loaded_items: DataFrame,
    matcher: PairMatcher,
    workspace: Workspace,
) -> DataFrame:
    if matcher.screen_crowds is None:
        return _candidate_pairs(members, matcher).distinct()
    is_small = col("size") <= _SMALL_BUCKET_SIZE
    large_buckets = workspace.store(
        members.filter(~is_small)
        .drop("sketch")
        .join(loaded_items.select("node", "content"), "node")
    )
    screened_pairs = matcher.screen_crowds(large_buckets).join(
        _select_side(loaded_items, "one", "sketch"), "one"
    )
    return (
        _candidate_pairs(members.filter(is_small), matcher)
        .unionByName(screened_pairs)
        .distinct()
    )


def cluster_similar_items(
    items: DataFrame, buckets: Column, matcher: PairMatcher, workspace: Workspace
) -> DataFrame:
    """Return ``node, component`` for each item linked to at least one other item.

    ``items`` must be materialized and have a unique integer ``node`` and a ``sketch``. ``buckets`` evaluates to
    each item's array of bucket keys.
    """
    bucket_entries = items.select("node", explode(buckets).alias("bucket"))
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    leaders = workspace.store(bucket_stats.filter("size > 1").drop("size"))
    if leaders.isEmpty():
        return leaders.toDF("node", "component")
    members = workspace.store(
        salted_lookup_join(bucket_entries, leaders, "bucket", "node", "inner").filter(
            "node != leader"
        )
    )
    candidate_nodes = members.select("node").union(leaders.select("leader")).distinct()
    loaded_items = workspace.store(
        matcher.load(items.join(candidate_nodes, "node", "left_semi")).select(
            "node", "sketch", "content"
        )
    )
    members = members.join(loaded_items.select("node", "sketch"), "node")

    leader_pairs = members.selectExpr(
        "node as one", "leader as other", "sketch as one_sketch"
    ).distinct()
    labels = connected_components(
        workspace.store(
            _verify_pairs(workspace.store(leader_pairs), loaded_items, matcher)
        ),
        workspace,
    )

    pairs = workspace.store(
        _remaining_pairs(
            _filter_mixed_buckets(members, labels, workspace),
            loaded_items,
            matcher,
            workspace,
        )
    )
    if pairs.isEmpty():
        return labels
    links = workspace.store(_verify_pairs(pairs, loaded_items, matcher))
    if links.isEmpty():
        return labels
    return merge_components(
        labels, workspace.store(_cross_component_links(links, labels)), workspace
    )
