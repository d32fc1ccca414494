"""Find connected components of similar documents within candidate groups, without materializing all pairs.

Each task processes a bounded tile of one group. It only compares documents that are not yet connected and emits at
most one edge per document, so a large group of near-duplicates costs about one comparison per member. Prefix filtering
splits large groups that only share boilerplate. Large components that are close but not connected are ruled out
using the union of each component's features.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.components import connected_components
from caseloom.llm.joins import MaterializedFrame, skew_aware_join, store

# Takes a tile and returns a function that flags which of the given rows are similar to a probe row.
Comparator = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
# Comparisons are quadratic in a block's row count, so each row counts as at least this many bytes.
_MIN_ROW_BYTES = 4096
# Fraction and minimum number of a block's members that are replicated to a second block.
_OVERLAP, _LEAST_OVERLAP = 1 / 8, 32
# Relax bounds by this amount so that rounding errors cannot drop an edge.
_ROUNDING_TOLERANCE = "1e-6"
_SINGLETON_COMPONENT_EXPRS = ("doc_id AS component_id", "true AS probing")


class JaccardComparator(NamedTuple):
    """Matches texts whose ``features`` sets have a Jaccard similarity of at least ``similarity``."""

    compare: Comparator
    features: Column
    similarity: float


def find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of each ``bucket`` with multiple documents, adding its ``size`` and lowest id as ``first``.

    Buckets with identical members get the same ``group``.
    """
    bucket_stats = store(
        entries.groupBy("bucket")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(doc_id) AS first"),
            F.expr("bit_xor(xxhash64(doc_id)) AS members"),
        )
        .filter("size > 1")
        .selectExpr(
            "bucket", "size", "first", "xxhash64(size, first, members) AS group"
        )
    )
    return skew_aware_join(entries, bucket_stats, "bucket").drop("bucket")


def prefilter_groups(
    members: DataFrame, sketches: DataFrame, compare: Comparator, block_bytes: int
) -> MaterializedFrame:
    """Return the connected components of the ``find_candidate_buckets`` pairs not ruled out by their ``sketches``.

    This is only an optimization to avoid fetching texts. Groups too large for one task have too many pairs to check
    here, so they pass through unfiltered and their pairs are estimated later, in ``cluster_groups``.
    """
    candidates = store(members.distinct())
    fits_in_task = f"size <= {block_bytes // _MIN_ROW_BYTES}"
    tiles = (
        sketches.join(candidates.lookup, "doc_id")
        .filter(fits_in_task)
        .selectExpr("*", "0 AS tile", *_SINGLETON_COMPONENT_EXPRS)
    )
    unfiltered_edges = candidates.rows.filter(
        f"NOT {fits_in_task} AND first < doc_id"
    ).select("doc_id", "first")
    return connected_components(_link_tiles(tiles, compare).union(unfiltered_edges))


def cluster_groups(
    members: DataFrame, texts: DataFrame, jaccard: JaccardComparator, block_bytes: int
) -> MaterializedFrame:
    """Return the connected components of all similar pairs within disjoint groups, given as ``group`` and ``doc_id``.

    A group with more than ``block_bytes`` of ``text`` is split into blocks, which overlap slightly so that their
    components merge. If the group still has multiple components, a second pass finds all edges between them.
    """
    members = store(texts.join(store(members).lookup, "doc_id")).rows
    large_groups = _count_blocks(members, block_bytes, "blocks", at_least=2)
    blocked = _assign_blocks(members, large_groups)
    is_replicated = f"pmod(hash(doc_id), 1000) < 1000 * greatest({_OVERLAP}D, {_LEAST_OVERLAP} * blocks / rows_in_blocks)"
    tile_ids_expr = (
        f"IF(block > 0 AND {is_replicated}, array(block, block DIV 2), array(block))"
    )
    edges = _link_tiles(
        blocked.selectExpr(
            "*", f"explode({tile_ids_expr}) AS tile", *_SINGLETON_COMPONENT_EXPRS
        ),
        jaccard.compare,
    )
    if not large_groups.size:
        return store(edges.distinct())

    components = connected_components(edges)
    labelled = blocked.filter("blocks > 1").join(components.lookup, "doc_id", "left")
    labelled = labelled.selectExpr(
        "group", "doc_id", "text", "coalesce(component_id, doc_id) AS component_id"
    )
    groups = labelled.groupBy("group").agg(
        F.expr("min(component_id) < max(component_id) AS is_divided")
    )
    disconnected_groups = store(groups.filter("is_divided").select("group"))
    if not disconnected_groups.size:
        return components

    labelled = store(skew_aware_join(labelled, disconnected_groups, "group")).rows
    candidates = store(
        _build_candidate_groups(labelled, jaccard, block_bytes // _MIN_ROW_BYTES)
    ).rows
    probed_groups = store(candidates.filter("central").select("group").distinct())
    if not probed_groups.size:
        return components

    labelled = labelled.drop("group").join(
        store(skew_aware_join(candidates, probed_groups, "group")).lookup, "doc_id"
    )
    new_edges = store(
        _link_tiles(
            _build_remaining_tiles(store(labelled).rows, block_bytes), jaccard.compare
        )
    )
    return (
        connected_components(components.rows.union(new_edges.rows))
        if new_edges.size
        else components
    )


def _count_blocks(
    members: DataFrame, block_bytes: int, name: str, at_least: int = 1
) -> MaterializedFrame:
    count_expr = f"ceil(sum(greatest(octet_length(text), {_MIN_ROW_BYTES})) / {block_bytes}) AS {name}"
    counts = members.groupBy("group").agg(
        F.expr(count_expr), F.expr(f"count(*) AS rows_in_{name}")
    )
    return store(counts.filter(f"{name} >= {at_least}"))


def _assign_blocks(members: DataFrame, large_groups: MaterializedFrame) -> DataFrame:
    with_block_counts = skew_aware_join(members, large_groups, "group", "left").fillna(
        {"blocks": 1}
    )
    return with_block_counts.selectExpr("*", "pmod(xxhash64(doc_id), blocks) AS block")


def _build_candidate_groups(
    members: DataFrame, jaccard: JaccardComparator, max_rare_count: int
) -> DataFrame:
    """Build smaller candidate groups that still cover every similar pair across components.

    Each pair shares a group in which the smaller set is ``central`` (probe side) and the other is ``hosting`` (build
    side). A feature is frequent if more than ``max_rare_count`` members have it. A pair shares either a rare feature
    or only frequent ones.
    """
    profiles = store(_build_feature_profiles(members, jaccard, max_rare_count)).rows
    roles = _group_by_rare_features(profiles).unionByName(
        _group_by_frequent_features(profiles)
    )
    return roles.groupBy("group", "doc_id").agg(
        *(F.bool_or(role).alias(role) for role in ("central", "hosting"))
    )


def _build_feature_profiles(
    members: DataFrame, jaccard: JaccardComparator, max_rare_count: int
) -> DataFrame:
    """Return each member's ``rare`` and ``frequent`` features that also occur in another component, rarest first.

    ``as_either`` is the minimum overlap required for any match, and ``as_smaller`` the minimum for a match with a set
    at least as large. Each large component is its own ``family``; the remaining members of a group share one.
    """
    threshold = jaccard.similarity
    large_components = store(
        members.groupBy("component_id")
        .count()
        .filter(f"count > {max_rare_count * _OVERLAP}")
    )
    feature_sets = skew_aware_join(
        members, large_components, "component_id", "left"
    ).select(
        *(
            "group",
            "doc_id",
            "component_id",
            F.xxhash64("text").alias("row"),
            jaccard.features.alias("hashes"),
        ),
        F.expr("xxhash64(group, IF(count > 0, component_id, NULL)) AS family"),
    )
    entries = store(feature_sets).rows.selectExpr(
        "* EXCEPT (hashes)", "size(hashes) AS size", "explode(hashes) AS feature"
    )
    entries = entries.withColumn("feature", F.xxhash64("group", "feature"))
    feature_stats = entries.groupBy("feature").agg(
        F.count("*").alias("count"), *_component_range_aggs()
    )
    return (
        skew_aware_join(
            entries,
            store(feature_stats.filter("least < greatest").select("feature", "count")),
            "feature",
        )
        .groupBy("family", "component_id", "doc_id", "row", "size")
        .agg(F.expr("sort_array(collect_set(struct(count, feature))) AS shared"))
        .selectExpr(
            *("family", "component_id", "doc_id", "size"),
            f"filter(shared, entry -> entry.count <= {max_rare_count}).feature AS rare",
            f"filter(shared, entry -> entry.count > {max_rare_count}).feature AS frequent",
            f"int(ceil(size * {threshold}D - {_ROUNDING_TOLERANCE})) AS as_either",
            f"int(ceil(size * {2 * threshold / (1 + threshold)}D - {_ROUNDING_TOLERANCE})) AS as_smaller",
            f"size(frequent) * {(1 + threshold) / threshold}D - size + {_ROUNDING_TOLERANCE} AS largest_partner",
        )
        .filter("size(rare) + size(frequent) >= as_either")
    )


def _group_by_rare_features(profiles: DataFrame) -> DataFrame:
    """Apply prefix filtering: sets with overlap n share a feature outside each one's last n - 1 (Xiao et al., 2008)."""
    entries = profiles.selectExpr(
        "*",
        "size(rare) + size(frequent) AS shared",
        "posexplode(rare) AS (place, bucket)",
    )
    prefixes = entries.filter("place <= shared - as_either").selectExpr(
        "doc_id", "bucket", "place <= shared - as_smaller AS central"
    )
    return find_candidate_buckets(store(prefixes).rows).selectExpr(
        "group", "doc_id", "central", "true AS hosting"
    )


def _group_by_frequent_features(profiles: DataFrame) -> DataFrame:
    """Pair a member with a family only if it overlaps enough with the union of the family's build-side features.

    This needs one count per member and family, and avoids comparing two large families just below the threshold.
    """
    build_side = profiles.filter("size(frequent) >= as_either")
    build_features = build_side.selectExpr(
        "family", "component_id", "largest_partner", "explode(frequent) AS feature"
    )
    family_features = store(
        build_features.groupBy("family", "feature").agg(
            F.max("largest_partner").alias("room"), *_component_range_aggs()
        )
    )
    probe_features = build_side.filter("size(frequent) >= as_smaller").selectExpr(
        "doc_id", "component_id", "size", "as_smaller", "explode(frequent) AS feature"
    )
    probe_side = (
        skew_aware_join(probe_features, family_features, "feature")
        .filter("size <= room AND (least != component_id OR greatest != component_id)")
        .groupBy("family", "doc_id", "as_smaller")
        .count()
        .filter("count >= as_smaller")
    )
    return probe_side.selectExpr(
        "family AS group", "doc_id", "true AS central", "false AS hosting"
    ).union(build_side.selectExpr("family", "doc_id", "false", "true"))


def _component_range_aggs() -> list[Column]:
    return [
        F.min("component_id").alias("least"),
        F.max("component_id").alias("greatest"),
    ]


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build second-pass tiles by pairing each group's build-side blocks with its probe-side batches.

    Any missing edge connects a ``central`` member to a ``hosting`` one and has an endpoint outside the largest
    component. Each group uses the plan with fewer comparisons: ``central`` members probe ``hosting`` members, or
    members outside the largest component probe all members.
    """
    plans = store(
        members.groupBy("group", "component_id")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(central) AS centrals"),
            F.expr("count_if(hosting) AS hosts"),
        )
        .groupBy("group")
        .agg(
            F.expr("max(struct(size, component_id)).component_id AS main"),
            F.expr(
                "sum(centrals) * (sum(hosts) / sum(size)) < sum(size) - max(size) AS by_role"
            ),
        )
    )
    with_plans = skew_aware_join(members, plans, "group")
    build_side = with_plans.filter("hosting OR NOT by_role")
    probe_side = with_plans.filter("IF(by_role, central, component_id != main)")
    large_groups = _count_blocks(build_side, block_bytes, "blocks", at_least=2)
    batch_counts = _count_blocks(probe_side, block_bytes, "batches")
    probe_tiles = skew_aware_join(
        _assign_blocks(probe_side, large_groups), batch_counts, "group"
    ).selectExpr(
        "*",
        "explode(transform(sequence(0, blocks - 1), host -> host * batches + pmod(xxhash64(doc_id), batches))) AS tile",
        "true AS probing",
    )
    build_tiles = skew_aware_join(
        _assign_blocks(build_side, large_groups), batch_counts, "group"
    ).selectExpr(
        "*",
        "explode(sequence(block * batches, (block + 1) * batches - 1)) AS tile",
        "false AS probing",
    )
    return probe_tiles.unionByName(build_tiles)


def _link_tiles(tiles: DataFrame, compare: Comparator) -> DataFrame:
    def merge_components(tile: pa.Table) -> pa.Table:
        is_similar = compare(tile)
        initial_labels = tile["component_id"].to_numpy()
        labels = initial_labels.copy()
        unvisited = np.ones(len(tile), bool)
        for row in np.flatnonzero(tile["probing"].to_numpy()).tolist():
            unvisited[row] = False
            candidates = np.flatnonzero(unvisited & (labels != labels[row]))
            if len(candidates) and len(
                matches := candidates[is_similar(row, candidates)]
            ):
                merged_labels = labels[np.append(matches, row)]
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        changed = labels != initial_labels
        return pa.table(
            {"doc_id": initial_labels[changed], "component_id": labels[changed]}
        )

    return tiles.groupBy("group", "tile").applyInArrow(
        merge_components, "doc_id long, component_id long"
    )
