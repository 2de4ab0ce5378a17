"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

1. Compute a fingerprint and one bucket per band for each text. Texts with equal fingerprints become one *node*.
2. Merge buckets with multiple nodes into candidate *groups*, so that a node sharing many buckets with its
   near duplicates is shuffled only once. Every bucket is fully contained in one group.
3. Split groups into blocks of bounded size. Each task verifies a *tile* of two blocks and emits one edge
   per node instead of all pairs. Tiles of adjacent blocks are enough to connect a large set of duplicates.
4. In groups with more than two blocks, compare nodes outside the largest cluster against every block, unless
   a similarity upper bound rules them out. This resolves every candidate pair in every bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from cratebook.llm.corpus import document_key, map_texts, join_decisions
from cratebook.llm.probminhash import ShingleSets, probability_jaccard, similarity_bound
from cratebook.llm.words import to_list_array, lengths_to_offsets, expand_ranges
from cratebook.operators.components import label_components
from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize

# Fixed cost, in shingles, added to each node's size. This also bounds the number of nodes per block.
NODE_OVERHEAD = 100
# Prevents floating-point error from dropping pairs that are exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 6 in 100,000 pairs at similarity 0.8, and 3 in 10^11 at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_shingles: int = 400_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by a similarity at or above the threshold.

    Returns one row per row of ``docs``, including duplicate rows: ``doc_id``, ``text_hash``, ``class_id`` (the
    smallest id in the cluster), ``class_size`` in rows, and ``keep``, which flags the document with that id.
    Texts are compared in full, without truncation. Texts with no words, including null, match only identical texts.
    """
    doc_key = document_key()
    sketches = materialize(_compute_sketches(docs, config))
    first_doc = F.min(struct(col("doc_id").isNull().alias("unnamed"), *doc_key)).alias(
        "first"
    )
    nodes = sketches.groupBy("node", "size").agg(
        first_doc, F.count("*").alias("rows"), first("buckets").alias("buckets")
    )
    nodes = materialize(nodes)
    members = materialize(_build_candidate_groups(nodes))
    shingle_sets = materialize(
        _compute_shingle_sets(docs, nodes.join(members, "node", "left_semi"), config)
    )
    shingle_sets = shingle_sets.dropDuplicates(
        ["node"]
    )  # A node's first document may have duplicate rows

    block_counts = materialize(
        members.groupBy("group").agg(
            _count_required_blocks(lit(True), config).alias("blocks")
        )
    )
    edges = materialize(
        _verify_candidate_pairs(
            _build_adjacent_tiles(members, block_counts), shingle_sets, config
        )
    )
    labels = label_components(edges)
    if not (large_groups := block_counts.filter("blocks > 2")).isEmpty():
        unresolved_members = _with_cluster_labels(
            lookup_join(members, large_groups, "group", "left_semi"), labels
        )
        tiles = _build_remaining_tiles(
            materialize(
                _filter_by_similarity_bound(unresolved_members, shingle_sets, config)
            ),
            config,
        )
        labels = label_components(
            labels.toDF(*edges.columns).union(
                _verify_candidate_pairs(tiles, shingle_sets, config)
            )
        )

    labelled_nodes = _with_cluster_labels(nodes.select("node", "first", "rows"), labels)
    clusters = labelled_nodes.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("rows").alias("class_size")
    )
    assignments = lookup_join(
        sketches,
        lookup_join(labelled_nodes.select("node", "label"), clusters, "label"),
        "node",
    )
    is_representative = F.expr(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    )
    return assignments.select(
        *doc_key,
        col("first.doc_id").alias("class_id"),
        "class_size",
        is_representative.alias("keep"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per :func:`cluster_near_duplicates` cluster, even if the kept document has duplicate rows."""
    doc_key = document_key()
    duplicates = cluster_near_duplicates(docs, config).filter("class_size > 1")
    dedup_decisions = materialize(
        duplicates.groupBy(*doc_key, "keep").count().filter("NOT keep OR count > 1")
    )
    unique_docs = join_decisions(docs, dedup_decisions, doc_key, "left_anti").select(
        "document.*"
    )
    if (repeated_representatives := dedup_decisions.filter("keep")).isEmpty():
        return unique_docs
    return unique_docs.union(
        join_decisions(docs, repeated_representatives, doc_key, "left_semi")
        .dropDuplicates(list(doc_key))
        .select("document.*")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> list:
        shingle_sets = ShingleSets.of(texts, config.shingle_words)
        nonempty_rows = np.flatnonzero(shingle_sets.sizes)
        buckets = shingle_sets.band_buckets(config.bands, config.band_registers)[
            nonempty_rows
        ].ravel()
        return [
            shingle_sets.fingerprints(),
            shingle_sets.sizes,
            to_list_array(nonempty_rows.repeat(config.bands), buckets, len(texts)),
        ]

    doc_key = document_key()
    keyed_docs = docs.select(
        *(expr.alias(name) for name, expr in doc_key.items()), "text"
    )
    sketches = map_texts(
        keyed_docs,
        sketch_texts,
        "node bigint, size bigint, buckets array<bigint>",
        keep=list(doc_key),
    )
    return sketches.withColumn("node", F.expr("if(size > 0, node, text_hash)"))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Merge LSH buckets into candidate groups, returning ``group``, ``node`` and ``size``.

    A bucket's ``hub`` is its smallest node. Its group is the smallest hub of all buckets containing that node.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("nodes")
    )
    hubs = bucket_stats.filter("nodes > 1").drop("nodes")
    node_hubs = materialize(
        lookup_join(node_buckets, hubs, "bucket", "inner")
        .select("node", "hub")
        .distinct()
    )
    groups = node_hubs.groupBy("node").agg(F.min("hub").alias("group"))
    members = (
        lookup_join(node_hubs, groups, {"hub": "node"})
        .select("group", "node")
        .distinct()
    )
    return members.join(nodes.select("node", "size"), "node")


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each node's ``shingles`` and their ``counts`` by re-reading its first document."""

    def shingle_texts(texts: pa.Array) -> list:
        shingle_sets = ShingleSets.of(texts, config.shingle_words)
        return [
            to_list_array(shingle_sets.rows(), values, len(texts))
            for values in (shingle_sets.shingles.view(np.int64), shingle_sets.counts)
        ]

    first_docs = join_decisions(
        docs, materialize(nodes.select("first.*", "node")), document_key(), "inner"
    )
    texts = first_docs.select("node", "document.text")
    return map_texts(
        texts, shingle_texts, "shingles array<bigint>, counts array<int>", keep=["node"]
    )


def _count_required_blocks(condition: Column, config: SimilarityConfig) -> Column:
    return ceil(
        F.sum(when(condition, col("size") + NODE_OVERHEAD).otherwise(0))
        / config.block_shingles
    )


def _with_cluster_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(df, labels, "node").withColumn(
        "label", coalesce("label", "node")
    )


def _build_adjacent_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign blocks n and n + 1 of each group to tile n. A group of up to two blocks fits in a single tile."""
    block = pmod("node", "blocks")
    tiles = sequence(
        greatest(block - 1, lit(0)), least(block, greatest(col("blocks") - 2, lit(0)))
    )
    members_with_blocks = lookup_join(members, block_counts, "group")
    return members_with_blocks.select(
        "group", "node", col("node").alias("label"), tiles.alias("tiles")
    )


def _filter_by_similarity_bound(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members whose :func:`similarity_bound` against the other clusters in their group meets the threshold.

    The bound counts every shingle shared with another cluster, at its maximum probability mass in any member.
    This prunes texts that only share a passage, as well as heavily edited copies.
    """
    total_weight = aggregate(
        "counts", lit(0.0), lambda acc, count: acc + 1 + log(count)
    ).alias("total")
    weighted_members = members.join(shingle_sets.select("*", total_weight), "node")
    member_shingles = weighted_members.select(
        *members.columns, "total", inline(arrays_zip("shingles", "counts"))
    ).selectExpr(
        *members.columns,
        "xxhash64(group, shingles) AS shingle",
        "(1 + ln(counts)) / total AS mass",
    )
    max_masses = member_shingles.groupBy("shingle").agg(
        F.expr("if(min(label) = max(label), NULL, max(mass)) AS most_mass")
    )
    shared_by_member = lookup_join(
        member_shingles, max_masses.dropna(), "shingle", "inner"
    ).groupBy(*members.columns)
    member_mass = F.sum("mass")
    other_mass = least(F.sum("most_mass"), lit(1.0))
    bounds = shared_by_member.agg(
        (
            member_mass
            * other_mass
            / (member_mass + other_mass - member_mass * other_mass)
        ).alias("bound")
    )
    return bounds.filter(col("bound") >= config.threshold - FLOAT_TOLERANCE).drop(
        "bound"
    )


def _build_remaining_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each block outside a group's largest cluster with every other block.

    Blocks of the largest cluster are never paired with each other.
    """
    cluster_sizes = members.groupBy("group", "label").agg(F.sum("size").alias("size"))
    largest_clusters = cluster_sizes.groupBy("group").agg(
        F.max(struct("size", "label"))["label"].alias("largest")
    )
    flagged_members = materialize(
        lookup_join(members, largest_clusters, "group").withColumn(
            "outside", F.expr("label != largest")
        )
    )
    block_counts = flagged_members.groupBy("group").agg(
        _count_required_blocks(col("outside"), config).alias("outer_blocks"),
        _count_required_blocks(~col("outside"), config).alias("inner_blocks"),
    )
    members_with_blocks = lookup_join(
        flagged_members, block_counts.filter("outer_blocks > 0"), "group", "inner"
    ).withColumn(
        "block",
        F.expr(
            "if(outside, pmod(node, outer_blocks), outer_blocks + pmod(node, inner_blocks))"
        ),
    )
    other_blocks = F.expr(
        "array_remove(sequence(0, outer_blocks + if(outside, inner_blocks, 0) - 1), block)"
    )
    tiles = transform(
        other_blocks, lambda other_block: sort_array(array("block", other_block))
    )
    return members_with_blocks.select("group", "node", "label", tiles.alias("tiles"))


def _verify_candidate_pairs(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _merge_tile_clusters(tile, config.threshold - FLOAT_TOLERANCE)

    members_with_shingles = shingle_sets.join(members.hint("shuffle_hash"), "node")
    tiles = members_with_shingles.select(
        "group", explode("tiles").alias("tile"), "node", "label", "shingles", "counts"
    )
    return tiles.groupBy("group", "tile").applyInArrow(
        verify_tile, "node bigint, other bigint"
    )


def _merge_tile_clusters(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge the clusters of similar nodes in a tile, returning edges from each merged label to its new label.

    Pairs that already share a label are skipped. Two upper bounds prune most others before the exact comparison.
    """
    shingles, counts = (tile[name].combine_chunks() for name in ("shingles", "counts"))
    shingle_sets = ShingleSets(
        shingles.value_lengths().to_numpy(),
        shingles.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
    rows = shingle_sets.rows()
    offsets = lengths_to_offsets(shingle_sets.sizes)
    weights = shingle_sets.weights()
    mass = weights / np.bincount(rows, weights)[rows]
    _, columns, doc_freqs = np.unique(
        shingle_sets.shingles, return_inverse=True, return_counts=True
    )
    shared_mass = np.bincount(rows, mass * (doc_freqs[columns] > 1))

    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    unvisited = np.ones(len(initial_labels), bool)
    row_mass = np.zeros(len(doc_freqs))
    for row in np.argsort(-shared_mass):
        unvisited[row] = False
        passes_bound = similarity_bound(shared_mass[row], shared_mass) >= threshold
        if not len(
            candidates := np.flatnonzero(
                unvisited & passes_bound & (labels != labels[row])
            )
        ):
            continue
        row_slice = slice(*offsets[row : row + 2])
        candidate_entries = expand_ranges(
            offsets[candidates], shingle_sets.sizes[candidates]
        )
        row_mass[columns[row_slice]] = mass[row_slice]
        x = row_mass[columns[candidate_entries]]
        candidate_offsets = lengths_to_offsets(shingle_sets.sizes[candidates])
        y = mass[candidate_entries] * (x > 0)
        row_mass[columns[row_slice]] = 0
        bounds = similarity_bound(
            np.add.reduceat(x, candidate_offsets[:-1]),
            np.add.reduceat(y, candidate_offsets[:-1]),
        )
        for i in np.flatnonzero(bounds >= threshold):
            new_label, old_label = sorted((labels[row], labels[candidates[i]]))
            shared_indices = candidate_offsets[i] + np.flatnonzero(
                x[candidate_offsets[i] : candidate_offsets[i + 1]]
            )
            if (
                new_label != old_label
                and probability_jaccard(x[shared_indices], y[shared_indices])
                >= threshold
            ):
                labels[labels == old_label] = new_label
    changed = labels != initial_labels
    return pa.table({"node": initial_labels[changed], "other": labels[changed]})
