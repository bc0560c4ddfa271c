"""Detect near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical shingle sets are deduplicated into one node.
2. Chosen-path search generates candidate clusters of nodes.
3. Neighbouring nodes are grouped, and groups are split into blocks. In a multi-block group, texts close to a common
   centre form a separate group: a clique, whose links are counted without pairwise comparison.
4. A tile is a pair of blocks that are not in the same clique. It receives the texts of each block that share a
   cluster with the other block's group. Similarities are computed exactly, so there are no false positives, and each
   pair belongs to one tile, so no link is counted twice. Tiles return counts and a spanning forest, never the pairs.
5. The connected components of these forests and cliques are the duplicate classes.

Processing ``n`` close variants of one text therefore takes O(n) work. Less similar variants, whose links must be
verified individually, are compared with all the others in tiles of bounded size.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    lookup_join,
    skew_lookup_join,
)
from ratingflow.llm.batches import to_binary_array, split_batches
from ratingflow.llm.chosen_path import ChosenPathConfig, find_clusters
from ratingflow.llm.cliques import find_cliques
from ratingflow.llm.components import EDGE_BYTES, label_stars, merge_labels
from ratingflow.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    filter_and_deduplicate,
    select_keyed_texts,
)
from ratingflow.llm.partitions import compact_partitions
from ratingflow.llm.shingles import (
    SIGNATURE_LENGTH,
    jaccard_matrix,
    shingle_sets,
    signatures,
)
from ratingflow.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

SHINGLE_WORDS = 5
# Target number of texts per block. A block holds fewer if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000

_NODE = ["node", "copies", *ROW_KEY, "block"]
_NODE_BYTES = 64 + ROW_OVERHEAD_BYTES
_PARTNER_BYTES = 32
_SET_BYTES = 5 * SIGNATURE_LENGTH + _NODE_BYTES
_SHINGLE_BYTES = 8


def jaccard_join(
    docs: DataFrame,
    search_config: ChosenPathConfig = ChosenPathConfig(),
    shingle_words: int = SHINGLE_WORDS,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate class.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``class_id``, ``class_size``, ``n_links``, ``kept``.

    Two rows are linked if the similarity of their ``shingle_sets`` is at least the search threshold. ``n_links``
    counts a row's matches, including exact duplicates and repeated rows. A class is a connected component of the
    links. Its id is its smallest ``doc_id`` (nulls last), and that document is marked ``kept``. Null, empty and blank
    texts are duplicates of each other, and a text shorter than one shingle matches only its exact duplicates. Empty
    input returns no rows.
    """
    texts = select_keyed_texts(docs)

    def run_join() -> DataFrame:
        doc_signatures, n_docs = _materialize_and_count(
            _compute_signatures(texts, shingle_words), "signatures"
        )
        sets, n_sets = _materialize_and_count(
            _deduplicate_sets(doc_signatures, n_docs), "sets"
        )
        clusters, n_members = find_clusters(
            sets.select("node", "signature", "sketch"), n_sets, search_config
        )
        nodes = compact_partitions(
            _assign_groups(clusters, sets, block_texts),
            min(n_sets, n_members) * _NODE_BYTES,
        )
        nodes, n_nodes = _materialize_and_count(nodes, "neighbourhoods")
        node_blocks = _assign_blocks_with_cliques(
            texts, nodes, n_nodes, shingle_words, search_config.threshold
        )
        tiles, n_tile_texts = _build_tiles(
            texts,
            compact_partitions(
                _with_candidate_groups(node_blocks, clusters, n_members),
                n_nodes * _NODE_BYTES,
            ),
        )
        links = _verified(tiles, shingle_words, search_config.threshold).unionByName(
            _clique_links(node_blocks)
        )
        links, n_links = _materialize_and_count(
            compact_partitions(links, (n_tile_texts + n_nodes) * EDGE_BYTES), "links"
        )
        labelled_links = label_stars(links.withColumnRenamed("root", "centre"), n_links)
        return compact_partitions(
            _assign_duplicate_classes(
                doc_signatures, sets, labelled_links, n_docs - n_sets + n_nodes
            ),
            n_docs * _NODE_BYTES,
        )

    return materialize_with_cleanup(docs.sparkSession, "near-copies", run_join)


def drop_near_duplicates(
    docs: DataFrame, search_config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one document per ``jaccard_join`` class, preserving all columns."""
    return filter_and_deduplicate(docs, jaccard_join(docs, search_config))


def _materialize_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows, label)
    return materialized, metrics["rows"]


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            minhashes = signatures(sets).ravel()
            offsets = np.arange(len(sets) + 1) * SIGNATURE_LENGTH
            signature_columns = {
                "digest": pa.array(
                    [blake2b(shingles, digest_size=16).digest() for shingles in sets]
                ),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "signature": to_binary_array(minhashes, offsets),
                "sketch": to_binary_array(minhashes.astype(np.uint8), offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ROW_KEY} | signature_columns
            )

    schema = f"{ROW_KEY_SCHEMA}, digest binary, n_shingles bigint, signature binary, sketch binary"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _deduplicate_sets(signed: DataFrame, n_docs: int) -> DataFrame:
    """Return one node per distinct shingle set, with its document count (``copies``) and ``first`` document key."""
    first_key = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)).alias(
        "first"
    )
    shared_columns = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    )
    sets = signed.groupBy("digest").agg(
        F.count("*").alias("copies"), first_key, *shared_columns
    )
    # Hashing a single bigint is collision-free, so node ids are unique and randomly ordered.
    return compact_partitions(sets, n_docs * _SET_BYTES).withColumn(
        "node", F.xxhash64(F.monotonically_increasing_id())
    )


def _assign_groups(clusters: DataFrame, sets: DataFrame, block_texts: int) -> DataFrame:
    """Return each clustered node with its first document, its ``group`` and the block capacity it uses (``share``)."""
    capacity_used = F.greatest(
        F.lit(-(-BLOCK_SHINGLES // block_texts)), F.col("n_shingles")
    ).alias("share")
    nodes = clusters.groupBy("node").agg(F.min("hub").alias("group")).join(sets, "node")
    nodes = nodes.select(
        "node",
        "group",
        "digest",
        "copies",
        "first.doc_id",
        "first.text_hash",
        capacity_used,
    )
    return nodes.withColumn("in_clique", F.lit(False))


def _assign_blocks_with_cliques(
    texts: DataFrame,
    nodes: DataFrame,
    n_nodes: int,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Apply ``_assign_blocks``, moving the cliques found in multi-block groups into separate groups."""
    is_multi_block = F.col("n_blocks") > 1
    node_blocks, metrics = materialize_with_metrics(
        compact_partitions(_assign_blocks(nodes), n_nodes * _NODE_BYTES),
        "placed",
        crowded=F.count_if(is_multi_block),
        shingles=F.sum(F.when(is_multi_block, F.col("share"))),
    )
    if not metrics["crowded"]:
        return node_blocks
    blocks = _bundle_texts(
        texts,
        node_blocks.filter(is_multi_block).select(*_NODE),
        metrics["crowded"] * _NODE_BYTES,
        "block",
    )
    cliques = find_cliques(
        compact_partitions(blocks, metrics["shingles"] * _SHINGLE_BYTES),
        shingle_words,
        threshold,
    )
    with_cliques = nodes.join(materialize(cliques, "cliques"), "node", "left")
    regrouped = with_cliques.withColumns(
        {"group": F.coalesce("clique", "group"), "in_clique": F.isnotnull("clique")}
    )
    return materialize(
        compact_partitions(
            _assign_blocks(regrouped.drop("clique")), n_nodes * _NODE_BYTES
        ),
        "placed",
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add each node's ``block`` and its group's ``n_blocks``, ``n_documents`` and ``root`` (smallest node id)."""
    group_stats = nodes.groupBy("group").agg(
        F.ceil(F.sum("share") / BLOCK_SHINGLES).alias("n_blocks"),
        F.sum("copies").alias("n_documents"),
        F.min("node").alias("root"),
    )
    return lookup_join(nodes, group_stats, "group").withColumn(
        "block", _block_id(F.pmod(F.xxhash64("digest"), "n_blocks"))
    )


def _block_id(block_index: Column) -> Column:
    return F.xxhash64("group", block_index.cast("long"))


def _clique_links(node_blocks: DataFrame) -> DataFrame:
    """Return the links that ``_verified`` would find within each clique, without comparing texts."""
    n_links = (F.col("n_documents") - F.col("copies")).alias("n_links")
    return (
        node_blocks.filter("in_clique")
        .select("node", "root", n_links)
        .filter("n_links > 0")
    )


def _with_candidate_groups(
    node_blocks: DataFrame, clusters: DataFrame, n_members: int
) -> DataFrame:
    """Return the nodes that need pairwise comparison, with their candidate groups as ``partners``."""
    nodes = node_blocks.select(
        *_NODE, "in_clique", F.struct("group", "n_blocks").alias("own")
    )
    members = materialize(
        compact_partitions(
            clusters.drop("hub").join(nodes, "node"), n_members * _NODE_BYTES
        ),
        "members",
    )
    cluster_groups = members.groupBy("cluster").agg(
        F.collect_set("own").alias("all"),
        F.collect_set(F.when(F.col("core"), F.col("own"))).alias("of_core"),
    )
    candidate_groups = F.collect_set(
        F.when(F.col("core"), F.col("all")).otherwise(F.col("of_core"))
    )
    by_node = (
        lookup_join(members, cluster_groups, "cluster")
        .groupBy(*nodes.columns)
        .agg(F.flatten(candidate_groups).alias("met"))
    )
    groups_to_verify = F.filter(
        F.array_distinct("met"),
        lambda group: ~F.col("in_clique") | (group != F.col("own")),
    )
    return by_node.select(
        *_NODE, F.sort_array(groups_to_verify).alias("partners")
    ).filter(F.size("partners") > 0)


def _build_tiles(texts: DataFrame, nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return each block's text bundles, replicated per tile (``low``, ``high``), and the total replicated text count."""
    n_tiles = F.aggregate(
        "partners.n_blocks",
        F.lit(0).cast("long"),
        lambda total, n_blocks: total + n_blocks,
    )
    nodes, metrics = materialize_with_metrics(
        nodes, "partners", partners=F.sum(F.size("partners")), sent=F.sum(n_tiles)
    )
    n_bytes = (
        metrics["rows"] * _NODE_BYTES + (metrics["partners"] or 0) * _PARTNER_BYTES
    )
    by_group = _bundle_texts(texts, nodes, n_bytes, "block", "partners").select(
        "block", "texts", F.inline("partners")
    )
    replicated = by_group.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    partner_block = _block_id(F.col("number"))
    low = F.least("block", partner_block).alias("low")
    high = F.greatest("block", partner_block).alias("high")
    return replicated.select(low, high, "block", "texts"), metrics["sent"] or 0


def _bundle_texts(
    texts: DataFrame, nodes: DataFrame, n_bytes: int, *keys: str
) -> DataFrame:
    """Join ``nodes`` (of size ``n_bytes``) to their ``texts`` and collect them by ``keys``, which include the block."""
    nodes = broadcast_if_small(nodes, n_bytes)
    node_texts = texts.join(
        nodes, [texts[name].eqNullSafe(nodes[name]) for name in ROW_KEY]
    )
    return node_texts.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct("node", "copies", "text"))).alias("texts")
    )


def _verified(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Verify the candidate pairs in each tile using exact Jaccard similarity.

    For each linked node in a tile, returns its number of matching documents and the smallest node in its component.
    """

    def verify_tile(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pc.list_flatten(bundles["texts"]))
        rows = rows.append_column(
            "block", bundles["block"].take(pc.list_parent_indices(bundles["texts"]))
        )
        rows = rows.sort_by("node")
        sets = [
            shingles
            for batch in split_batches(rows.to_batches())
            for shingles in shingle_sets(batch["text"], shingle_words)
        ]
        nodes, copies, blocks = (
            rows[name].to_numpy() for name in ("node", "copies", "block")
        )
        left, right = (np.flatnonzero(blocks == block.as_py()) for block in key)
        is_linked = (jaccard_matrix(sets, left, right) >= threshold) & (
            left[:, None] != right
        )

        n_links = np.zeros(len(nodes), np.int64)
        n_links[left], n_links[right] = (
            is_linked @ copies[right],
            copies[left] @ is_linked,
        )
        left_matches, right_matches = np.nonzero(is_linked)
        roots = nodes[
            merge_labels(
                np.arange(len(nodes)), left[left_matches], right[right_matches]
            )
        ]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "node bigint, root bigint, n_links bigint"
    )


def _assign_duplicate_classes(
    signed: DataFrame, sets: DataFrame, links: DataFrame, max_matched_sets: int
) -> DataFrame:
    """Build the result row for each document. At most ``max_matched_sets`` sets have a duplicate or a link."""
    link_counts = links.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.min("component").alias("component")
    )
    matched_sets = sets.join(link_counts, "node", "left").filter(
        "copies > 1 OR n_links > 0"
    )
    n_links = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
    component = F.coalesce("component", "node").alias("component")
    matched_sets = matched_sets.select(
        "digest", "copies", "first", component, n_links.alias("n_links")
    )
    matched_sets = materialize(
        compact_partitions(matched_sets, max_matched_sets * _NODE_BYTES), "related"
    )
    classes = matched_sets.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    set_classes = lookup_join(
        matched_sets.select("digest", "component", "n_links"), classes, "component"
    )

    row_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    canonical_key = F.coalesce("keeper", row_key)
    return skew_lookup_join(
        signed.select(*ROW_KEY, "digest"), set_classes, "digest", "left"
    ).select(
        *ROW_KEY,
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        canonical_key.eqNullSafe(row_key).alias("kept"),
    )
