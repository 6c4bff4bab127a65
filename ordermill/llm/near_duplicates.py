"""Near-duplicate clustering using an inverted-index join on MinHash signatures.

1. Identical texts are deduplicated into one node, which is added to the posting list of each
   coordinate-value pair in its signature.
2. Prefix filtering: two nodes with ``t`` of ``k`` collisions must share a posting list that is
   among the ``k - t + 1`` shortest of each. Only that prefix is scanned; the long lists of common
   phrases are skipped, and their collisions are counted from the sketches.
3. Candidates are grouped into buckets instead of being enumerated as pairs. A node's bucket
   (``home``) is identified by the node that comes first in many of its prefix lists. Matching nodes
   from different buckets are also added to one of those buckets.
4. Within each bucket, candidates are verified on their full shingle sets: first all members against
   the most representative one (the pivot), then those not linked to the pivot against all others.
   A large cluster of copies therefore costs one comparison per member, and no list or group is
   capped.

The ``team`` column identifies a subgroup whose members are not compared with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import flatten_bytes, rebatch_by_group
from ordermill.llm.frames import pack_columns, stored, unpack_columns
from ordermill.llm.minhash import MinHash
from ordermill.llm.text import WORD, digest, let, null_to_empty, index_range
from ordermill.operators.components import connected_components
from ordermill.operators.sizes import repartition_for_parallelism

TEXTS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 1 << 19
_SKETCHES_PER_TEXT = 4
# A bucket that fills more than this fraction of a block in one posting list is compared as a whole
# instead of list by list.
_LARGE_CLUSTER_FRACTION = 1 / 32
_TILE_KEY = ["group", "low", "high"]


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_size: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Texts are split on whitespace, with A to Z lowercased. A text that is null or has no words
    matches nothing. No rows are dropped; ``kept`` is true if a row's id equals its component id, so
    duplicate rows get the same result. Null ids sort last. A task compares about two blocks of
    ``block_size`` texts at a time; the block size does not affect the result.
    """
    nodes = _cluster_nodes(documents, minhash, block_size)
    clusters = nodes.select(
        "key.digest", "n_shingles", F.col("leader.doc_id").alias("smallest")
    )
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("smallest")
    )
    clustered = (
        pack_columns(documents, doc_id=F.col("doc_id"), digest=digest("text"))
        .join(clusters.hint("shuffle_hash"), "digest", "left")
        .withColumns(
            {"component_id": component_id, "kept": F.equal_null("doc_id", component_id)}
        )
    )
    return unpack_columns(clustered, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_size: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`group_near_duplicates` cluster.

    Texts without words are all retained. Rows with the same id and text are deduplicated to an
    arbitrary one.
    """
    nodes = _cluster_nodes(documents, minhash, block_size)
    canonical_nodes = nodes.filter(F.col("key") == F.col("leader")).select(
        "key", "node"
    )
    return unpack_columns(
        pack_columns(
            documents, key=_document_key(), has_words=null_to_empty("text").rlike(WORD)
        )
        .dropDuplicates(["key"])
        .join(canonical_nodes.hint("shuffle_hash"), "key", "left")
        .filter(F.col("node").isNotNull() | ~F.col("has_words"))
    )


def _document_key() -> Column:
    return F.struct("doc_id", digest("text").alias("digest"))


def _cluster_nodes(
    documents: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return each ``node`` with its ``key``, ``n_shingles`` and canonical key (``leader``)."""
    nodes = stored(_build_nodes(documents, minhash))
    prefixes = stored(_compute_prefixes(nodes, minhash))
    bucket_matches = stored(
        _match_nodes_to_buckets(
            prefixes, nodes, minhash, _SKETCHES_PER_TEXT * block_size
        )
    )
    members = stored(
        _with_texts(_assign_group_members(prefixes, bucket_matches), nodes, documents)
    )
    components = connected_components(
        _verify_candidate_links(members, minhash, block_size)
    )

    keys = nodes.select("node", "key", "n_shingles")
    min_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key")).alias(
        "leader"
    )
    canonical_keys = components.join(keys, "node").groupBy("component").agg(min_key)
    linked = components.join(stored(canonical_keys), "component").select(
        "node", "leader"
    )
    return keys.join(linked, "node", "left").withColumn(
        "leader", F.coalesce("leader", "key")
    )


def _build_nodes(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per distinct text, with its MinHash signature.

    Node ids are nondeterministic until the result is materialized.
    """

    @F.arrow_udf("n_shingles bigint, signature array<bigint>, sketch binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return minhash.sign(texts)

    return (
        repartition_for_parallelism(
            documents.select("doc_id", null_to_empty("text").alias("text")), "doc_id"
        )
        .select(
            "doc_id",
            digest("text").alias("digest"),
            compute_signatures("text").alias("signed"),
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signed").alias("signed"))
        .select(F.struct("doc_id", "digest").alias("key"), "signed.*")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _compute_prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute ``prefix`` and bucket (``home``) for nodes sharing enough posting lists to match.

    ``typicality`` increases with posting list lengths, so an original scores above its copies.
    """
    min_collisions = minhash.min_collisions
    postings = nodes.select("node", F.explode("signature").alias("list"))
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    shared_lists = stored(list_stats.filter(F.col("length") > 1))
    frequent_heads = F.array_intersect(
        _filter_by_min_count(
            F.col("prefix.head"), F.ceil(F.size("prefix") / 3).cast("int")
        ),
        _filter_by_min_count(F.col("lists.head"), F.lit(min_collisions // 5 + 1)),
    )
    typicality = F.aggregate(
        "lists.length", F.lit(0.0), lambda acc, length: acc + F.log(length)
    )
    return (
        postings.join(shared_lists.hint("shuffle_hash"), "list")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list", "head"))).alias(
                "lists"
            )
        )
        .filter(F.size("lists") >= min_collisions)
        .withColumn("prefix", F.slice("lists", 1, F.size("lists") - min_collisions + 1))
        .select(
            "node",
            F.coalesce(F.array_min(frequent_heads), "node").alias("home"),
            F.col("prefix.list").alias("prefix"),
            typicality.alias("typicality"),
        )
    )


def _filter_by_min_count(values: Column, min_count: Column) -> Column:
    return let(
        F.sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, i: value == F.get(sorted_values, i + min_count - 1),
        ),
    )


def _match_nodes_to_buckets(
    prefixes: DataFrame, nodes: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Pair each matching ``node`` with the lowest bucket (``home``) it reaches in each list."""

    def match_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEY, 8 * block_size):
            node_ids, buckets, subgroups = (
                batch[name].to_numpy() for name in ("node", "home", "team")
            )
            roots = minhash.match_groups(_get_sketch_matrix(batch), subgroups, offsets)
            min_buckets = buckets.copy()
            np.minimum.at(min_buckets, roots, buckets)
            yield pa.record_batch(
                [min_buckets[roots], node_ids], ["home", "node"]
            ).filter(min_buckets[roots] < buckets)

    groups = stored(
        _build_candidate_groups(prefixes, block_size * _LARGE_CLUSTER_FRACTION + 1)
    )
    sketches = nodes.select("node", "sketch").hint("shuffle_hash")
    tiles = _assign_tiles(groups, F.col("team"), load=F.lit(1 / block_size)).join(
        sketches, "node"
    )
    return (
        _repartition_by_tile(tiles)
        .mapInArrow(match_buckets, "home bigint, node bigint")
        .distinct()
    )


def _build_candidate_groups(prefixes: DataFrame, skew_threshold: float) -> DataFrame:
    """Return the members of each ``group``; those in different subgroups must be compared.

    A large cluster of copies would appear in dozens of posting lists. It is removed from them, and
    every other node in those lists is compared against its bucket only once.
    """
    postings = prefixes.select(F.explode("prefix").alias("group"), "node", "home")
    hot_buckets = stored(
        postings.groupBy("group", "home")
        .count()
        .filter(F.col("count") > skew_threshold)
        .groupBy("group")
        .agg(F.max_by("home", "count").alias("crowd"))
    )
    remaining = postings.join(hot_buckets, "group", "left").filter(
        ~F.equal_null("home", "crowd")
    )
    probe_nodes = (
        remaining.dropna().select("crowd", "node", "home", F.lit(-1)).distinct()
    )
    hot_members = prefixes.join(
        hot_buckets, F.col("home") == F.col("crowd"), "left_semi"
    )
    list_members = remaining.select(
        "group", "node", "home", F.col("home").alias("team")
    )
    return list_members.union(probe_nodes).union(
        hot_members.select("home", "node", "home", "home")
    )


def _assign_group_members(prefixes: DataFrame, bucket_matches: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``group`` and ``pivot`` of every bucket it belongs to.

    A bucket whose head node belongs to another bucket is merged into it, so that a dense cluster
    forms a single group.
    """
    assignments = (
        prefixes.filter(F.col("home") != F.col("node"))
        .select("home", "node")
        .union(bucket_matches)
    )
    bucket_merges = stored(
        assignments.groupBy("node").agg(F.min("home")).toDF("home", "new_home")
    )
    members = stored(
        assignments.join(bucket_merges, "home", "left")
        .select(
            F.coalesce("new_home", "home").alias("group"),
            F.explode(F.array("home", "node")).alias("node"),
        )
        .distinct()
        .join(prefixes.select("node", "typicality"), "node")
    )
    pivots = stored(
        members.groupBy("group").agg(F.max_by("node", "typicality").alias("pivot"))
    )
    return members.join(pivots, "group").drop("typicality")


def _with_texts(
    members: DataFrame, nodes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add the text, sketch and shingle count needed to verify candidate pairs."""
    texts = documents.select(_document_key().alias("key"), "text").dropDuplicates(
        ["key"]
    )
    with_sketches = members.join(nodes.drop("signature").hint("shuffle_hash"), "node")
    return with_sketches.hint("shuffle_hash").join(texts, "key").drop("key")


def _verify_candidate_links(
    members: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return enough ``(left, right)`` edges to connect all near duplicates within each bucket."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEY, block_size):
            node_ids = batch["node"].to_numpy()
            subgroups = batch["team"].to_numpy()
            edges = list(
                minhash.links(
                    batch["text"], _get_sketch_matrix(batch), subgroups, offsets
                )
            )
            yield pa.record_batch(
                list(node_ids[np.array(edges, int).reshape(-1, 2).T]), ["left", "right"]
            )

    def compare_subgroups(df: DataFrame, subgroup: Column) -> DataFrame:
        load = F.greatest(
            F.lit(1 / block_size), F.col("n_shingles") / _SHINGLES_PER_BLOCK
        )
        tiles = _repartition_by_tile(
            _assign_tiles(df, subgroup, F.least(load, F.lit(1.0)))
        )
        return stored(tiles.mapInArrow(verify_batches, "left bigint, right bigint"))

    pivot_edges = compare_subgroups(
        members, (F.col("node") == F.col("pivot")).cast("long")
    )
    symmetric_edges = (
        pivot_edges.union(pivot_edges.select("right", "left"))
        .distinct()
        .toDF("pivot", "node")
    )
    joined = members.join(
        symmetric_edges.withColumn("joined", F.col("pivot")), ["pivot", "node"], "left"
    )
    return pivot_edges.union(compare_subgroups(joined, F.coalesce("joined", "node")))


def _assign_tiles(members: DataFrame, subgroup: Column, load: Column) -> DataFrame:
    """Split each ``group`` into tiles so that any two members of different subgroups share a tile.

    The largest subgroup and the remaining members are hashed separately into blocks whose ``load``
    sums to about 1. A tile is a pair of blocks, ``low`` and ``high``. Blocks of the largest
    subgroup are not paired with each other, and a group with a single subgroup has no tiles.
    """
    members = members.withColumn("team", subgroup)
    group_sizes = stored(
        members.groupBy("group", "team")
        .agg(F.sum(load).alias("load"))
        .groupBy("group")
        .agg(
            F.count("*").alias("teams"),
            F.max_by("team", "load").alias("main"),
            F.ceil(F.max("load")).cast("int").alias("main_blocks"),
            F.ceil(F.sum("load") - F.max("load")).cast("int").alias("rest_blocks"),
        )
        .filter(F.col("teams") > 1)
    )
    is_main = F.col("team") == F.col("main")
    node_hash = F.xxhash64("node")
    n_main = F.col("main_blocks")
    n_rest = F.col("rest_blocks")
    block = (
        F.when(is_main, n_rest + F.pmod(node_hash, n_main))
        .otherwise(F.pmod(node_hash, n_rest))
        .cast("int")
    )
    paired_blocks = F.array_remove(
        index_range(F.when(is_main, n_rest).otherwise(n_rest + n_main)), block
    )
    return (
        members.join(group_sizes.hint("shuffle_hash"), "group")
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(*members.columns, "low", "high")
    )


def _repartition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)


def _get_sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["sketch"])[0].reshape(batch.num_rows, -1)
