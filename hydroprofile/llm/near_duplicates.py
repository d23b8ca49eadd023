"""Near-duplicate clustering with Order MinHash and banded alignment.

Duplicate classes are the connected components of the similarity graph defined by
:mod:`order_minhash`. They are computed without enumerating all pairs in a group, and without
capping bucket sizes or candidate counts:

1. Texts with the same words are deduplicated into one *node*, identified by the lowest ``doc_id``.
2. Each sketch vector assigns the node to a bucket. Since a pair must agree on ``agreements``
   vectors, each node can skip its ``agreements - 1`` largest buckets without losing a candidate.
   This prunes the hot buckets caused by boilerplate.
3. Every bucket member is aligned with the shortest member, the *pivot*. This takes linear work and
   connects almost all of a near-duplicate group, regardless of its size.
4. Members outside their bucket's largest class are compared with all its members, in tiles of
   bounded size: first by sketch, then by alignment. No edge that could merge two classes is lost.

Null, empty and blank texts are duplicates of each other. A text shorter than a k-mer only matches
texts with the same words. Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are
deduplicated, keeping the text with the lowest hash. Empty input gives an empty result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    getbit,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from hydroprofile.llm import arrays
from hydroprofile.llm.components import connected_components
from hydroprofile.llm.frames import doc_id, deduplicate_by_id, sanitized_text
from hydroprofile.llm.order_minhash import OrderMinHash, hash_words, labelled
from hydroprofile.llm.workspace import Store, workspace
from hydroprofile.operators.skew import explode_range, salted_lookup
from hydroprofile.runtime import checkpointed

TILE_NODES = 128

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "keys": pa.list_(pa.int64()),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "node": pa.int64(),
        "root": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``class_id``, the lowest id in its class.

    ``tile_nodes`` bounds the work per task and does not affect the result.
    """
    with workspace(docs.sparkSession, "near-duplicates") as store:
        texts = docs.select(doc_id(), sanitized_text(), _text_hash().alias("variant"))
        sketches = texts.mapInArrow(
            partial(_compute_sketches, method), from_arrow_schema(_SKETCH_SCHEMA)
        )
        sketches = store(deduplicate_by_id(sketches, col("variant")))
        nodes = store(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("node"),
                count("*").alias("copies"),
                *[first(name).alias(name) for name in ("length", "keys")],
            )
        )
        candidate_nodes = store(_choose_buckets(nodes, method, store))
        word_hashes = store(
            _candidate_word_hashes(
                candidate_nodes, deduplicate_by_id(texts, col("variant"))
            )
        )

        def verify_pairs(candidate_pairs: DataFrame) -> DataFrame:
            tiles = salted_lookup(
                store(candidate_pairs), word_hashes, "node", "tile"
            ).groupBy("tile")
            return store(
                tiles.applyInArrow(
                    lambda tile: _align_candidate_pairs(method, tile),
                    from_arrow_schema(_LINK_SCHEMA),
                )
            )

        members = store(_with_pivots(candidate_nodes))
        roots = connected_components(
            verify_pairs(_pivot_candidates(members, tile_nodes)), store
        )
        unresolved = store(_unresolved_members(members, roots, store))
        if not unresolved.isEmpty():
            edges = verify_pairs(
                _cross_class_candidates(unresolved, candidate_nodes, method, tile_nodes)
            )
            roots = connected_components(roots.unionByName(edges), store)

        classes = nodes.join(roots, "node", "left")
        classes = classes.select(
            "digest", "copies", coalesce("root", "node").alias("class_id")
        )
        doc_classes = salted_lookup(
            sketches, classes, "digest", "doc_id", size="copies"
        )
        return checkpointed(doc_classes.select("doc_id", "class_id"))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each class, preserving all columns."""
    representatives = near_duplicate_classes(docs, method).where("doc_id = class_id")
    rows = deduplicate_by_id(docs, _text_hash()).select(
        "doc_id", struct("*").alias("row")
    )
    return rows.join(representatives, "doc_id", "left_semi").select("row.*")


def _text_hash() -> Column:
    return xxhash64("text")


def _compute_sketches(
    method: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        digests, lengths, keys = [], [], []
        for text in batch["text"].to_pylist():
            words = hash_words(text)
            kmers = method.kmers(words)
            digests.append(xxh3_128_digest(words))
            lengths.append(len(kmers))
            keys.append(method.sketch(kmers).view(np.int64))
        key_lists = arrays.list_array(
            np.full(len(batch), method.vectors), np.concatenate(keys)
        )
        columns = [batch["doc_id"], batch["variant"], digests, lengths, key_lists]
        yield pa.record_batch(columns, _SKETCH_SCHEMA)


def _choose_buckets(nodes: DataFrame, method: OrderMinHash, store: Store) -> DataFrame:
    """Return candidate nodes with ``chosen``, a bitmask of the sketch vectors to bucket on.

    All nodes rank buckets in the same order, so both nodes of a pair choose their smallest shared
    bucket.
    """
    postings = nodes.select("node", posexplode("keys").alias("vector", "key"))
    shared_keys = store(postings.groupBy("key").count().where("count > 1"))
    vectors_by_frequency = sort_array(collect_list(struct("count", "key", "vector")))[
        "vector"
    ]
    rarest_vectors = F.slice("vectors", 1, size("vectors") - method.agreements + 1)
    empty_mask = lit(0).cast("long")
    chosen_mask = aggregate(
        rarest_vectors,
        empty_mask,
        lambda acc, vector: acc + F.pow(2, vector).cast("long"),
    )
    return (
        salted_lookup(postings, shared_keys, "key", "node", size="count")
        .groupBy("node")
        .agg(vectors_by_frequency.alias("vectors"))
        .where(size("vectors") >= method.agreements)
        .select("node", chosen_mask.alias("chosen"))
        .join(nodes.select("node", "length", "keys"), "node")
    )


def _candidate_word_hashes(candidate_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    @arrow_udf("binary")
    def hash_words_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            [hash_words(text.as_py()).tobytes() for text in column], pa.binary()
        )

    candidate_texts = texts.withColumnRenamed("doc_id", "node").join(
        candidate_nodes, "node", "left_semi"
    )
    return candidate_texts.select("node", hash_words_udf("text").alias("words"))


def _with_pivots(candidate_nodes: DataFrame) -> DataFrame:
    """Return non-pivot members with their bucket's ``pivot`` (shortest member) and ``size``."""
    members = candidate_nodes.select("*", posexplode("keys").alias("vector", "key"))
    members = members.where(getbit("chosen", "vector") == 1)
    pivot = F.min(struct("length", "node"))["node"].alias("pivot")
    buckets = (
        members.groupBy("key").agg(pivot, count("*").alias("size")).where("size > 1")
    )
    members_with_pivot = salted_lookup(
        members.select("key", "node"), buckets, "key", "node", size="size"
    )
    return members_with_pivot.where("node != pivot")


def _pivot_candidates(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Build tiles that each hold a pivot and a subset of the nodes to align with it."""
    pairs = members.groupBy("node", "pivot").agg(
        ceil(F.max("size") / tile_nodes).alias("parts")
    )
    tile_id = xxhash64("pivot", "parts", pmod(xxhash64("node"), "parts")).alias("tile")
    node_and_pivot = expr(
        "stack(2, node, array(pivot), pivot, array_repeat(pivot, 0)) AS (node, partners)"
    )
    return (
        pairs.select(tile_id, node_and_pivot).distinct().withColumn("root", col("node"))
    )


def _unresolved_members(
    members: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return members of buckets that still span multiple classes, with the ``largest`` class."""
    member_roots = members.select("key", "node").join(roots, "node", "left")
    member_roots = store(member_roots.withColumn("root", coalesce("root", "node")))
    multi_class_buckets = (
        member_roots.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where("outsiders > 0")
    )
    return salted_lookup(
        member_roots, store(multi_class_buckets), "key", "node", size="size"
    )


def _cross_class_candidates(
    unresolved: DataFrame,
    candidate_nodes: DataFrame,
    method: OrderMinHash,
    tile_nodes: int,
) -> DataFrame:
    """Pair nodes outside each bucket's largest class with all members, and prefilter the pairs."""
    members = unresolved.join(candidate_nodes, "node")
    n_rows, n_columns = (ceil(col(name) / tile_nodes) for name in ("outsiders", "size"))
    node_hash = xxhash64("node")
    minority_members = members.where("root != largest").withColumns(
        {
            "asks": lit(True),
            "row": pmod(node_hash, n_rows),
            "column": explode_range(n_columns),
        }
    )
    all_members = members.withColumns(
        {
            "asks": lit(False),
            "row": explode_range(n_rows),
            "column": pmod(node_hash, n_columns),
        }
    )
    both_sides = minority_members.unionByName(all_members)
    tiles = both_sides.withColumn("tile", xxhash64("key", "row", "column")).groupBy(
        "key", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _filter_candidate_pairs(method, tile),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )


def _filter_candidate_pairs(method: OrderMinHash, tile: pa.Table) -> pa.Table:
    """Filter a tile's pairs by sketch agreement and length ratio, and return their nodes.

    Left-side nodes (``asks`` is true) list their right-side candidates in ``partners``.
    """

    def extract_side(is_left: bool) -> dict[str, np.ndarray]:
        rows = tile.filter(tile["asks"].to_numpy() == is_left)
        keys = (
            rows["keys"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, method.vectors)
        )
        names = "node", "root", "length", "chosen"
        return {"keys": keys} | {name: rows[name].to_numpy() for name in names}

    left = extract_side(True)
    right = extract_side(False)
    bucket_key, largest_root, tile_id = (
        tile[column][0].as_py() for column in ("key", "largest", "tile")
    )
    key_matches = left["keys"][:, None] == right["keys"]
    is_canonical_pair = (left["root"][:, None] < right["root"]) | (
        right["root"] == largest_root
    )
    i, j = np.nonzero(
        is_canonical_pair
        & (key_matches.sum(axis=2, dtype=np.uint8) >= method.agreements)
    )
    # Emit each pair only from the first bucket chosen by both nodes, to avoid duplicates.
    shared_mask = (
        key_matches[i, j] @ (1 << np.arange(method.vectors))
        & left["chosen"][i]
        & right["chosen"][j]
    )
    is_first_bucket = (
        left["keys"][i, np.log2(shared_mask & -shared_mask).astype(int)] == bucket_key
    )
    lengths = np.sort([left["length"][i], right["length"][j]], axis=0)
    is_candidate = is_first_bucket & (
        lengths[0] >= method.similarity * lengths[1] - 1e-9
    )
    i, j = i[is_candidate], j[is_candidate]

    (left_rows, counts), right_rows = np.unique(i, return_counts=True), np.unique(j)
    nodes, roots = (
        np.append(left[field][left_rows], right[field][right_rows])
        for field in ("node", "root")
    )
    partners = arrays.list_array(np.pad(counts, (0, len(right_rows))), right["node"][j])
    return pa.table(
        [np.full(len(nodes), tile_id), nodes, roots, partners], schema=_CANDIDATE_SCHEMA
    )


def _align_candidate_pairs(method: OrderMinHash, tile: pa.Table) -> pa.Table:
    """Align a tile's pairs and return edges between classes, skipping pairs already connected."""
    row_by_node = {node: row for row, node in enumerate(tile["node"].to_pylist())}
    roots = tile["root"].to_numpy().copy()
    kmers = [
        method.kmers(np.frombuffer(words, np.uint32))
        for words in tile["words"].to_pylist()
    ]
    # Dictionary-encode the tile's k-mers so that counting a pair's overlap is an array lookup.
    unique_kmers, kmer_ids = np.unique(
        np.concatenate([*map(labelled, kmers)]), return_inverse=True
    )
    kmer_ids = np.split(kmer_ids, np.cumsum([len(node_kmers) for node_kmers in kmers]))
    last_seen_row = np.full(len(unique_kmers), -1)

    edges = {"node": [], "root": []}
    for row, partners in enumerate(tile["partners"].to_pylist()):
        last_seen_row[kmer_ids[row]] = row
        for partner_row in map(row_by_node.get, partners):
            if roots[row] == roots[partner_row]:
                continue
            min_matches = method.matches_needed(
                len(kmers[row]) + len(kmers[partner_row])
            )
            n_shared = np.count_nonzero(last_seen_row[kmer_ids[partner_row]] == row)
            if n_shared >= min_matches and method.are_similar(
                kmers[row], kmers[partner_row]
            ):
                edges["node"].append(roots[row])
                edges["root"].append(roots[partner_row])
                roots[roots == roots[row]] = roots[partner_row]
    return pa.table(edges, schema=_LINK_SCHEMA)
