"""Group near-duplicate documents using MinHash LSH with tensored banding.

Each text gets two collections of m half keys. Every pair of a left and a right half key is the key of one hash table,
so m * m tables cost only 2 m half keys of MinHash work (Christiani, "Fast Locality-Sensitive Hashing Frameworks for
Approximate Near Neighbor Search", 2019). Texts that share a table key are candidates.

Only the connected components of the similarity graph are needed, so the pairs within a group are never enumerated:

1. Exact duplicates are collapsed to one representative.
2. Each candidate is verified against one central member of its buckets. This connects a typical group of near
   duplicates, regardless of size, with one comparison per member.
3. Buckets that still span several components are partitioned into cells of bounded size. Within a cell, every
   cross-component pair is either pruned by a bound with no false negatives or verified, and the task emits only edges
   that merge two components. Buckets skewed by a common passage first drop members with too much unique text.

Aggregates are materialized before being joined back to their rows, because only then can Spark split a skewed key.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fundtrail.llm import shingles
from fundtrail.llm.frames import (
    join_as_struct,
    deduplicate_by_id,
    text_of,
    unique_column_name,
    with_arrow_columns,
)
from fundtrail.llm.shingles import SimilarityConfig
from fundtrail.scaling.bounded import broadcast_if_small
from fundtrail.scaling.components import connected_components
from fundtrail.workspace import materialize

# Approximate number of documents per block. A long document counts once per `SHINGLES_PER_BLOCK_SLOT` shingles.
BLOCK_SIZE = 512
SHINGLES_PER_BLOCK_SLOT = 1000
# Pruning a bucket by shingle overlap pays off once it has this many blocks outside its largest component.
SKEW_THRESHOLD_BLOCKS = 8
EDGES_PER_TASK = 400_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if the Jaccard similarity of
    their word shingle sets meets the `similarity` threshold, as verified on the full sets. `component_id` is the lowest
    id in the connected component, and `kept` is true for the document with that id.

    A text with fewer words than the shingle size forms one shingle. Null or empty texts have no shingles and match
    nothing, and long texts are not truncated. Rows are deduplicated by id, keeping the text that sorts last. Rows with
    a null id are never matched and are kept with a null component. Empty input gives empty output, and other columns
    are ignored.
    """
    return _build_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity, block_size
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    dropped_ids = materialize(
        _build_groups(docs, similarity, BLOCK_SIZE)
        .filter(~col("kept"))
        .select("doc_id")
    )
    marker_col = unique_column_name(docs, "dropped")
    return (
        join_as_struct(docs, col("doc_id"), dropped_ids, marker_col)
        .filter(col(marker_col).isNull())
        .drop(marker_col)
    )


def _build_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    )
    fields = "n_shingles long, digest binary, half_keys array<long>, bitmap binary"
    sketches = materialize(
        with_arrow_columns(
            texts, partial(shingles.sketch, similarity), fields, "text"
        ).drop("text")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    originals = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("n_copies")
    )
    exact_duplicates = valid_sketches.join(
        materialize(originals.filter("n_copies > 1")), "digest"
    ).filter("doc_id != original_id")
    exact_duplicates = broadcast_if_small(
        materialize(exact_duplicates.select("doc_id", "original_id"))
    )

    roots = _find_components(
        texts,
        valid_sketches.join(exact_duplicates, "doc_id", "anti"),
        similarity,
        block_size,
    )
    nodes = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "node", coalesce("original_id", "doc_id")
    )
    groups = nodes.join(broadcast_if_small(roots), "node", "left")
    groups = groups.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, node) AS component_id"
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return (`node`, `root`) for every sketched document that is connected to a lower id."""
    candidates = materialize(_find_candidates(sketches, similarity.n_half_keys))
    candidate_ids = broadcast_if_small(candidates.select("doc_id"))
    texts = materialize(texts.join(candidate_ids, "doc_id", "semi"))
    centre_pairs = candidates.filter("doc_id != centre_id").selectExpr(
        "doc_id", "centre_id AS other_id"
    )
    roots = _compute_connected_components(
        _verify_pairs(centre_pairs, texts, similarity)
    )

    members = _get_unresolved_members(candidates, roots, texts, similarity, block_size)
    unverified = _cells(
        members, sketches.join(candidate_ids, "doc_id", "semi")
    ).mapInArrow(
        partial(shingles.screen_cells, similarity),
        "cell long, doc_id long, component long, asks boolean",
    )
    edges = (
        unverified.join(texts, "doc_id")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: shingles.find_spanning_edges(similarity, cell),
            "doc_id long, other_id long",
        )
    )
    return _compute_connected_components(roots.union(edges))


def _find_candidates(sketches: DataFrame, n_half_keys: int) -> DataFrame:
    """Return documents that share a table key, with those keys' left halves and their buckets' most central member."""
    weight = ceil(col("n_shingles") / SHINGLES_PER_BLOCK_SLOT).alias("weight")
    half_keys = sketches.select(
        "doc_id", weight, posexplode("half_keys").alias("place", "half")
    )
    half_keys = half_keys.select(
        "doc_id", "weight", "half", (col("place") < n_half_keys).alias("is_left")
    )
    # A half key unique to one document cannot be part of a shared table key, so most documents need no table keys.
    shared_keys = (
        half_keys.groupBy("half").agg(count("*").alias("n_docs")).filter("n_docs > 1")
    )
    # The source text of a group falls in the largest buckets. A hash breaks ties consistently across buckets.
    centrality = F.sum("n_docs") * 2**16 + pmod(xxhash64("doc_id"), lit(2**16))
    keys_by_doc = (
        half_keys.join(materialize(shared_keys), "half")
        .groupBy("doc_id", "weight")
        .agg(
            collect_list(when(col("is_left"), col("half"))).alias("lefts"),
            collect_list(when(~col("is_left"), col("half"))).alias("rights"),
            centrality.alias("centrality"),
        )
    )
    table_keys = materialize(keys_by_doc.filter("size(lefts) > 0 AND size(rights) > 0"))
    table_keys = table_keys.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    table_keys = table_keys.withColumn("table_key", xxhash64("left", "right"))
    centre_aggs = max_by("doc_id", "centrality").alias("centre_id"), F.max(
        "centrality"
    ).alias("highest")
    buckets = (
        table_keys.groupBy("table_key")
        .agg(count("*").alias("n_docs"), *centre_aggs)
        .filter("n_docs > 1")
    )
    return (
        table_keys.join(materialize(buckets), "table_key")
        .groupBy("doc_id", "weight")
        .agg(
            collect_set("left").alias("left_keys"),
            max_by("centre_id", "highest").alias("centre_id"),
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    text_pairs = (
        broadcast_if_small(pairs)
        .join(texts, "doc_id")
        .join(texts.toDF("other_id", "other_text"), "other_id")
    )
    checked_pairs = with_arrow_columns(
        text_pairs,
        partial(shingles.are_linked, similarity),
        "linked boolean",
        "text",
        "other_text",
    )
    return checked_pairs.filter("linked").select("doc_id", "other_id")


def _compute_connected_components(edges: DataFrame) -> DataFrame:
    # Paths are contracted within each partition, so a few large partitions need fewer passes than many small ones.
    edges = materialize(edges)
    return materialize(
        connected_components(
            edges.coalesce(max(math.ceil(edges.count() / EDGES_PER_TASK), 1))
        )
    )


def _get_unresolved_members(
    candidates: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return a row per candidate and left `key` spanning several components, joined to `_get_unresolved_buckets`.

    All tables that share a left key are processed together, so each sketch is shuffled m times instead of m * m.
    """
    members = candidates.join(
        broadcast_if_small(roots).toDF("doc_id", "root"), "doc_id", "left"
    )
    members = members.selectExpr(
        "doc_id",
        "weight",
        "coalesce(root, doc_id) AS component",
        "explode(left_keys) AS key",
    )
    buckets = _get_unresolved_buckets(members, block_size)
    skewed_buckets = buckets.filter(col("n_open") >= SKEW_THRESHOLD_BLOCKS)
    if skewed_buckets.count():
        skewed_members = members.join(skewed_buckets, "key", "semi")
        eligible_ids = _filter_by_shingle_overlap(
            skewed_members.drop("key").distinct().join(texts, "doc_id"), similarity
        )
        members = members.join(skewed_buckets, "key", "anti").unionByName(
            skewed_members.join(materialize(eligible_ids), "doc_id", "semi")
        )
        buckets = _get_unresolved_buckets(members, block_size)
    return members.join(buckets, "key")


def _get_unresolved_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return each multi-component `key` with its `largest` component and the block counts for it and for the rest."""
    size = col("size")
    buckets = (
        members.groupBy("key", "component")
        .agg(F.sum("weight").alias("size"))
        .groupBy("key")
        .agg(
            max_by("component", size).alias("largest"),
            ceil(F.max(size) / block_size).alias("n_settled"),
            ceil((F.sum(size) - F.max(size)) / block_size).alias("n_open"),
        )
    )
    return materialize(buckets.filter("n_open > 0"))


def _filter_by_shingle_overlap(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of documents whose shingle overlap with all other components combined is enough for a match."""
    with_shingles = with_arrow_columns(
        docs, partial(shingles.hash_lists, similarity), "shingles array<long>", "text"
    )
    doc_shingles = with_shingles.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_counts = (
        doc_shingles.join(materialize(shingle_flags.filter("is_shared")), "shingle")
        .groupBy("doc_id", "size")
        .count()
    )
    return shared_counts.filter(
        100 * col("count") >= similarity.min_percent * col("size")
    ).select("doc_id")


def _cells(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Group `members` into cells that cover every pair in a bucket, except pairs within its largest component.

    Members are hash-partitioned into blocks, and a cell is one block or a pair of blocks. The largest component has
    its own blocks, which do not need to be compared with each other.
    """
    in_largest = col("component") == col("largest")
    n_open = col("n_open")

    def hash_to_block(n_blocks_col: str) -> Column:
        return pmod(xxhash64("doc_id"), n_blocks_col)

    block_members = members.select(
        "doc_id",
        "component",
        "key",
        when(in_largest, n_open + hash_to_block("n_settled"))
        .otherwise(hash_to_block("n_open"))
        .alias("block"),
        when(in_largest, n_open).otherwise(n_open + col("n_settled")).alias("n_met"),
    )
    truncated_keys = transform("half_keys", lambda key: shiftright(key, 32).cast("int"))
    sketches = sketches.select(
        "doc_id", "n_shingles", truncated_keys.alias("half_keys"), "bitmap"
    )
    block_members = block_members.join(sketches, "doc_id").withColumn(
        "met", explode(sequence(lit(0), col("n_met") - 1))
    )
    # A single-block cell compares across components; a two-block cell compares the unresolved block with the later one.
    side = when(col("block") == col("met"), col("component")).otherwise(-col("block"))
    member = struct(
        side.alias("side"), "component", "doc_id", "n_shingles", "half_keys", "bitmap"
    )
    cells = block_members.groupBy(
        "key",
        xxhash64("key", least("block", "met"), greatest("block", "met")).alias("cell"),
    )
    return cells.agg(sort_array(collect_list(member)).alias("members")).filter(
        "size(members) > 1"
    )
