"""Distributed similarity join: partition candidates, find similar pairs and cluster them.

Each neighbourhood of candidates is hash-partitioned into *blocks* of bounded size. A task searches
a *tile* of one or two blocks, so a very large group of near-duplicates is spread over the cluster.

No step samples or truncates the data. Neighbourhoods stay small at thresholds of about 70% and
above; below that they grow large, and the tile count is quadratic in their size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.common.batches import MEBIBYTE
from tillbook.llm.jaccard.components import find_component_roots
from tillbook.llm.jaccard.divide_skip import find_cross_group_links
from tillbook.llm.jaccard.neighbourhoods import (
    blocks_needed,
    find_duplicate_sets,
    find_oversized_neighbourhoods,
    assign_neighbourhoods,
    compute_sketches,
)
from tillbook.llm.jaccard.shingles import Similarity
from tillbook.sources.scratch import materialize, release, replace

_LINK_COLUMNS = ("doc_id", "other_id", "n_shared", "n_union")


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = 4 * MEBIBYTE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) per row.

    Components include transitive matches. Pairs within an already connected group are skipped, so
    the work for a group of near-duplicates is linear in its size.

    Null texts and texts with no words have no shingles and match nothing. Texts are not truncated.
    Rows with the same id form one node with the links of all their texts. A row with a null id
    matches nothing and gets a null component. Other columns are ignored.
    """
    sketches, duplicates, candidates = _prepare_candidates(
        docs, similarity, block_bytes
    )
    members = _with_block_count(candidates, block_bytes)

    # Partition large neighbourhoods with two salts so blocks overlap and near-duplicates connect.
    salt = explode(sequence(lit(0), least(col("blocks"), lit(2)) - 1)).alias("row")
    tiles = members.select("*", salt, col("doc_id").alias("group"))
    tiles = tiles.withColumn("column", _assign_block("row"))
    links = _search(tiles, similarity, spanning=True).select("doc_id", "other_id")
    roots = find_component_roots(
        links.union(duplicates.select("doc_id", "representative"))
    )

    oversized = members.filter("blocks > 1")
    if not oversized.isEmpty():
        links = _search(
            _build_residual_tiles(oversized, roots, block_bytes),
            similarity,
            spanning=True,
        )
        previous_roots = roots
        edges = roots.union(links.select("doc_id", "other_id"))
        roots = find_component_roots(edges)
        release(previous_roots)

    result = _with_root(sketches.select("doc_id", "n_shingles"), roots, "component_id")
    result = materialize(result, "components")
    release(sketches, duplicates, candidates, roots)
    return result


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = 4 * MEBIBYTE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives, and a duplicate-to-representative mapping.

    Each pair has ``doc_id``, a greater ``other_id``, and the sizes ``n_shared`` and ``n_union``.
    Each duplicate has ``doc_id`` and ``representative``, the minimum id with the same shingle set.
    A group of near-duplicates produces quadratically many pairs. See
    :func:`find_near_duplicate_components`, which avoids that cost and documents the edge cases.
    """
    sketches, duplicates, candidates = _prepare_candidates(
        docs, similarity, block_bytes
    )
    members = _with_block_count(candidates, block_bytes).withColumn(
        "block", _assign_block()
    )
    tiles = _replicate_to_tiles(members, col("blocks"))
    # A two-block tile only searches for cross-block pairs.
    group = when(col("row") == col("column"), col("doc_id")).otherwise(col("block"))
    links = _search(tiles.withColumn("group", group), similarity, spanning=False)
    links = materialize(links, "similar-pairs")
    release(sketches, candidates)
    return links, duplicates.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the minimum-id row of each component from :func:`find_near_duplicate_components`.

    Retained rows are unchanged. Ties on id are broken by a hash of the text. All rows with a null
    id are retained, as are texts with no words, which match nothing.
    """
    components = find_near_duplicate_components(docs, similarity)
    roots = components.filter("doc_id = component_id").groupBy("doc_id").count()
    roots = replace(components, roots, "kept")
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    # Use a shuffle hash join to stream the texts instead of sorting them.
    unique = rows.join(roots.filter("count = 1").hint("shuffle_hash"), "doc_id").select(
        "row.*"
    )
    result = unique.union(docs.filter(col("doc_id").isNull()))
    dup_ids = roots.filter("count > 1")
    if dup_ids.isEmpty():
        return result
    min_row = min_by("row", xxhash64("row.text")).alias("row")
    return result.union(
        rows.join(dup_ids, "doc_id").groupBy("doc_id").agg(min_row).select("row.*")
    )


def _prepare_candidates(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row sketches, duplicates, and representative texts with their neighbourhoods."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = compute_sketches(texts, similarity)
    duplicates = find_duplicate_sets(sketches)
    return (
        sketches,
        duplicates,
        assign_neighbourhoods(texts, sketches, duplicates, similarity, block_bytes),
    )


def _with_root(rows: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", name), "doc_id", "left")
    return joined.withColumn(name, coalesce(name, "doc_id"))


def _with_block_count(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add the number of ``blocks`` that each member's neighbourhood needs."""
    oversized = find_oversized_neighbourhoods(members, block_bytes)
    return members.join(oversized, "neighbourhood", "left").fillna(1, "blocks")


def _assign_block(*salts: str, blocks: str = "blocks") -> Column:
    return pmod(xxhash64("doc_id", *salts), col(blocks))


def _replicate_to_tiles(members: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each member to the tiles pairing its ``block`` with the first ``n_blocks``."""
    paired = members.withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
    block_cols = ("block", "partner")
    return paired.withColumns(
        {"row": least(*block_cols), "column": greatest(*block_cols)}
    )


def _build_residual_tiles(
    members: DataFrame, roots: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles that compare each residual member with all members of its neighbourhood.

    *Residual* members are outside the largest group. Every missing link involves at least one.
    """
    members = _with_root(members, roots, "group")
    group_sizes = members.groupBy("neighbourhood", "group").count()
    main_group = max_by("group", struct("count", "group")).alias("main")
    main_groups = materialize(
        group_sizes.groupBy("neighbourhood").agg(main_group), "main-groups"
    )
    members = members.join(main_groups, "neighbourhood")
    is_residual = col("group") != col("main")
    counts = members.groupBy("neighbourhood").agg(
        blocks_needed(block_bytes, is_residual).alias("outer"),
        blocks_needed(block_bytes, ~is_residual).alias("inner"),
    )
    counts = materialize(counts.filter("outer > 0"), "straggler-blocks")
    main_block = col("outer") + _assign_block(blocks="inner")
    block = when(is_residual, _assign_block(blocks="outer")).otherwise(main_block)
    n_blocks = col("outer") + when(is_residual, col("inner")).otherwise(0)
    return _replicate_to_tiles(
        members.join(counts, "neighbourhood").withColumn("block", block), n_blocks
    )


def _search(tiles: DataFrame, similarity: Similarity, spanning: bool) -> DataFrame:
    """Find similar pairs across different groups within each tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_pylist()
        sets = list(similarity.sets(tile["text"]))
        matches = find_cross_group_links(
            sets, tile["group"].to_numpy(), similarity, spanning
        )
        links = [
            (*sorted([ids[i], ids[j]]), overlap, len(sets[i]) + len(sets[j]) - overlap)
            for i, j, overlap in matches
        ]
        columns = np.array(links, np.int64).reshape(-1, len(_LINK_COLUMNS)).T
        return pa.table(dict(zip(_LINK_COLUMNS, columns)))

    keys = ["neighbourhood", "row", "column"]
    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return (
        tiles.select(*keys, "doc_id", "group", "text")
        .groupBy(keys)
        .applyInArrow(search_tile, schema)
    )
