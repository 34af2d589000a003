"""Candidate generation: reduce a corpus to groups of documents that may be similar.

Documents with identical shingle sets are deduplicated to one *representative*. Representatives that
share a signature, directly or transitively, form a *neighbourhood*. Similar pairs never cross
neighbourhoods, and most documents belong to none. Boilerplate can chain unrelated documents into a
skewed neighbourhood, which is then regrouped by prefix filtering on its members' rarest shingles.
That filter is more expensive but also exact.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    explode_outer,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from tillbook.llm.common.batches import map_text_batches
from tillbook.llm.jaccard.components import find_component_roots
from tillbook.llm.jaccard.shingles import Similarity
from tillbook.sources.scratch import materialize, release, replace

# Per-document overhead added to the text size, which also bounds the document count per block.
_DOCUMENT_BYTES = 2_048
_SKEW_THRESHOLD_BLOCKS = 4


def compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle set ``digest`` and ``signatures``."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = list(similarity.sets(batch))
        columns = [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            _hashes_to_arrow(map(similarity.signatures, sets)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signatures"]
        )

    sketch = map_text_batches(
        texts, sketch_batch, "n_shingles long, digest binary, signatures array<long>"
    )
    sketches = texts.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    return materialize(sketches, "sketches")


def find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` and ``digest`` to the minimum id with the same set."""
    dup_keys = _find_shared_keys(_filter_valid_sketches(sketches), "digest")
    duplicates = (
        _filter_valid_sketches(sketches)
        .join(dup_keys, "digest")
        .filter("doc_id != lowest")
    )
    duplicates = duplicates.select(
        "doc_id", "digest", col("lowest").alias("representative")
    )
    return replace(dup_keys, duplicates.distinct(), "copies")


def assign_neighbourhoods(
    texts: DataFrame,
    sketches: DataFrame,
    duplicates: DataFrame,
    similarity: Similarity,
    block_bytes: int,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``neighbourhood`` for representatives in a neighbourhood."""
    excluded = duplicates.hint("shuffle_hash")
    representatives = _filter_valid_sketches(sketches).join(
        excluded, ["doc_id", "digest"], "left_anti"
    )
    members = _group_by_shared_keys(
        texts, representatives.select("doc_id", explode("signatures").alias("key"))
    )
    skewed = find_oversized_neighbourhoods(
        members, _SKEW_THRESHOLD_BLOCKS * block_bytes
    )
    if skewed.isEmpty():
        return members
    skewed_texts = members.join(skewed, "neighbourhood", "left_semi").drop(
        "neighbourhood"
    )
    prefix_keys = _prefix_filter_keys(skewed_texts, similarity)
    regrouped = _group_by_shared_keys(skewed_texts, prefix_keys)
    all_members = members.join(skewed, "neighbourhood", "left_anti").unionByName(
        regrouped
    )
    all_members = materialize(all_members, "members")
    release(members, prefix_keys, regrouped)
    return all_members


def blocks_needed(block_bytes: int, condition: Column | None = None) -> Column:
    """Return an aggregate for a group's block count, optionally filtered by ``condition``."""
    size = octet_length("text") + _DOCUMENT_BYTES
    return ceil(
        F.sum(size if condition is None else when(condition, size)) / block_bytes
    )


def find_oversized_neighbourhoods(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``neighbourhood`` larger than one block, with its ``blocks`` count."""
    sizes = members.groupBy("neighbourhood").agg(
        blocks_needed(block_bytes).alias("blocks")
    )
    return materialize(sizes.filter("blocks > 1"), "large-neighbourhoods")


def _filter_valid_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))


def _hashes_to_arrow(hash_arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashes.view(np.int64) for hashes in hash_arrays], pa.list_(pa.int64())
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` shared by multiple documents, with their minimum id as ``lowest``.

    The result is materialized because Spark only splits a skewed join key when both sides of the
    join are freshly shuffled.
    """
    bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    return materialize(bounds.filter("lowest < highest").drop("highest"), "shared")


def _group_by_shared_keys(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``texts`` sharing a ``key`` in ``postings``, labelled by their component's root id."""
    shared_keys = _find_shared_keys(postings, "key")
    edges = postings.join(shared_keys.hint("shuffle_hash"), "key").filter(
        "doc_id != lowest"
    )
    roots = find_component_roots(edges.select("doc_id", "lowest").distinct())
    nodes = roots.union(roots.select("root", "root").distinct()).toDF(
        "doc_id", "neighbourhood"
    )
    members = materialize(
        texts.join(nodes.hint("shuffle_hash"), "doc_id").distinct(), "members"
    )
    release(shared_keys, roots)
    return members


def _prefix_filter_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text's rarest shingles as ``key``: one more than a match could be missing."""
    sets = map_text_batches(
        texts, lambda batch: _hashes_to_arrow(similarity.sets(batch)), "array<long>"
    )
    shingles = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), sets.alias("set")
    )
    shingles = shingles.withColumn("size", F.size("set")).withColumn(
        "key", explode_outer("set")
    )
    shingles = materialize(shingles.drop("set"), "shingles")
    counts = materialize(
        shingles.groupBy("key").count().filter("count > 1"), "shingle-counts"
    )
    rank = row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy("count", "key")
    )
    max_missing = col("size").cast("long") * (100 - similarity.percent) / 100
    ranked = shingles.join(counts, "key", "left").withColumn("rank", rank)
    prefix_keys = ranked.filter(
        (col("rank") - 1 <= max_missing) & col("count").isNotNull()
    )
    prefix_keys = materialize(prefix_keys.select("doc_id", "key"), "rarest-shingles")
    release(shingles, counts)
    return prefix_keys
