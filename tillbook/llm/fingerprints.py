"""Weighted MinHash fingerprints (consistent weighted sampling) using only Spark built-ins.

Each text is a bag of lower-cased words weighted by term frequency. A fingerprint is a sequence of
independent samples from that bag. Two texts match on a sample with probability equal to their
generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.common.columns import text_or_empty

_SPACES = " \t\n\v\f\r"
# Each sample is encoded as six hexadecimal digits.
_SAMPLE_BITS = 24
_SAMPLE_DIGITS = _SAMPLE_BITS // 4
# Fixed-point scale for log(key), which lies in [-64, 64] and so fits above the sample bits.
_KEY_STEPS = 2.0**32
# Pruning threshold. A text's minimum key times its total weight is exponentially distributed, and
# exceeding this value is 30 times less likely than a collision between two six-digit samples.
_HOPELESS_KEY = 20.0


def fingerprint_documents(
    docs: DataFrame,
    n_samples: int = 32,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``keys`` and a ``fingerprint`` of ``n_samples`` samples.

    Term weights are computed within each row and the minimum draws are aggregated map-side, so only
    the samples are shuffled. Compare fingerprints with :func:`fingerprint_similarity`.

    Identical texts of any length have identical fingerprints. Null, empty and blank texts share a
    fingerprint distinct from all others. Keys may be null. Rows are deduplicated on keys and text,
    so different texts with the same key each produce a row. Other columns are ignored.
    """
    if n_samples < 1:
        raise ValueError("samples must be positive")
    group_cols = [*(f"key_{i}" for i in range(len(keys))), "text_hash"]
    text = text_or_empty()
    texts = docs.select(*keys, xxhash64(text), text).toDF(*group_cols, "text")
    draws = _draw_samples(_compute_term_weights(texts), n_samples, seed)
    min_draws = draws.groupBy(*group_cols, "number").agg(F.min("draw").alias("draw"))
    digits = lower(
        lpad(F.hex(_low_bits(col("draw"), _SAMPLE_BITS)), _SAMPLE_DIGITS, "0")
    )
    sorted_samples = sort_array(collect_list(struct("number", digits.alias("digits"))))
    fingerprints = min_draws.groupBy(group_cols).agg(
        array_join(sorted_samples["digits"], "")
    )
    return fingerprints.drop("text_hash").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples (0 to 1), or null if either fingerprint is null."""
    width = lit(_SAMPLE_DIGITS)
    starts = sequence(lit(1), length(left), width)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return when(right.isNotNull(), array_size(matches) / array_size(starts))


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Return one row per distinct word in each text, with its ``term`` hash and ``weight``.

    ``total`` is the sum of the text's weights. A text with no words counts as one empty word.
    """
    words, run_ends = col("words"), col("ends")
    tokens = split(lower(btrim("text", lit(_SPACES))), f"[{_SPACES}]+")
    indices = sequence(lit(1), size(words))
    return (
        texts.withColumn(
            "words", sort_array(transform(tokens, lambda word: xxhash64(word)))
        )
        .withColumn(
            "ends", F.filter(indices, lambda n: ~words[n - 1].eqNullSafe(get(words, n)))
        )
        # A non-outer explode would make Spark recompute the arrays to filter out empty ones.
        .select("*", posexplode_outer(run_ends).alias("run", "end"))
        .withColumn("term", words[col("end") - 1])
        .withColumn(
            "weight", col("end") - coalesce(get(run_ends, col("run") - 1), lit(0))
        )
        .withColumn("total", size(words))
        .drop("text", "words", "ends")
    )


def _draw_samples(terms: DataFrame, n_samples: int, seed: int) -> DataFrame:
    """Compute a ``draw`` per term and sample ``number``: key in the high bits, sample in the low.

    For a given seed, the random values depend only on the term and sample number, so all documents
    share them. The minimum key selects the sample, a hash of the term and its quantised weight.
    """
    hash_a = col("first")
    hash_b = col("second")
    weight = col("weight")
    # The negative log of the product of two uniform variates is Gamma(2, 1).
    rate_u = _uniform(hash_a, 0, 24) * _uniform(hash_a, 24, 24)
    scale_u = _uniform(hash_b, 0, 24) * _uniform(hash_b, 24, 24)
    rate = -log(rate_u)
    scale = -log(scale_u)
    phase = _uniform(hash_a, 48, 16)
    step = floor(col("log_weight") / rate + phase)
    log_key = log(scale) - rate * (step - phase + 1)
    sample = _low_bits(xxhash64(hash_b, step), _SAMPLE_BITS)
    draw = shiftleft(floor(log_key * _KEY_STEPS), _SAMPLE_BITS).bitwiseOR(sample)

    # Logarithms dominate the cost, so prune most terms first with a bound that avoids them.
    key_lower_bound = rate_u * 2 * (1 - scale_u) / ((1 + scale_u) * weight)
    is_candidate = (key_lower_bound * col("total") < _HOPELESS_KEY) | (col("run") == 0)
    rng_key = col("term").bitwiseXOR(col("number") + lit(seed << 32))
    return (
        terms.withColumn("log_weight", log(weight))
        .withColumn("number", explode(sequence(lit(0), lit(n_samples - 1))))
        .withColumns(
            {"first": xxhash64(rng_key), "second": xxhash64(bitwise_not(rng_key))}
        )
        .filter(is_candidate)
        .withColumn("draw", draw)
    )


def _uniform(bits: Column, offset: int, n_bits: int) -> Column:
    """Map ``n_bits`` bits, starting at bit ``offset``, to a value in the open interval (0, 1)."""
    return (_low_bits(shiftrightunsigned(bits, offset), n_bits) + 0.5) * 0.5**n_bits


def _low_bits(bits: Column, n_bits: int) -> Column:
    return bits.bitwiseAND((1 << n_bits) - 1)
