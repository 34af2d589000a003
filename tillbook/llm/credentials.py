"""Detect credentials in text by linking their parts, using only built-in Spark functions.

A usable credential has several parts: an account *identifier*, a *secret* that authenticates it,
and an *endpoint* to connect to. *Strong* matches are reported on their own. A *weak* match, such as
a username, a short password or an address, is reported only near a complementary part: a secret
requires an identifier or an endpoint, and either of those requires a secret.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.common.columns import text_or_empty
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule that classifies the leftmost non-overlapping matches of a Java regex.

    A match of ``pattern`` is strong if it also matches ``strong``. Otherwise it is weak, and is
    labeled ``weak_kind`` if that is set.
    """

    kind: str
    part: Literal["identifier", "secret", "endpoint", "boundary"]
    pattern: str
    strong: str | None = None
    weak_kind: str | None = None


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}"
_VALUE = "[A-Za-z0-9+/_.=-]"
_KEY = "[A-Za-z0-9+/_-]"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HOST = "[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?(?::[0-9]{1,5})?"

RULES = (
    Rule(
        "assign",
        "secret",
        f"{_SECRET_ASSIGNMENT}{_VALUE}+",
        f"^{_SECRET_ASSIGNMENT}{_VALUE}{{12}}",
        "short",
    ),
    Rule("access", "identifier", "AKIA[A-Z0-9]{14,}", strong="^"),
    Rule("hex", "secret", "[0-9a-f]{16,}", strong="^"),
    # A standalone key: 32 to 128 characters, including a digit, an uppercase and a lowercase letter.
    Rule(
        "key",
        "secret",
        rf"(?<!{_KEY})(?={_KEY}{{32,128}}+(?!{_KEY}))"
        rf"(?={_KEY}*[0-9])(?={_KEY}*[A-Z])(?={_KEY}*[a-z]){_KEY}+={{0,2}}",
    ),
    Rule("login", "secret", r"(?<=://)[^\s:/@]{1,128}:[^\s/@]{1,128}(?=@)"),
    Rule(
        "user",
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT}[A-Za-z0-9@_.+-]+",
    ),
    Rule(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:[a-z]{{2,12}}+://(?:[^\s/@]{{1,257}}@)?"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z]{{2,12}}://)){_HOST}",
    ),
    Rule(
        "address",
        "endpoint",
        rf"(?=[0-9])(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])(?::[0-9]{{1,5}})?",
    ),
)

# A blank line, or a section heading in square brackets, starts a new scope.
_BOUNDARY = Rule(
    "boundary", "boundary", r"\n[\x20\t\r]*+(?:\n|\[[\w .-]{1,64}\]\r?(?=\n))"
)


def find_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: all strong matches and linked weak matches.

    Complementary parts are linked if they are in the same scope and at most ``reach`` characters
    apart. Each span has ``start`` (zero-based, in code points), an exclusive ``end``, ``kind``, and
    the flags ``strong`` and ``linked``. Spans are sorted by start, then by rule order.

    Null or empty texts have no spans, and long texts are scanned in full. Each row gets the spans
    of its own text, even if its ID is null or duplicated. Other columns are ignored. Only match
    positions are shuffled, never the texts.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    doc_key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )
    texts = docs.select(doc_key, text_or_empty().alias("text"))
    matches = materialize(
        _find_scoped_matches(texts, [*rules, _BOUNDARY]), "credential-parts"
    )
    span = struct("start", "rule", "end", "kind", "strong", "linked")
    spans = transform(sort_array(collect_list(span)), lambda x: x.dropFields("rule"))
    findings = _with_links(matches, reach).filter(col("strong") | col("linked"))
    findings = findings.groupBy("document").agg(spans.alias("spans"))
    return (
        texts.select("document")
        .join(findings, "document", "left")
        .select("document.doc_id", coalesce("spans", array()).alias("spans"))
    )


def _find_scoped_matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, with its ``start`` and ``end`` offsets and ``scope`` index."""
    matches = concat(
        *(_extract_matches(col("text"), rule, i) for i, rule in enumerate(rules))
    )
    rule_window = Window.partitionBy("document", "rule").orderBy("number")
    doc_window = Window.partitionBy("document").orderBy("start")
    is_boundary = col("part") == _BOUNDARY.part
    return (
        texts.select("document", inline(matches))
        .distinct()
        .repartition("document")
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_boundary).over(doc_window))
        .filter(~is_boundary)
        .drop("number", "gap", "length")
    )


def _extract_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Extract each match with its length and preceding gap, whose running sum is its end offset."""

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        is_strong = pair["match"].rlike(rule.strong) if rule.strong else lit(False)
        return struct(
            lit(rule_index).alias("rule"),
            match_index.alias("number"),
            when(is_strong, rule.kind)
            .otherwise(rule.weak_kind or rule.kind)
            .alias("kind"),
            lit(rule.part).alias("part"),
            is_strong.alias("strong"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
        )

    pairs = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("match"),
    )
    matches = transform(
        F.filter(pairs, lambda x: x["match"].isNotNull()), build_match_struct
    )
    return when(text.rlike(rule.pattern), matches).otherwise(array())


def _with_links(matches: DataFrame, reach: int) -> DataFrame:
    """Add a ``linked`` flag to each match, using an interval join on bins of ``reach`` characters.

    A match extended by ``reach`` on both sides is wider than a bin, so it covers the start or end
    of every bin it overlaps. Each bin's coverage therefore aggregates to two bounds, and a match
    joins to at most one row per bin, however many matches its scope contains.
    """
    is_secret = col("part") == "secret"
    join_keys = ["document", "scope", "is_secret", "cell"]

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach))).alias("cell")

    low = col("start") - reach
    high = col("end") + reach
    covers_bin_start = low <= col("cell") * reach
    bin_coverage = (
        matches.select("*", (~is_secret).alias("is_secret"), explode_bins(low, high))
        .groupBy(join_keys)
        .agg(
            F.max(when(covers_bin_start, high)).alias("covered_to"),
            F.min(when(~covers_bin_start, low)).alias("covered_from"),
        )
    )
    overlaps = (col("start") <= col("covered_to")) | (col("end") >= col("covered_from"))
    return (
        matches.select(
            "*", is_secret.alias("is_secret"), explode_bins(col("start"), col("end"))
        )
        .join(bin_coverage, join_keys, "left")
        .groupBy(matches.columns)
        .agg((count_if(overlaps) > 0).alias("linked"))
    )
