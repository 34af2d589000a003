"""Test credential linking against a Python reference. All credentials and hosts are fake."""

import random
import re
from hashlib import sha256

from tests.llm.support import (
    physical_plan,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tillbook.llm.credentials import Rule, find_credentials
from tillbook.llm.queries import credential_spans, read_corpus_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
ACCESS_ID = "AKIA" + "MADEUP" * 3
BARE_KEY = "Made/Up1" * 5


def summarize_strong_spans(text):
    matches = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 12
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16],
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind in range(3)
        for match in matches[kind]
    )
    serialized_spans = (
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in spans
    )
    return *map(len, matches), sha256(",".join(serialized_spans).encode()).hexdigest()


def detect_spans(spark, texts, **options):
    spans_by_doc = dict(
        rows(find_credentials(table(spark, enumerate(texts)), **options))
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans_by_doc[n]]
        for n, text in enumerate(texts)
    ]


def test_strong_spans_match_python_regex(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "🥐",
    ]
    fragments += ["password = ", "x" * 11, " ", "\n\n", "toKen="]
    data = rows(read_corpus_table(spark, sample, "documents"), "doc_id", "text")
    data += [(-n, "".join(rng.choices(fragments, k=40))) for n in range(1, 400)]
    table(spark, data).write.parquet(str(tmp_path / "documents.parquet"))
    result = credential_spans(spark, str(tmp_path))
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    expected = [(doc_id, *summarize_strong_spans(text)) for doc_id, text in data]
    assert all(any(row[kind] for row in expected) for kind in (1, 2, 3))
    assert_same_rows(rows(result.drop("spans")), expected)


def test_weak_matches_require_nearby_complementary_match(spark):
    login_spans = [("user", "user=bob"), ("short", "password=tea")]
    cases = {
        "password=tea": [],
        "user=bob host=db.example 192.0.2.7": [],
        f"password=tea {BARE_KEY}": [],
        "user=bob\npassword=tea": login_spans,
        "user=bob" + " " * 200 + "password=tea": login_spans,
        "user=bob" + " " * 201 + "password=tea": [],
        "user=bob\n \npassword=tea": [],
        "user=bob\n[other]\npassword=tea": [],
        f"{BARE_KEY} é {ACCESS_ID}": [("key", BARE_KEY), ("access", ACCESS_ID)],
        "192.0.2.7:22 " + "ab" * 8: [("address", "192.0.2.7:22"), ("hex", "ab" * 8)],
        "at ftp://al:tea@db.example/x": [
            ("host", "ftp://al:tea@db.example"),
            ("login", "al:tea"),
        ],
    }
    assert detect_spans(spark, list(cases)) == list(cases.values())


def test_interval_join_matches_brute_force(spark):
    rng, max_gap = random.Random(1), 7
    rules = [
        Rule("s", "secret", "s+"),
        Rule("i", "identifier", "i+"),
        Rule("e", "endpoint", "e+"),
    ]
    runs = [letter * size for letter in "sie...." for size in (1, 2, 6, 7, 8, 20)] + [
        ".\n\n."
    ]
    texts = ["".join(rng.choices(runs, k=30)) for _ in range(150)]

    def find_linked_spans(text):
        matches = list(re.finditer("s+|i+|e+", text))
        for match in matches:
            candidates = (
                other for other in matches if ("s" in other[0]) != ("s" in match[0])
            )
            gaps = (
                text[min(match.end(), c.end()) : max(match.start(), c.start())]
                for c in candidates
            )
            if any(len(gap) <= max_gap and "\n" not in gap for gap in gaps):
                yield match[0][0], match[0]

    assert detect_spans(spark, texts, rules=rules, reach=max_gap) == [
        list(find_linked_spans(t)) for t in texts
    ]


def test_edge_case_rows_are_scanned_independently(spark):
    dense_text = "user=bob password=tea " * 5_000
    data = [
        (1, None, 0),
        (2, "", 0),
        (None, ACCESS_ID, 1),
        (None, ACCESS_ID, 1),
        (3, "x", 0),
    ]
    data += [(3, f"{random_text(0, 100_000)} {ACCESS_ID}", 1), (4, dense_text, 10_000)]
    docs = with_conflicting_columns(
        table(spark, [row[:2] for row in data]), "start", "kind", "scope"
    )
    actual = rows(find_credentials(docs))
    assert_same_rows(
        [(n, len(spans)) for n, spans in actual],
        [(n, span_count) for n, _, span_count in data],
    )
    assert {(spans[0].start, spans[0].end) for n, spans in actual if n is None} == {
        (0, 22)
    }
    assert find_credentials(table(spark, [])).collect() == []
