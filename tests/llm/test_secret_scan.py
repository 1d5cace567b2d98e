"""Tests for secret spans (vs. Python regexes) and ownership-based classification. All credentials here are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tripmill.llm import queries
from tripmill.llm.secret_scan import scan_secrets

# Secret kind -> (regex, capture group of the value, minimum value length).
REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def random_string(seed, length=20, alphabet="GHJKLMNPQRSTUVWZ23456789"):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reported_plainly(text):
    matches = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in matches)
    return (
        *[spans.count(kind) for kind in REFERENCE_DETECTORS],
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def test_base_spans_match_reference_on_edge_cases(spark, tmp_path, as_if_large):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "abc",
    ]
    parts += [
        random_string(1, 7),
        random_string(2, 11),
        random_string(3, 12),
        random_string(4, 31, "0af"),
        random_string(5, 16, "19bc"),
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(20_000, 1)} secret={random_string(6)}",
        f"token={random_string(7)} " * 3000,
        "a" * 200_000,
    ]
    add_edge_cases(documents(spark, dict(enumerate(texts)))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = collect_by_id(
        queries.secret_scan(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    base_results = {
        doc_id: (*row[:4], re.sub(r",opaque:\d+:\d+", "", f",{row[4]}")[1:])
        for doc_id, row in results.items()
    }
    assert (
        base_results == dict(enumerate(map(reported_plainly, texts)))
        and base_results != results
    )


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    locations_by_text = {
        f"AKIA{random_string('manual')}": [(owner, "docs") for owner in "abcde"],
        f"ghp_{random_string('tutorial')}": [(owner, "docs") for owner in "abcde"],
        f"password={random_string('own')}": [
            ("a", f"fork {number}") for number in range(40)
        ],
        f"token: {random_string('leaked')}": [
            ("a", "x"),
            ("a", "x"),
            (None, None),
            ("b", "x"),
        ],
        f"the standard digest x{random_string('constant', 30)}": [
            (owner, "docs") for owner in "abcde"
        ],
        f"log in with x{random_string('bare', 30)}": [("c", "x")],
        "password=changeme1": [("a", "x")],
        "secret=aaaabbbb": [("a", "x")],
        f"see ghp_{random_string('live')}": [("c", "x")],
        f"db://admin:{random_string('url')}@host": [("c", "x")],
    }
    rows = [
        (text, repository, owner)
        for text, locations in locations_by_text.items()
        for owner, repository in locations
    ]
    docs = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    findings_df = scan_secrets(docs, owner=F.upper("source"), repository="lang")
    expected = [
        ("access", 5, 5, "example", 5),
        ("assign", 1, 40, "live", 40),
        ("assign", 3, 3, "shared", 4),
        ("assign", 1, 1, "placeholder", 2),
        ("opaque", 1, 1, "live", 1),
        ("service", 1, 1, "live", 1),
        ("url_password", 1, 1, "live", 1),
    ]
    assert_same_rows(
        collect_rows(
            findings_df.groupBy("kind", "n_owners", "n_repositories", "verdict").count()
        ),
        expected,
    )
    assert random_string("own") not in str(findings_df.collect())


def test_empty_input_returns_no_rows(no_documents):
    assert scan_secrets(no_documents).collect() == []
