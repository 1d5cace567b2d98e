"""Test line deduplication against hand-computed cases and a sequential reference implementation."""

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, add_edge_cases, collect_by_id, documents
from tripmill.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(texts, window_lines):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n") if text else []
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\v\f"))
        ]
        removed = set()
        for start in range(len(non_blank_lines) - window_lines + 1):
            indices, window = zip(*non_blank_lines[start : start + window_lines])
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result[doc_id] = (deduped_text if text else text, len(lines), len(removed))
    return result


def test_removes_duplicate_windows_and_keeps_first_occurrence(spark):
    texts = {
        5: "x\na\n\n b \r\nc\nd\ny",
        -1: "a\nb\nc\nd",
        7: "a\nb\nz\nc\nd",
        8: "p\nq\nr\n-\np\nq\nr",
    }
    assert collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "text", "removed_lines"
    ) == {
        -1: (texts[-1], []),
        5: ("x\ny", [(1, 6)]),
        7: (texts[7], []),
        8: ("p\nq\nr\n-", [(4, 7)]),
    }


@pytest.mark.parametrize("window_lines", [1, 3])
def test_matches_sequential_reference_on_edge_cases(spark, as_if_large, window_lines):
    rng = random.Random(3)
    lines = ["", " ", "a", "a ", "A", "b\r", "c", "é", "d e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["menu\nhome\nabout"] * 40,
        "\n".join(str(line % 9000) for line in range(20_000)),
    ]
    texts = dict(enumerate(texts))
    result = remove_repeated_lines(
        add_edge_cases(documents(spark, texts)).withColumnRenamed("rule", "N_LINES"),
        window_lines,
    )
    expected = reference_line_dedup(texts, window_lines) | {None: (None, 0, 0)}
    assert collect_by_id(result, "text", "n_lines", "n_removed_lines") == expected
    assert set(collect_by_id(result, "start", "`a.b`").values()) == {("mine", "mine")}


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_lines(no_documents).collect() == []
