"""Kept lines against a plain loop over all documents."""

from __future__ import annotations

from tagtrail.llm import line_dedup

CAPITALS = {k: k + 32 for k in range(65, 91)}


def line_key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(CAPITALS)


def plain_dedup(texts: dict[int, str | None]) -> dict[int, tuple]:
    holders: dict[str, set[int]] = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(line_key(line), set()).add(doc_id)
    result = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [
            line
            for line in lines
            if len(key := line_key(line)) < 40 or len(holders[key]) < 5 or max(holders[key]) == doc_id
        ]
        result[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def test_matches_plain_loop(corpus, odd_texts):
    shared = "This line is Shared by many documents, é, and is long"
    texts = dict(odd_texts)
    for k in range(20, 32):
        lines = [f"own line {j} of document {k}, which is long enough to count" for j in range(150)]
        lines[3 * k] = f"\t{shared.upper() if k % 2 else shared} "
        lines[70:72] = [shared, shared]
        texts[k] = "\n".join(lines + ["x" * 40] * (k % 3) + ["y" * 39, ""])
    found = line_dedup.dedup_lines(corpus(texts)).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == plain_dedup(texts)


def test_whole_text_can_go(corpus):
    texts = {k: "the only line of these documents, long enough" for k in range(6)}
    found = {row.doc_id: row for row in line_dedup.dedup_lines(corpus(texts)).collect()}
    assert [found[k].kept_text for k in range(6)] == [""] * 5 + [texts[5]]


def test_row_without_doc_id_keeps_its_lines(corpus):
    line = "a line that six rows share, long enough to count"
    rows = [(None, line)] + [(k, line) for k in range(5)]
    found = [row for row in line_dedup.dedup_lines(corpus(rows)).collect() if row.doc_id is None]
    assert [(row.n_dropped, row.kept_text) for row in found] == [(0, line)]


def test_empty_table(corpus):
    assert line_dedup.dedup_lines(corpus({})).count() == 0
