"""The filter audit against running every order over the documents."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from strata.llm import filter_audit


def test_adjacent_swaps_reach_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in filter_audit.adjacent_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == factorial(n)


def failures(text: str) -> str:
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return "".join(name for name, bad in {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }.items() if bad)


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Rows are (part, failed filters, good, toxic)."""
    found = []
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed_in_all[name] += len(gone)
                steps.append((part, "".join(order), step, name, len(left), len(gone),
                              sum(name in r[1] for r in mine) - len(gone), sum(r[1] == name for r in mine),
                              sum(r[2] for r in gone), sum(r[3] for r in gone)))
        found += [(*s, removed_in_all[s[3]]) for s in steps]
    return sorted(found)


def test_audit_matches_brute_force(spark):
    prose = " ".join(f"word{i}" for i in range(60))  # made-up texts, each failing other filters
    texts = [None, "", prose, prose, prose + " #", "Big Words " * 40, "again " * 70, prose.upper(), prose.upper() + "*",
             "A B", "A B", "漢字 " * 30, prose + " end", prose, "x" * 70_000]
    docs = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "column") for i, t in enumerate(texts)]
    # Label rows may repeat and miss documents.
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)] + [(4, 1, 1), (99, 1, 1), (None, 1, 1)]
    good, toxic = ({i for i, *marks in labels if marks[m]} for m in (0, 1))
    rows = []
    for i, text, source, _ in docs:
        copy = any((t or "") == (text or "") for t in texts[:i])
        rows.append((source or "", failures(text or "") + "E" * copy, i in good, i in toxic))
    got = filter_audit.audit_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string, source string, failed string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    names = ["part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(tuple(r) for r in got.select(*names).collect()) == brute_force(rows)


def test_copies_with_repeated_and_null_ids(spark, no_documents):
    rows = [(2, "a"), (2, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, source string")
    copies = [(r.doc_id, r.failed >= filter_audit.COPY) for r in filter_audit.document_failures(docs).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(copies, key=key) == [(1, False), (2, False), (2, False), (3, True), (None, False), (None, False), (None, True)]
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_documents(no_documents, labels).collect() == []
