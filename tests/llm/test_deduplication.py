from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import exact_dedup, simhash
from strata.llm.components import connected_components


def squeezed(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("identifier", [F.xxhash64, lambda c: F.length(c).cast("bigint")],
                         ids=["hash", "ambiguous identifiers"])
def test_exact_copies(documents, identifier):
    rows = documents.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[squeezed(r.text)].append(r.doc_id)
    lowest = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = sorted((str(r.doc_id), str(lowest[squeezed(r.text)]), len(groups[squeezed(r.text)]),
                   hashlib.sha256(squeezed(r.text).encode()).hexdigest()) for r in rows)
    got = exact_dedup.find_copies(documents, identifier).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)  # repeated rows too: one row of each group stays


def test_dropping_copies_keeps_columns(documents, no_documents):
    unique = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    kept = exact_dedup.drop_copies(unique)
    assert kept.columns == documents.columns
    assert kept.count() == len({squeezed(r.text) for r in unique.collect()})
    assert exact_dedup.find_copies(no_documents).count() == 0


def test_one_row_of_each_group_stays(documents):
    rows = documents.union(documents.where("doc_id > 90 OR doc_id IS NULL")).union(
        documents.where("doc_id < 75").selectExpr("CAST(NULL AS bigint)", "text", "source", "id", "copy"))
    groups, prints = defaultdict(list), defaultdict(list)
    near = components_by_force(sorted({expected_print(r.text) for r in rows.collect()}))
    for r in rows.collect():
        groups[squeezed(r.text)].append(r.doc_id)
        prints[near[expected_print(r.text)]].append(r.doc_id)
    for stage, found in ((exact_dedup.drop_copies, groups), (simhash.drop_near_copies, prints)):
        kept = stage(rows)
        assert kept.schema == rows.schema
        lowest = [min((i for i in ids if i is not None), default=None) for ids in found.values()]
        assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, lowest))


def expected_print(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(texts):
    assert [simhash.fingerprint_text(t) for t in texts] == [expected_print(t) for t in texts]


def test_golay_keys_meet_up_to_two_bits():
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    one, two = (np.uint64(1) << draw.integers(0, 64, 3000, dtype=np.uint64) for _ in range(2))
    for other in (prints ^ one, prints ^ one ^ two):
        pairs = zip(simhash.fuzzy_keys(prints), simhash.fuzzy_keys(other))
        assert all(np.intersect1d(a, b).size for a, b in pairs)


def components_by_force(prints: list[int]) -> dict[int, int]:
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("limit", [2048, 3], ids=["compared", "crowded"])
def test_links_connect_close_prints(spark, limit):
    draw = np.random.default_rng(3)
    prints = {int(p) for p in draw.integers(0, 1 << 62, 30)}
    for p in list(prints)[:6]:  # chains, each member a few bits from the last
        for _ in range(12):
            p ^= sum(1 << int(b) for b in draw.integers(0, 62, int(draw.integers(1, 4))))
            prints.add(p)
    frame = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    found = simhash.close_links(simhash.key_table(frame), limit=limit)
    crowded = found.where("a = b").select(F.col("a").alias("fp")).distinct()
    links = found.where("a != b").union(simhash.neighbour_links(crowded))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = components_by_force(sorted(prints))
    assert {p: roots.get(p, p) for p in prints} == want
    assert limit > 3 or crowded.count()


def test_near_duplicates(documents, no_documents):
    rows = documents.collect()
    groups = components_by_force(sorted({expected_print(r.text) for r in rows}))
    lowest: dict[int, int] = {}
    for r in rows:
        if r.doc_id is not None:
            root = groups[expected_print(r.text)]
            lowest[root] = min(lowest.get(root, r.doc_id), r.doc_id)
    want = sorted((str(r.doc_id), f"{expected_print(r.text):016x}", str(lowest.get(groups[expected_print(r.text)])))
                  for r in rows)
    got = simhash.near_duplicates(documents).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    assert simhash.near_duplicates(no_documents).count() == 0
    assert simhash.drop_near_copies(no_documents).columns == documents.columns


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 99), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}


@pytest.mark.parametrize("alphabet", [
    "的一是不了人我在有他这中大来上国。，", "的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可",
    "etaoinshrdlucmfwypvbgkjqxz     ", "if (x == y) { return call(a, b); }", "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфъ    ",
])
def test_an_inserted_character_changes_few_chunks(spark, alphabet):
    draw = random.Random(1)
    text = "".join(draw.choice(alphabet) for _ in range(40_000))  # made-up text of that script
    docs = spark.createDataFrame([(0, text), (1, text[:5000] + "+" + text[5000:])], "doc_id bigint, text string")
    before, after = ({c.id for c in r.chunks} for r in exact_dedup.chunk_lists(docs).orderBy("doc_id").collect())
    assert len(before) >= 8 and len(before & after) >= 0.8 * len(before)
