"""CSV upload operators against a brute-force Python version built on the
standard csv module, on small files made up for the test (odd rows
included)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

import pytest

from strata.operators import uploads

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up upload files covering quoting, line ends and dirty cells.
FILES = {
    "csv_upload/a.csv": "a,b\n1,x\n1, x \n,\n,\n2,\n",
    "csv_upload/quotes.csv": 'id,note,amount\r\n1,"say ""hi"", then\r\nleave",3.50\r\n2,plain,3.5\r\n\r\n3,"",NA\r\n',
    "csv_upload/ragged.csv": "a,a_2,A,,Tổng tiền\n1,2\n,,,,\n4,5,6,7,8\n4,5,6,7,8\n",
    "csv_upload/types.csv": "n,f,b,s,e\n1,1,TRUE,x,\n-2,1.0,false,N/A,\n+3,2e1,True,None,\n1,1.00,true,x,\n",
    "csv_upload/bom.csv": "\ufeffKey,Value\nk1,10\nk2,20",
    "csv_upload/header_only.csv": "Order ID,order-id,2024 Sales,%%\n",
    "csv_upload/empty.csv": "",
    "csv_upload/wide.csv": "a,b\n1,2,3\n",
    "csv_upload/spaces.csv": " x , y \n  ,  \n a , b \n",
}

NA = set(uploads.NA_TOKENS)


def py_parse(text):
    rows = [r for r in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")) if r != []]
    if not rows:
        return None, []
    return rows[0], rows[1:]


def py_names(header):
    out, uses = [], {}
    for i, raw in enumerate(header):
        b = re.sub(r"[^a-z0-9]+", "_", raw.lower()).strip("_")
        b = f"col_{i}" if not b else (f"col_{b}" if b[0].isdigit() else b)
        uses[b] = uses.get(b, 0) + 1
        if uses[b] == 1 and b not in out:
            out.append(b)
            continue
        k = max(uses[b], 2)
        while f"{b}_{k}" in out:
            k += 1
        out.append(f"{b}_{k}")
    return out


def py_cell(c):
    if c is None:
        return None
    s = c.strip()
    return None if s in NA else s


def py_type(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    return "string"


def py_typed(v, kind):
    if v is None:
        return None
    return {"bigint": int, "double": float, "boolean": lambda x: x.lower() == "true", "string": str}[kind](v)


def py_clean(text):
    header, recs = py_parse(text)
    if header is None or any(len(r) > len(header) for r in recs):
        return None
    names = py_names(header)
    padded = [[py_cell(c) for c in r + [None] * (len(header) - len(r))] for r in recs]
    kinds = [py_type([r[i] for r in padded]) for i in range(len(header))]
    typed = [tuple(py_typed(v, k) for v, k in zip(r, kinds)) for r in padded]
    kept, seen, dropped, dup = [], set(), 0, 0
    for t in typed:
        if all(v is None for v in t):
            dropped += 1
        elif t in seen:
            dup += 1
        else:
            seen.add(t)
            kept.append(t)
    rows = [dict(zip(names, t)) for t in kept]
    nulls = sum(v is None for t in kept for v in t)
    return {"names": names, "kinds": kinds, "rows": rows,
            "metrics": (len(recs), len(kept), dropped, dup, nulls)}


@pytest.fixture(scope="module")
def objects(spark):
    rows = [(k, f"etag-{i}", len(v), T0 + dt.timedelta(minutes=i), v) for i, (k, v) in enumerate(FILES.items())]
    return spark.createDataFrame(rows, "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string")


def test_parse_matches_csv_module(spark, objects):
    parsed = uploads.parse_and_materialize(objects)
    got = {}
    for r in uploads.records(parsed).collect():
        got.setdefault(r.source_key, []).append((r.record_number, list(r.header), list(r.cells)))
    for key, text in FILES.items():
        header, recs = py_parse(text)
        if header is None or any(len(x) > len(header) for x in recs):
            assert key not in got, key
            continue
        want = [(i + 1, header, r + [None] * (len(header) - len(r))) for i, r in enumerate(recs)]
        assert sorted(got.get(key, [])) == want, key


def test_header_names_match_rule(spark, objects):
    files = uploads.parse_and_materialize(objects).files
    got = {}
    for r in uploads.header_names(files).orderBy("source_key", "position").collect():
        got.setdefault(r.source_key, []).append(r.column_name)
    for key, text in FILES.items():
        header, _ = py_parse(text)
        if header is None:
            assert key not in got
        else:
            assert got[key] == py_names(header), key
    assert got["csv_upload/header_only.csv"] == ["order_id", "order_id_2", "col_2024_sales", "col_3"]
    assert got["csv_upload/ragged.csv"] == ["a", "a_2", "a_3", "col_3", "t_ng_ti_n"]


def test_clean_rows_types_and_metrics_match(spark, objects):
    files, rows, metrics = uploads.clean_uploads(objects)
    got_rows = {}
    for r in rows.collect():
        got_rows.setdefault(r.source_key, []).append((r.row_number, json.loads(r.row_json)))
    got_metrics = {r.source_key: (r.raw_rows, r.cleaned_rows, r.dropped_rows, r.duplicate_rows, r.null_cells) for r in metrics.collect()}
    for key, text in FILES.items():
        want = py_clean(text)
        if want is None:
            assert key not in got_metrics and key not in got_rows, key
            continue
        assert got_metrics[key] == want["metrics"], key
        numbered = sorted(got_rows.get(key, []))
        assert [n for n, _ in numbered] == list(range(1, len(want["rows"]) + 1)), key
        assert [row for _, row in numbered] == want["rows"], key
        raw, clean, dropped, dup, _ = want["metrics"]
        assert raw == clean + dropped + dup
    assert got_metrics["csv_upload/a.csv"] == (5, 2, 2, 1, 1)


def test_type_inference(spark, objects):
    parsed = uploads.parse_and_materialize(objects)
    types = uploads.column_types(parsed.files, uploads.cells(uploads.records(parsed)))
    got = {(r.source_key, r.column_name): r.inferred_type for r in types.collect()}
    assert [got[("csv_upload/types.csv", c)] for c in "nfbse"] == ["bigint", "double", "boolean", "string", "double"]
    assert got[("csv_upload/header_only.csv", "order_id")] == "double"


def test_pending_uploads_rules(spark):
    listing = spark.createDataFrame(
        [("csv_upload/ok.csv", "e1", 1, T0, True), ("csv_upload/failed.csv", "e2", 1, T0, True),
         ("csv_upload/changed.csv", "new", 1, T0, True), ("incoming/copy.csv", "e1", 1, T0, False),
         ("csv_upload/blank.csv", "e5", 1, T0, True)],
        "source_key string, etag string, source_size bigint, source_last_modified timestamp, in_prefix boolean",
    )
    events = spark.createDataFrame(
        [("csv_upload/ok.csv", "e1", "success"), ("csv_upload/failed.csv", "e2", "failed"),
         ("csv_upload/changed.csv", "old", "success"), ("csv_upload/gone.csv", "e9", "success"),
         ("csv_upload/blank.csv", "", "success"), ("csv_upload/ok.csv", "e1", "success")],
        "source_key string, etag string, status string",
    )
    got = sorted(r.source_key for r in uploads.pending_uploads(listing, events).collect())
    assert got == ["csv_upload/blank.csv", "csv_upload/changed.csv", "csv_upload/failed.csv", "incoming/copy.csv"]


def test_listing_accepts_csv_in_any_case(spark):
    objs = spark.createDataFrame(
        [("csv_upload/a.CSV", "e", 1, T0, "x"), ("incoming/b.csv", "e", 1, T0, "x"), ("csv_upload/c.txt", "e", 1, T0, "x")],
        "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string",
    )
    got = {r.source_key: r.in_prefix for r in uploads.list_uploads(objs).collect()}
    assert got == {"csv_upload/a.CSV": True, "incoming/b.csv": False}
    assert [r.source_key for r in uploads.list_uploads(objs, allow_anywhere=False).collect()] == ["csv_upload/a.CSV"]


def test_priority_puts_prefix_first_then_oldest_then_key(spark):
    rows = [("incoming/old.csv", "e", 1, T0, False), ("csv_upload/new.csv", "e", 1, T0 + dt.timedelta(days=1), True),
            ("csv_upload/b.csv", "e", 1, T0, True), ("csv_upload/a.csv", "e", 1, T0, True)]
    df = spark.createDataFrame(rows, "source_key string, etag string, source_size bigint, source_last_modified timestamp, in_prefix boolean")
    got = [r.source_key for r in uploads.prioritize(df).orderBy("priority").collect()]
    assert got == ["csv_upload/a.csv", "csv_upload/b.csv", "csv_upload/new.csv", "incoming/old.csv"]


def test_phone_rows(spark):
    # Invented phone numbers.
    objs = spark.createDataFrame(
        [("csv_upload/p.csv", "e", 1, T0, "Name,Phone\nA,+84 (90) 123-0042\nB,\nC,n/a\n")],
        "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string",
    )
    _, rows, _ = uploads.clean_uploads(objs)
    got = sorted((r.row_number, r.phone_raw, r.phone) for r in uploads.phone_rows(rows).collect())
    assert got == [(1, "+84 (90) 123-0042", "+84901230042"), (2, None, None), (3, None, None)]


def test_keeping_empty_rows_counts_them_as_duplicates(spark):
    objs = spark.createDataFrame(
        [("csv_upload/a.csv", "e", 1, T0, "a,b\n1,x\n1, x \n,\n,\n2,\n")],
        "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string",
    )
    _, _, metrics = uploads.clean_uploads(objs, drop_empty=False)
    m = metrics.first()
    assert (m.raw_rows, m.dropped_rows, m.duplicate_rows, m.cleaned_rows, m.null_cells) == (5, 0, 2, 3, 3)


@pytest.mark.parametrize("sep", [";", "\t", "|"])
def test_other_separators_match_csv_module(spark, sep):
    # Made-up files: the comma test files rewritten with another separator.
    texts = {
        "csv_upload/semi.csv": f'id{sep}note{sep}amount\n1{sep}"a{sep}b, c"{sep}3,5\n2{sep}"say ""hi"""{sep}\n\n3{sep}{sep}NA\n',
        "csv_upload/ragged.csv": f"a{sep}b{sep}c\n1{sep}2\n{sep}{sep}\n",
    }
    rows = [(k, f"e{i}", len(v), T0, v) for i, (k, v) in enumerate(texts.items())]
    objs = spark.createDataFrame(rows, "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string")
    parsed = uploads.parse_and_materialize(objs, sep)
    got = {}
    for r in uploads.records(parsed).collect():
        got.setdefault(r.source_key, []).append((r.record_number, list(r.header), list(r.cells)))
    for key, text in texts.items():
        recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r != []]
        header = recs[0]
        want = [(i + 1, header, r + [None] * (len(header) - len(r))) for i, r in enumerate(recs[1:])]
        assert sorted(got[key]) == want, key


def test_separator_must_be_one_plain_character(spark, objects):
    for bad in ("", ";;", '"', "\n"):
        with pytest.raises(ValueError):
            uploads.split_records(objects, bad)


def test_objects_from_files_decodes_the_given_charset(spark, scratch):
    import hashlib
    import os

    # Made-up upload in Latin-1 with non-ASCII names.
    data = "name,city\nJosé,Málaga\n".encode("iso-8859-1")
    folder = os.path.join(scratch, "uploads", "csv_upload")
    os.makedirs(folder)
    with open(os.path.join(folder, "latin.csv"), "wb") as fh:
        fh.write(data)
    root = os.path.join(scratch, "uploads")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    row = uploads.objects_from_files(files, root, "ISO-8859-1").first()
    assert row.source_key == "csv_upload/latin.csv"
    assert row.etag == hashlib.md5(data).hexdigest()
    assert row.source_size == len(data)
    assert row.content == "name,city\nJosé,Málaga\n"
    cheap = uploads.objects_from_files(files, root, "ISO-8859-1", fingerprint="size_mtime").first()
    millis = int(os.path.getmtime(os.path.join(folder, "latin.csv")) * 1000)
    assert cheap.etag == hashlib.md5(f"{len(data)}:{millis}".encode()).hexdigest()
    with pytest.raises(ValueError):
        uploads.objects_from_files(files, root, fingerprint="crc")


def test_shuffled_file_joins_give_the_same_rows(spark, objects, monkeypatch):
    def snapshot(result):
        _, rows, metrics = result
        return sorted(map(tuple, rows.drop("source_last_modified").collect())), sorted(map(tuple, metrics.collect()))

    broadcast = snapshot(uploads.clean_uploads(objects))
    monkeypatch.setattr(uploads, "BROADCAST_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not uploads.parse_and_materialize(objects).small
        shuffled = snapshot(uploads.clean_uploads(objects))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_one_large_file_is_cleaned_whole(spark):
    # Made-up upload: one file far larger than the others, with repeats and
    # empty rows, against the brute-force cleaner.
    body = "".join(f"{i % 997},name {i % 1013},{(i * 7) % 50}.5\n" if i % 211 else ",,\n" for i in range(20000))
    big = "id,name,amount\n" + body
    rows = [("csv_upload/big.csv", "e-big", len(big), T0, big), ("csv_upload/small.csv", "e-small", 9, T0, "a\n1\n2\n1\n")]
    objs = spark.createDataFrame(rows, "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string")
    _, out, metrics = uploads.clean_uploads(objs)
    got = {r.source_key: (r.raw_rows, r.cleaned_rows, r.dropped_rows, r.duplicate_rows, r.null_cells) for r in metrics.collect()}
    assert got["csv_upload/big.csv"] == py_clean(big)["metrics"]
    assert got["csv_upload/small.csv"] == py_clean("a\n1\n2\n1\n")["metrics"]
    numbers = sorted(r.row_number for r in out.where("source_key = 'csv_upload/big.csv'").select("row_number").collect())
    assert numbers == list(range(1, py_clean(big)["metrics"][1] + 1))


def test_column_profile_matches_brute_force(spark, objects):
    got = {(r.source_key, r.position): r for r in uploads.column_profile(uploads.parse_and_materialize(objects)).collect()}
    for key, text in FILES.items():
        header, recs = py_parse(text)
        if header is None or any(len(x) > len(header) for x in recs):
            assert not any(k == key for k, _ in got), key
            continue
        names, kinds = py_clean(text)["names"], py_clean(text)["kinds"]
        for i, name in enumerate(names):
            values = [py_cell(r[i] if i < len(r) else None) for r in recs]
            present = [v for v in values if v is not None]
            r = got[(key, i)]
            assert (r.column_name, r.inferred_type) == (name, kinds[i]), (key, i)
            assert (r.cells, r.null_cells) == (len(values), len(values) - len(present)), (key, i)
            assert r.distinct_estimate == len(set(present)), (key, i)
            assert r.min_length == (min(map(len, present)) if present else None), (key, i)
            assert r.max_length == (max(map(len, present)) if present else None), (key, i)
