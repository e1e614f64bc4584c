"""Jobs without a SQL statement, checked against brute-force Python or exact round trips."""

import hashlib
import json
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from kestrel.operators import documents as D
from kestrel.operators import text as T
from kestrel.plans import movement


def _java_split(s, pattern):
    pieces = re.split(pattern, s)
    if s == "":
        return [""]
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_url_parts_match_python(spark, sf0001):
    got = sorted(tuple(r) for r in movement.url_parts(spark, sf0001).collect())
    urls = pq.read_table(os.path.join(sf0001, "click_events.parquet"), columns=["url"]).column("url").to_pylist()
    want = sorted((pos, i, p) for pos, u in enumerate(urls) if u is not None
                  for i, p in enumerate(_java_split(u, r"[?&]")))
    assert got == want


def test_url_parts_odd_values(spark):
    df = spark.createDataFrame([(0, ""), (1, "?"), (2, "./a?x=1&&y=2&"), (3, None), (4, "./b")], "pos bigint, url string")
    got = sorted(tuple(r) for r in T.url_parts(df).collect())
    assert got == [(0, 0, ""), (2, 0, "./a"), (2, 1, "x=1"), (2, 2, ""), (2, 3, "y=2"), (4, 0, "./b")]


def test_word_count_matches_python(spark, sf0001):
    got = {r["word"]: r["cnt"] for r in movement.word_count(spark, sf0001).collect()}
    texts = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["text"]).column("text").to_pylist()
    want = {}
    for t in texts:
        if t is None:
            continue
        for line in t.split("\n"):
            if line.endswith("\r"):
                line = line[:-1]
            for w in line.split(" "):
                if w:
                    want[w] = want.get(w, 0) + 1
    assert got == want


def test_stream_word_count_equals_word_count(spark, sf0001):
    batch = {r["word"]: r["cnt"] for r in movement.word_count(spark, sf0001).collect()}
    stream = {r["word"]: r["cnt"] for r in movement.stream_word_count(spark, sf0001).collect()}
    assert stream == batch


def test_parse_lines_flags_bad_lines(spark):
    # made-up click lines, some deliberately malformed
    lines = ["u1,./home,1000", " u2 , ./cart ,\t2000 ", "u3,./a,b,3000", ",./x,1", "u4,,5", "u5,./y,",
             "u6,./z,99999999999999999999", "u7,./w,1.5", "", "u8,./v,-7"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r["raw"]: r for r in T.parse_event_lines(df).collect()}
    assert not got["u1,./home,1000"]["bad"] and got["u1,./home,1000"]["ts"] == 1000
    assert got[" u2 , ./cart ,\t2000 "]["user"] == "u2" and got[" u2 , ./cart ,\t2000 "]["ts"] == 2000
    for bad in ["u3,./a,b,3000", ",./x,1", "u4,,5", "u5,./y,", "u6,./z,99999999999999999999", "u7,./w,1.5", ""]:
        assert got[bad]["bad"] and got[bad]["user"] is None and got[bad]["event_time"] is None
    assert got["u8,./v,-7"]["ts"] == -7


def test_sku_documents_parse_back(spark, sf0001):
    docs = {r["doc_id"]: json.loads(r["doc"]) for r in movement.sku_search_documents(spark, sf0001).collect()}
    rows = pq.read_table(os.path.join(sf0001, "sku_info.parquet")).to_pylist()
    assert len(docs) == len(rows)
    for r in rows:
        d = docs[str(r["sku_id"])]
        assert d["sku_id"] == r["sku_id"] and d["title"] == r["name"]
        assert ("category_id" in d) == (r["category_id"] is not None)
        assert str(r["price"]) == format(d["price"], ".2f") or float(r["price"]) == d["price"]
        assert d["from_date"] == r["from_date"].isoformat()


def test_click_documents_keep_null_urls(spark):
    df = spark.createDataFrame([("u1", "./a"), ("u2", None), (None, "./b")], "user string, url string")
    docs = sorted(json.dumps(json.loads(r["doc"]), sort_keys=True) for r in D.keyed_value_documents(df, "user", "url").collect())
    assert docs == ['{"u1": "./a"}', '{"u2": null}']


def test_normalize_documents(spark):
    rows = [("a", ["l1", "l2"], ["p"], "v"), ("b", None, ["p1", "p2"], None), ("c", None, None, "v3"),
            ("d", None, None, None), ("e", [], None, "x")]
    df = spark.createDataFrame(rows, "title string, content array<string>, paragraphs array<string>, verse string")
    got = {r["title"]: r for r in D.normalize_documents(df).collect()}
    assert got["a"]["verse"] == "l1\nl2"
    assert got["a"]["doc_id"] == hashlib.sha256("l1\nl2".encode()).hexdigest()
    assert got["b"]["verse"] == "p1\np2" and got["c"]["verse"] == "v3"
    assert got["d"]["empty_text"] and got["d"]["doc_id"] is None
    assert got["e"]["empty_text"] and got["e"]["verse"] == ""
    assert {r["author"] for r in got.values()} == {"anonymous"}


def test_sku_change_apply_matches_python(spark, sf001):
    got = {r["sku_id"]: tuple(r) for r in movement.sku_change_apply(spark, sf001).collect()}
    snap = {r["sku_id"]: r for r in pq.read_table(os.path.join(sf001, "sku_info.parquet")).to_pylist()}
    changes = pq.read_table(os.path.join(sf001, "row_changes.parquet")).to_pylist()
    by_seq = {c["seq"]: c for c in changes if c["db"] == "shop" and c["tbl"] == "sku_info" and c["op"] in "cud"}
    last = {}
    for seq in sorted(by_seq):
        c = by_seq[seq]
        img = json.loads(c["after"] or c["before"])
        last[int(img["sku_id"])] = c
    want = {k: dict(v) for k, v in snap.items()}
    for k, c in last.items():
        if c["op"] == "d":
            want.pop(k, None)
            continue
        after = json.loads(c["after"])
        row = want.get(k, {"sku_id": k, "name": None, "category_id": None, "from_date": None, "price": None})
        for f in ("name", "category_id", "from_date", "price"):
            if f in after:
                row[f] = after[f]
        want[k] = row
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[1] == w["name"] and g[2] == (None if w["category_id"] is None else int(w["category_id"]))
        assert (g[3].isoformat() if g[3] else None) == (str(w["from_date"]) if w["from_date"] else None)
        assert (None if g[4] is None else float(g[4])) == (None if w["price"] is None else round(float(w["price"]), 2))
