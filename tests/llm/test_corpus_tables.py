"""Operators over whole tables against brute force, on small rows made up for the tests."""

import random

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from kestrel.llm import decontamination, near_duplicates, reputation, sharding, warc
from kestrel.llm.components import connected_components
from kestrel.llm.storage import split_by_keys
from kestrel.llm.words import word_hashes

DOCS = "doc_id long, text string, node string, text_md5 string"


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(n))


def changed(rng, text, words):
    out = text.split(" ")
    at = rng.randrange(len(out) - words)
    out[at : at + words] = prose(rng, words).split(" ")
    return " ".join(out)


def test_components_of_chains_and_stars(spark):
    edges = [(f"a{i:02}", f"a{i + 1:02}") for i in range(40)] + [("b0", f"b{i}") for i in range(1, 30)] + [("c", "c"), (None, "d")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert {v for k, v in got.items() if k[0] == "a"} == {"a00"} and {v for k, v in got.items() if k[0] == "b"} == {"b0"}
    assert len(got) == 71


def test_split_by_keys_loses_no_key(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("k"))
    possible, others = split_by_keys(df, df["k"], df.where("k % 9 = 0"))
    assert possible.where("k % 9 = 0").count() == 2223 and possible.count() + others.count() == 20_000
    assert possible.count() < 2400


def test_near_duplicates(spark):
    rng = random.Random(1)
    texts = [prose(rng, 150) for _ in range(60)]
    groups = [[t] for t in texts]
    for group in groups[:20]:  # each copy differs from the first text, and more from other copies
        group += [changed(rng, group[0], 3) for _ in range(4)] + [group[0]]
    groups[20] += [changed(rng, groups[20][0], 3) for _ in range(60)]
    rows = [(g, t) for g, group in enumerate(groups) for t in group]
    made = [(i, t, "x", "y") for i, (_, t) in enumerate(rows)]
    odd = [(9000, None, "x", "y"), (9001, None, "x", "y"), (9002, "", "x", "y"), (9003, "", "x", "y"), (None, "two words", "x", "y"), made[0], made[0]]
    df = spark.createDataFrame(made + odd, DOCS)
    classes = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
    first = {}
    for i, (g, _) in enumerate(rows):
        assert classes[i] == first.setdefault(g, i)
    assert classes[9000] != classes[9001] and classes[9003] == 9002
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == sorted([*first.values(), 9000, 9001, 9002, -1])
    assert near_duplicates.drop_near_duplicates(df.limit(0)).count() == 0


def test_near_copies_inside_a_family_of_similar_texts(spark):
    rng = random.Random(11)
    template, texts = prose(rng, 900), []
    for _ in range(60):
        own = prose(rng, 40)
        texts += [f"{template} {own}", f"{template} {changed(rng, own, 16)}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hashes, bounds = word_hashes(pa.array(texts))
    sets = [dict(zip(*(x.tolist() for x in pair))) for pair in near_duplicates.weighted_shingles(
        hashes, bounds, near_duplicates.document_frequencies(df, "text"))]

    def similarity(x, y):
        both = sum(min(x[k], y[k]) for k in x.keys() & y.keys())
        return both / (sum(x.values()) + sum(y.values()) - both)

    assert min(similarity(sets[i], sets[i + 1]) for i in range(0, 120, 2)) >= 0.8
    assert max(similarity(sets[i], sets[j]) for i in range(120) for j in range(i) if i // 2 != j // 2) < 0.8
    classes = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
    assert [i for i in range(120) if classes[i] != i // 2 * 2] == []


def similarities(df, texts):
    hashes, bounds = word_hashes(pa.array(texts))
    sets = [dict(zip(*(x.tolist() for x in pair))) for pair in near_duplicates.weighted_shingles(
        hashes, bounds, near_duplicates.document_frequencies(df, "text"))]
    total = [sum(x.values()) for x in sets]
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            both = sum(min(x[k], y[k]) for k in x.keys() & y.keys())
            yield j, i, both / (total[i] + total[j] - both)


def test_links_and_compared_pairs_of_growing_families(spark, monkeypatch):
    """All texts share a template and are just unlike; some also share more with one other text."""
    counts, compare = [], near_duplicates._compared

    def counted(pairs, *others):
        counts[-1] += pairs.count()
        return compare(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    for size in (150, 300):
        rng = random.Random(size)
        template, texts = prose(rng, 400), []
        for i in range(size):
            own = prose(rng, 55)
            texts.append(f"{template} {own}")
            if i % 5 == 0:
                texts.append(f"{template} {changed(rng, own, rng.randrange(2, 16))}")
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        alike = [(i, j) for i, j, s in similarities(df, texts) if s >= 0.8]
        counts.append(0)
        classes = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
        assert size / 10 < len(alike) < size and sum(classes[i] == classes[j] for i, j in alike) >= 0.9 * len(alike)
    assert counts[1] < 2.6 * counts[0]


def test_benchmark_items_inside_long_documents(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (6, 20, 40, 90, 300)]
    docs = [prose(rng, 3000) for _ in range(12)]
    for i, item in enumerate(items):
        docs[i] = docs[i][:5000] + " " + item.upper().replace(" ", ", ") + ". " + docs[i][5000:]
    docs[6] += " " + " ".join(items[3].split(" ")[:85])  # most of an item
    docs[7] += " " + " ".join(items[3].split(" ")[:45])  # half of it
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([*docs, None, "", "one two"])], DOCS)
    known = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short"), (92, "")], "item_id long, text string")
    got = decontamination.find_contained(df, known).join(df.select("doc_id", F.md5("text").alias("m")), F.col("text_md5") == F.col("m"))
    assert {(r.doc_id, r.item) for r in got.collect()} == {*((i, i) for i in range(5)), (6, 3)}
    kept = decontamination.drop_contaminated(df, known)
    assert {r.doc_id for r in kept.collect()} == {5, *range(7, 15)} and kept.columns == df.columns
    assert decontamination.drop_contaminated(df, known.limit(0)).count() == 15


def test_benchmark_items_in_scripts_without_spaces(spark):
    # texts made up for the test
    rng = random.Random(12)
    letters = {"ja": "あいうえおかきくけこ漢字東京都日本語学校山川", "th": "กขคงจฉชซญดตถทนบปผพ"}
    line = lambda script, n: "".join(rng.choices(letters[script], k=n))
    items = [line("ja", 30), line("th", 40), "次の問題" + line("ja", 20) + " Python 3 " + line("ja", 12)]
    docs = [line("ja", 2000) + items[0] + line("ja", 2000), line("th", 900) + items[1] + "。", f"intro {items[2]}{line('ja', 50)}",
            line("ja", 4000), line("th", 4000), items[0][:15] + line("ja", 300)]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(docs)], DOCS)
    known = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    kept = decontamination.drop_contaminated(df, known)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    found = decontamination.find_contained(df, known).collect()
    assert sorted((r.item, r.containment) for r in found) == [(0, 1.0), (1, 1.0), (2, 1.0)]


def test_shards_fit_their_limit(spark):
    rng = random.Random(3)
    rows = [(i, "x" * rng.randrange(400)) for i in range(3000)] + [(5000, "y" * 9000), (None, None), (None, "z"), (7, "repeated")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    placed, shards = sharding.assign_shards(df, limit=5000)
    assert placed.count() == len(rows)
    sizes = {r.shard: r.bytes for r in placed.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    made = {r.shard: r for r in shards.collect()}
    assert all(sizes.get(s, 0) == r.bytes for s, r in made.items())
    assert [s for s, r in made.items() if r.bytes > 5000] == [s for s, r in made.items() if r.oversized] and sum(r.oversized for r in made.values()) == 1
    for s in made:  # a bucket was split only because it was too large
        assert not s or sum(b for o, b in sizes.items() if o.startswith(s[:-1])) > 5000
    assert sharding.assign_shards(df.limit(0))[0].count() == 0


def test_records_of_one_key_are_split_by_their_texts(spark):
    df = spark.createDataFrame([(None if i % 2 else 7, f"{i:0100}") for i in range(200)], "doc_id long, text string")
    placed, shards = sharding.assign_shards(df, limit=5000)
    assert placed.count() == 200
    assert all(r.bytes <= 5000 and not r.oversized for r in shards.collect())
    assert max(r.bytes for r in placed.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()) <= 5000


def test_addresses_and_rules(spark):
    # addresses made up for the test
    urls = ["HTTP://A.Example.NET/en/1?x", "http://example.net", "https://b.net/en/", "x://myexample.net/en/1#f", None, "no address", "http://c.org/fr/2", "http://d.com?u=://e.net/"]
    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("bad.io", True)] * 40 + [("ok.io", False)] * 40 + [("few.io", True), (None, None)], "host string, bad boolean")
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/")]
    got = [tuple(r) for r in reputation.judge_pages(df, outcomes, rules).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert got == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "", None, "allow"), ("b.net", "/en/", "net/", "block"),
        ("myexample.net", "/en/1", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("c.org", "/fr/2", "org/fr/", "allow"), ("d.com", "", None, "allow")]
    rate = {r.host: r for r in reputation.host_reputation(outcomes)["host"].collect()}
    # made-up hosts: bad ones are blocked without a written rule, also where nothing but their domain is known
    hosts = ["bad.io", "ok.io", "new.bad.io", "a.farm.co.uk", "b.farm.co.uk", "shop.co.uk", "unseen.org"]
    more = outcomes.unionByName(spark.createDataFrame(
        [(f"{h}.farm.co.uk", True) for h in "ac" for _ in range(30)] + [(f"shop{i}.co.uk", i == 0) for i in range(200)], "host string, bad boolean"))
    judged = reputation.judge_pages(spark.createDataFrame([(f"http://{h}/1",) for h in hosts], "url string"), more, rules)
    assert {r.host for r in judged.collect() if r.verdict == "block"} == {"bad.io", "new.bad.io", "a.farm.co.uk", "b.farm.co.uk"}
    assert rate["bad.io"].bound > 0.8 > rate["few.io"].rate > rate["ok.io"].rate and rate["few.io"].bound < rate["bad.io"].bound


def test_archives_round_trip(spark):
    pages = [(1, "http://a/é\r\nx", "<p>é</p>"), (2, "http://b", "same"), (3, None, "same"), (4, "http://c", None), (5, "http://d", ""), (None, "http://e", "alone"), (6, "http://f", "z" * 3_000_000)]
    pages += [(100 + i, "http://g", f"<html>page {i % 70}</html>") for i in range(100)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page: r for r in warc.read_archives(warc.write_archives(df)).collect()}
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(page or 0, last.get(html or "", 0))
    for page, _, html in pages:
        r, body = got[page], (html or "").encode()
        assert r.payload_bytes == len(body)
        if page in (None, last[html or ""]):
            assert (r.record_type, bytes(r.payload), r.refers_to) == ("response", body, None)
        else:
            assert (r.record_type, r.refers_to) == ("revisit", last[html or ""])
    for r in warc.write_archives(df).collect():  # the files themselves begin with the dictionary
        with open(r.path.removeprefix("file:"), "rb") as file:
            assert int.from_bytes(file.read(4), "little") == warc.DICTIONARY_MAGIC
    assert warc.read_archives(warc.write_archives(df.limit(0))).count() == 0


def foreign_record(kind, block, *headers):
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", "WARC-Date: 2020-01-01T00:00:00Z", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("dictionary", ["none", "plain", "compressed"])
def test_archives_written_by_other_tools(spark, tmp_path, dictionary):
    # records made up for the test
    http = "Content-Type: application/http; msgtype=response"
    records = [
        foreign_record("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields"),
        foreign_record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n", http, "WARC-Target-URI: <http://a/>",
                       "WARC-Payload-Digest: sha1:OTHER"),
        foreign_record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Refers-To:\r\n <urn:uuid:response>", "WARC-Payload-Digest: sha256:00"),
        foreign_record("metadata", b""),
    ]
    body = b"".join(records) * 3
    known = zstandard.ZstdCompressionDict(body) if dictionary != "none" else None
    if dictionary == "compressed":
        body = zstandard.ZstdCompressor().compress(body)
    frames = [warc.DICTIONARY_MAGIC.to_bytes(4, "little") + len(body).to_bytes(4, "little") + body] if known else []
    frames += [zstandard.ZstdCompressor(dict_data=known).compress(r) for r in records]
    frames.insert(len(frames) - 1, (0x184D2A50).to_bytes(4, "little") + (3).to_bytes(4, "little") + b"abc")
    (tmp_path / "other.warc.zst").write_bytes(b"".join(frames))
    got = warc.read_archives(spark.createDataFrame([(str(tmp_path / "other.warc.zst"),)], "path string")).collect()
    assert [r.record_type for r in got] == ["warcinfo", "request", "response", "revisit", "metadata"]
    assert [bytes(r.payload) for r in got] == [b"software: x\r\n", b"", b"2\r\nhi\r\n0\r\n\r\n", b"", b""]
    assert got[2].url == "http://a/" and got[3].refers_to_id == got[2].record_id and got[3].payload_bytes is None


def test_damaged_records_are_refused():
    forged = warc.encode_record(1, "http://a", b"text", "LBZTV6Z3N6Q===", None, False, warc.DATE)  # a wrong digest
    cut = foreign_record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nshort", "Content-Type: application/http")
    for record, fault in ((forged, "digest"), (cut, "header says 9"), (forged[:-1], "bytes"), (b"GET /", "not a WARC")):
        with pytest.raises(ValueError, match=fault):
            warc.decode_record(record)
