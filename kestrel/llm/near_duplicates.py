"""Classes of near-identical texts.

Texts are sets of five-word shingles. A shingle weighs its count in the text times the mean
inverse document frequency of its words; frequencies come from all documents, in a table of
fixed size indexed by word hash (rare words share cells, which leaves them a high weight).
Improved consistent weighted sampling draws from each weighted set samples that agree between
two texts with probability equal to their weighted Jaccard similarity. Bands of samples are
bucket keys; a bucket's texts are compared first by their samples, then exactly from the whole
texts. Classes are the connected components of the links found.

In buckets of up to ``SMALL_BUCKET`` texts each meets each. In a larger one all texts meet only its
leader, the best-connected one. Where some are unlike their leader, they are a family that shares a
template, and new buckets are made of what tells its texts apart: samples of the shingles that a text
has and its leader lacks. So the number of pairs grows with the texts, not with their square. Texts
whose new buckets are large have a template of their own, and go through the same again, up to
``LEVELS`` times in all.

Nulls and odd rows: a null text is alone in its class; equal texts (also empty ones) are one
class; a text of under five words is one shingle; repeated rows and null ids are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from kestrel.llm.components import connected_components
from kestrel.llm.storage import small_batches, split_by_keys, written
from kestrel.llm.words import mix, runs, shingles, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
BAND_SAMPLES = 4
SAMPLES = BANDS * BAND_SAMPLES
SMALL_BUCKET = 8
#: Samples that must agree before two texts are compared: 3.7 standard deviations under the mean at 0.8.
LEAST_AGREEING = 28
FREQUENCY_BITS = 16
BLOCK = 512
#: Samples of what tells a text from its leader.
DIFFERENCES = 24
LEVELS = 3


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the middles of ``n`` equal shares."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-x) * (1 + x), x)


GAMMA = _gamma_quantiles(4096).astype(np.float32)
LOG_GAMMA = np.log(GAMMA)
UNIFORM = ((np.arange(4096) + 0.5) / 4096).astype(np.float32)
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SAMPLES, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def document_frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """Inverse document frequency of each word-hash cell, from all documents."""
    cells = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells + 1, np.int64)
        for batch in slices(batches, 0):
            hashes, bounds = word_hashes(batch.column(0))
            doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64), np.diff(bounds))
            keys = np.sort((doc << FREQUENCY_BITS) | (hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64))
            total[:cells] += np.bincount(keys[runs(keys)[0]] & (cells - 1), minlength=cells)
            total[cells] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    rows = docs.select(text_col).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    found = np.zeros(cells + 1)
    for cell, n in rows:
        found[cell] = n
    return (1 + np.log((1 + found[cells]) / (1 + found[:cells]))).astype(np.float32)


def weighted_shingles(
    hashes: np.ndarray, bounds: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, in order of their hash, and their weights."""
    rarity = idf[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]

    def weighed(at: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        width = max(1, min(SHINGLE_WORDS, end - at))
        total = sum(rarity[at + k : end - width + 1 + k] for k in range(width))
        return shingles(hashes[at:end], width), total / np.float32(width)

    marks, weights = weighed(0, len(hashes))  # those that cross the end of a text are left out below
    for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        last = end - SHINGLE_WORDS + 1
        own, weight = (marks[at:last], weights[at:last]) if last > at else weighed(at, end)
        order = np.argsort(own)
        own = own[order]
        first, counts = runs(own)
        yield own[first], weight[order[first]] * counts.astype(np.float32)


def _drawn(table: np.ndarray, index: np.ndarray) -> np.ndarray:
    return table.take(index.view(np.int64), mode="wrap")  # the quickest mode; no index is out of range


def weighted_samples(marks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples (Ioffe's scheme), each hashed to 32 bits."""
    best = np.full(SAMPLES, np.inf, np.float32)
    out = np.zeros(SAMPLES, np.uint64)
    rows = np.arange(SAMPLES)
    for at in range(0, len(marks), BLOCK):
        part = marks[at : at + BLOCK]
        log_weight = np.log(weights[at : at + BLOCK])
        z = part[None, :] * FACTORS
        r = _drawn(GAMMA, z >> np.uint64(52))
        beta = _drawn(UNIFORM, (z >> np.uint64(40)) & np.uint64(4095))
        level = np.floor(log_weight / r + beta)
        key = _drawn(LOG_GAMMA, (z >> np.uint64(28)) & np.uint64(4095)) - r * (level - beta + 1)
        i = key.argmin(axis=1)
        low = key[rows, i]
        won = low < best
        best[won] = low[won]
        out[won] = mix(part[i] + level[rows, i].astype(np.int64).view(np.uint64) * np.uint64(0x632BE59BD9B4E019))[won]
    return (out >> np.uint64(32)).astype(np.uint32)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each text's samples."""
    bands = samples.reshape(-1, BANDS, BAND_SAMPLES).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return key.view(np.int64)


def _sketches(keyed: DataFrame, idf) -> DataFrame:
    """(key, samples, bands) of each distinct text that has words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            hashes, bounds = word_hashes(batch.column(1))
            keys, samples = [], []
            for key, (marks, weights) in zip(batch.column(0).to_pylist(), weighted_shingles(hashes, bounds, idf.value)):
                if key is not None and len(marks):
                    keys.append(key)
                    samples.append(weighted_samples(marks, weights))
            drawn = np.array(samples, np.uint32).reshape(-1, SAMPLES)
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(band_keys(drawn).ravel()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([s.tobytes() for s in drawn], pa.binary()), bands],
                names=["key", "samples", "bands"])

    return keyed.mapInArrow(sketch, "key string, samples binary, bands array<long>").dropDuplicates(["key"])


@F.arrow_udf(IntegerType())
def _agreeing(a: pa.Array, b: pa.Array) -> pa.Array:
    one, two = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, SAMPLES) for x in (a, b))
    return pa.array((one == two).sum(axis=1), pa.int32())


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) whose samples agree often enough."""
    side = lambda x: sketches.select(F.col("key").alias(x), F.col("samples").alias(f"samples_{x}"))
    return pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(
        _agreeing("samples_a", "samples_b") >= LEAST_AGREEING).select("a", "b")


def _pairs(shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b, led) to compare: of texts in small buckets, and of texts in large ones with their leaders.

    Each text of a large bucket is compared with one leader in any case (``led``), that of its largest
    bucket; other pairs only if their samples agree.
    """
    small, large = shared.where(F.col("n") <= SMALL_BUCKET), shared.where(F.col("n") > SMALL_BUCKET)
    met = small.select("bucket", F.col("key").alias("a")).join(
        small.select("bucket", F.col("key").alias("b")), "bucket").where("a < b").select("a", "b")
    degree = shared.groupBy("key").agg(F.sum("n").alias("degree"))
    leaders = large.join(degree, "key").groupBy("bucket").agg(F.max_by("key", F.struct("degree", "key")).alias("a"))
    members = written(
        large.join(leaders, "bucket").where("a <> key").groupBy("a", F.col("key").alias("b")).agg(F.max("n").alias("n")), "near-members")
    led = members.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")
    others = met.union(members.select("a", "b")).join(led, ["a", "b"], "left_anti")
    return _alike(others, sketches).withColumn("led", F.lit(False)).union(led.withColumn("led", F.lit(True)))


def _differences(leader: tuple[np.ndarray, np.ndarray], own: tuple[np.ndarray, np.ndarray], in_leader: np.ndarray, in_own: np.ndarray) -> list[int]:
    """Bucket keys sampled from what a text has and its leader lacks, given the places of the shingles that both have.

    What the leader lacks is the text's own. What the text lacks is mostly the leader's own, which says
    nothing of the text: that is sampled only if the text is little more than a part of its leader.
    """
    only = [np.ones(len(x[0]), bool) for x in (own, leader)]
    only[0][in_own] = only[1][in_leader] = False
    (marks, weights), (lacking, lacking_weights) = ((x[0][keep], x[1][keep]) for x, keep in zip((own, leader), only))
    if 4 * weights.sum() < lacking_weights.sum():
        marks, weights = ~lacking, lacking_weights
    if not len(marks):
        return []
    samples = weighted_samples(marks, weights)[:DIFFERENCES].astype(np.uint64)
    return mix(samples | (np.arange(1, len(samples) + 1, dtype=np.uint64) << np.uint64(32))).view(np.int64).tolist()


def _compared(pairs: DataFrame, texts: DataFrame, idf, similarity: float) -> DataFrame:
    """Exact weighted Jaccard similarity of the pairs that reach the bound and of all led ones, these with the keys of their differences."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader = None, None
        for batch in slices(batches, 4):
            a, led = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            hashes, bounds = word_hashes(batch.column(4))
            scores, keys = np.zeros(len(a)), []
            for i, own in enumerate(weighted_shingles(hashes, bounds, idf.value)):
                if a[i] != last:
                    last, leader = a[i], next(weighted_shingles(*word_hashes(batch.column(3).slice(i, 1)), idf.value))
                _, x, y = np.intersect1d(leader[0], own[0], assume_unique=True, return_indices=True)
                both = np.minimum(leader[1][x], own[1][y]).sum(dtype=np.float64)
                scores[i] = both / (leader[1].sum(dtype=np.float64) + own[1].sum(dtype=np.float64) - both)
                keys.append(_differences(leader, own, x, y) if led[i] else None)
            out = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array(keys, pa.list_(pa.int64()))], names=["a", "b", "similarity", "differences"])
            yield out.filter(pa.array((scores >= similarity) | np.array(led)))

    side = lambda x: texts.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "led", "text_a", "text_b").mapInArrow(
        compare, "a string, b string, similarity double, differences array<long>")


def near_duplicate_links(docs: DataFrame, text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Verified links (a, b, similarity) between different texts, named by the MD5 of the text.

    Similar texts that share a bucket are connected by these links, if not always directly.
    """
    small_batches(docs.sparkSession)
    idf = docs.sparkSession.sparkContext.broadcast(document_frequencies(docs, text_col))
    keyed = docs.select(F.md5(text_col).alias("key"), F.col(text_col).alias("text"))
    sketches = written(_sketches(keyed, idf), "near-sketches")
    buckets, links = sketches.select("key", F.explode("bands").alias("bucket")), None
    for level in range(LEVELS):
        sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        pairs = written(_pairs(written(buckets.join(sizes, "bucket"), "near-buckets"), sketches), "near-pairs")
        needed = written(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "near-keys")
        possible, _ = split_by_keys(keyed, keyed["key"], needed)
        texts = written(possible.join(needed, "key", "left_semi").dropDuplicates(["key"]), "near-texts")
        compared = written(_compared(pairs, texts, idf, similarity), "near-links")
        found = compared.where(F.col("similarity") >= similarity).select("a", "b", "similarity")
        links = found if links is None else links.union(found)
        if level == LEVELS - 1:
            break
        led = compared.where("differences IS NOT NULL")
        mixed = led.where(F.col("similarity") < similarity).select("a").distinct()
        buckets = written(led.join(mixed, "a", "left_semi").select(F.col("b").alias("key"), F.explode("differences").alias("bucket")), "near-differences")
        if buckets.isEmpty():
            break
    return links


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: its id, the MD5 of its text and the class it belongs to.

    A class is named by the least id in it; a document without near copies is its own class.
    """
    classes = connected_components(near_duplicate_links(docs, text_col, similarity))
    rows = docs.select(F.col(id_col).alias("id"), F.md5(text_col).alias("text_md5"))
    named = written(
        rows.join(classes, F.col("text_md5") == F.col("node"), "left").select(
            "id", "text_md5", F.coalesce("component", "text_md5").alias("class")),
        "near-classes")
    least = named.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("least"))
    return named.join(least, "class", "left").select("id", "text_md5", F.coalesce("least", "id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Keep one document of each class, with all its columns: the one that has the least id.

    Null texts are all kept. Of rows equal in id and text, one is kept.
    """
    rows = written(near_duplicate_classes(docs, id_col, text_col, similarity).where("text_md5 IS NOT NULL"), "near-rows")
    best = rows.groupBy("class_id").agg(F.min(F.struct("id", "text_md5")).alias("best"), F.count("*").alias("n")).where("n > 1")
    grouped = written(
        rows.join(best, rows.class_id.eqNullSafe(best.class_id)).groupBy("id", "text_md5").agg(
            F.count("*").alias("copies"), F.first("best").alias("best")),
        "near-decisions")
    own = F.struct("id", "text_md5").eqNullSafe(F.col("best"))
    text = F.md5(docs[text_col])

    def without(df: DataFrame, gone: DataFrame, how: str) -> DataFrame:
        return df.join(gone, (F.md5(df[text_col]) == gone["text_md5"]) & df[id_col].eqNullSafe(gone["id"]), how)

    repeated = grouped.where(own & (F.col("copies") > 1))
    lost = grouped.where(~own | (F.col("copies") > 1)).select("text_md5", "id")
    possible, single = split_by_keys(docs, F.coalesce(text, F.lit("")), lost)
    kept = single.unionByName(without(possible, lost, "left_anti"))
    if repeated.isEmpty():
        return kept
    return kept.unionByName(without(possible, repeated, "left_semi").dropDuplicates([id_col, text_col]))
