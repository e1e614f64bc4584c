"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
import re
from collections import Counter

from kestrel.llm.spelling import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def changed(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("aeéß")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def test_spelling_variants(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abeé", k=rng.randrange(6, 12))) for _ in range(150)]
    texts = []
    for word in words:
        texts += [word.upper()] * rng.choice([1, 40, 60]) + [f"{changed(rng, word)}, 1{changed(rng, word)}!"] * 2
        texts.append(" ".join([changed(rng, changed(rng, word))] * 2))
    long = "é" * 3000 + "a" * 3000
    texts += [f"{long} {long}", f"{long}b {long}b", None, "", "  ", "short Short", "ÀÀÀÀÀÀÀ ààààààà ààààààà"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    counts = Counter()
    for text in texts:
        counts.update(w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) > 6}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {w: min(x, key=lambda o: (-counts[o], o), default=None) for w, x in near.items()}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert {tuple(r) for r in spelling_variants(df).collect()} == want
    assert sum(f is not None for f in form.values()) > 10
    assert spelling_variants(df.limit(0)).count() == 0


def test_chains_of_forms(spark):
    # each word is ten times as frequent as the one before it, and one letter longer
    texts = [" ".join(["abcdefg" + "h" * k] * (2 * 10**k)) for k in range(4)]
    got = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    names = ["abcdefg" + "h" * k for k in range(4)]
    assert got == {n: (names[k + 1] if k < 3 else None, names[3]) for k, n in enumerate(names)}
