"""Toxicity of texts by a weighted pattern grammar over clauses.

Words are read as symbols: insult, threat, target (the person spoken to or about), negation,
reported speech, clause end or other. Small weighted transducers, one for each of these, are
composed into two machines that weigh each insult or threat of a clause by what stands around it.
One reads forwards: an earlier target makes a match heavier; a negation just before it or a verb of
saying makes it lighter. The other reads backwards: an insult followed by its target, and still more
a threat followed by the one threatened, is heavier. A clause scores the sum of its matches; a text
is judged by its clauses.

Insults are patterns (whole words and word stems) with weights learned from labelled texts: how
much more often they occur in toxic ones. A logistic curve, fitted on labelled texts that the
patterns were not learned from, turns clause scores into a probability. About ``MOST_LABELLED``
labels, picked by hash of the document's id, are enough for learning (``pick_labels``).

Null and empty texts have no clauses and get the lowest score. Equal texts get equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kestrel.llm.storage import small_batches, written

MOST_LABELLED = 20_000
MOST_PATTERNS = 20_000
LEAST_TEXTS = 6
LEAST_WEIGHT = 2.0
STEMS = range(4, 11)
REMEMBERED = 100_000

TOKEN = regex.compile(r"[\p{L}\p{M}']+|[.!?;\n]")
OTHER, TARGET, THREAT, NEGATION, REPORT, END, INSULT = range(7)
#: Words of the grammar in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yours yourself he she they him her them du dich dir ihr euch tu toi vous te ti usted ustedes",
    THREAT: "kill hurt beat shoot stab burn destroy töten schlagen tuer frapper matar golpear",
    NEGATION: "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote quoted claims called sagte schrieb behauptet disait écrit dijo escribió",
}
THREAT_WEIGHT = 3.0


class Transducer:
    """A weighted machine: for a state and symbol, the next state and a factor for a match there."""

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, float]]):
        self.arcs = arcs

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.arcs.get((state, symbol), self.arcs.get((state, -1), (state, 1.0)))


def _within(opening: int, words: int, factor: float, matches: tuple[int, ...] = (INSULT, THREAT)) -> Transducer:
    """Weighs insults or threats up to ``words`` words after the opening symbol."""
    arcs = {(s, opening): (words, 1.0) for s in range(words + 1)}
    arcs |= {(s, END): (0, 1.0) for s in range(words + 1)}
    arcs |= {(s, match): (s - 1, factor) for s in range(1, words + 1) for match in matches}
    return Transducer(arcs | {(s, -1): (s - 1, 1.0) for s in range(1, words + 1)})


def _rest_of_clause(opening: int, factor: float) -> Transducer:
    """Weighs all matches from the opening symbol to the end of the clause."""
    return Transducer({(0, opening): (1, 1.0), (1, END): (0, 1.0), (1, -1): (1, factor)})


class Composed:
    """Several transducers read side by side; factors multiply. States are made as they are met."""

    def __init__(self, parts: list[Transducer]):
        self.parts, self.states, self.arcs = parts, {(0,) * len(parts): 0}, {}
        self.tuples = [(0,) * len(parts)]

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        if (state, symbol) not in self.arcs:
            steps = [p.step(s, symbol) for p, s in zip(self.parts, self.tuples[state])]
            to = tuple(s for s, _ in steps)
            if to not in self.states:
                self.states[to] = len(self.tuples)
                self.tuples.append(to)
            self.arcs[state, symbol] = self.states[to], math.prod(f for _, f in steps)
        return self.arcs[state, symbol]


def grammar() -> tuple[Composed, Composed]:
    """The machines that read a clause forwards and backwards."""
    forwards = Composed([_rest_of_clause(TARGET, 1.5), _within(NEGATION, 3, 0.4), _rest_of_clause(REPORT, 0.6)])
    return forwards, Composed([_within(TARGET, 2, 1.5, (INSULT,)), _within(TARGET, 3, 2.0, (THREAT,))])


def _factors(symbols: list[int], machine: Composed) -> list[float]:
    state, factors = 0, []
    for symbol in symbols:
        state, factor = machine.step(state, symbol)
        factors.append(factor)
    return factors


class Symbols(dict):
    """Symbol and weight of each word, worked out once while remembered."""

    def __init__(self, patterns: dict[str, float]):
        super().__init__()
        self.patterns = patterns
        self.fixed = {w: (s, THREAT_WEIGHT if s == THREAT else 0.0) for s, words in WORDS.items() for w in words.split()}
        self.fixed |= {c: (END, 0.0) for c in ".!?;\n"}

    def __missing__(self, word: str) -> tuple[int, float]:
        weight = max((self.patterns.get(p, 0.0) for p in patterns_of(word)), default=0.0)
        found = (INSULT, weight) if weight else self.fixed.get(word, (OTHER, 0.0))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found


def patterns_of(word: str) -> list[str]:
    """The word itself, marked by a final ``$``, and its stems, each followed by anything."""
    return [word + "$", *(word[:n] for n in STEMS if n <= len(word))]


def clause_scores(text: str, symbols: Symbols, machines: tuple[Composed, Composed]) -> tuple[float, float, float]:
    """Greatest clause score, the sum over clauses, and the sum per hundred words."""
    read = [symbols[t] for t in TOKEN.findall(text.lower())]
    if not any(w for _, w in read):
        return 0.0, 0.0, 0.0
    order = [symbol for symbol, _ in read]
    before, after = _factors(order, machines[0]), reversed(_factors(order[::-1], machines[1]))
    clause, best, total = 0.0, 0.0, 0.0
    for (symbol, weight), left, right in zip(read, before, after):
        if weight:
            clause += weight * left * right
        elif symbol == END:
            best, total, clause = max(best, clause), total + clause, 0.0
    total += clause
    return max(best, clause), total, 100 * total / len(read)


def _inputs(scores: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(scores)), scores[:, 0] > 0, np.log1p(scores)])


def fit_curve(scores: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression on clause scores by Newton's method, lightly regularised."""
    x, w = _inputs(scores), np.zeros(5)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(5)
        w = w + np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * w)
    return w


def pick_labels(labels: DataFrame, id_col: str = "doc_id", most: int = MOST_LABELLED) -> DataFrame:
    """About ``most`` labels, spread evenly by the hash of their id; all of them if there are fewer."""
    share = most / max(1, labels.count())
    return written(labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)), "picked-labels")


def learn_patterns(labelled: DataFrame) -> dict[str, float]:
    """Weights of the patterns that mark toxic texts, from (text, toxic)."""

    def count(known: frozenset | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            for batch in batches:
                for text in batch.column(0):
                    words = set(TOKEN.findall(text.as_py().lower()))
                    found = {p for w in words for p in patterns_of(w)}
                    counts.update(found if known is None else found & known)
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], names=["pattern", "n"])

        return run

    sizes = dict(labelled.groupBy("toxic").count().collect())
    texts = lambda toxic: labelled.where(F.col("toxic") == toxic).select("text")
    total = lambda df, known: df.mapInArrow(count(known), "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    toxic = {p: n for p, n in total(texts(1), None).where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc("n"), "pattern").limit(20 * MOST_PATTERNS).collect()}
    clean = {p: n for p, n in total(texts(0), frozenset(toxic)).collect()}
    weigh = lambda p, n: math.log((n + 0.5) / (sizes.get(1, 0) + 1)) - math.log((clean.get(p, 0) + 0.5) / (sizes.get(0, 0) + 1))
    weights = {p: w for p, n in toxic.items() if (w := weigh(p, n)) >= LEAST_WEIGHT}
    return dict(sorted(weights.items(), key=lambda x: (-x[1] * toxic[x[0]], x[0]))[:MOST_PATTERNS])


class ToxicityModel:
    """Patterns and curve learned from labelled texts."""

    def __init__(self, patterns: dict[str, float], curve: np.ndarray):
        self.patterns, self.curve = patterns, curve

    @classmethod
    def fit(cls, labelled: DataFrame) -> ToxicityModel:
        """Learn from (text, toxic); rows with a null in either are left out, equal texts count once."""
        small_batches(labelled.sparkSession)
        rows = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", "toxic", F.xxhash64("text").alias("h"))
        rows = written(rows.dropDuplicates(["h"]), "toxicity-labels")
        half = F.col("h").bitwiseAND(F.lit(1 << 21)) == 0
        patterns = learn_patterns(rows.where(half))
        seen = rows.where(~half).select(F.col("toxic"), cls(patterns, np.zeros(5)).clauses("text").alias("s")).toPandas()
        if len(seen) == 0:
            return cls(patterns, np.array([-3.0, 3.0, 0, 0, 0]))
        return cls(patterns, fit_curve(np.array(seen["s"].tolist(), float).reshape(-1, 3), seen["toxic"].to_numpy(float)))

    def clauses(self, text_col: str):
        """Column of the three clause scores of a text."""
        patterns = self.patterns

        @F.arrow_udf("array<double>")
        def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            symbols, machines = Symbols(patterns), grammar()
            for part in texts:
                yield pa.array([clause_scores(t.as_py() or "", symbols, machines) for t in part], pa.list_(pa.float64()))

        return run(F.col(text_col))

    def score(self, text_col: str = "text"):
        """Column of the probability, 0 to 1, that a text is toxic."""
        patterns, curve = self.patterns, self.curve

        @F.arrow_udf(DoubleType())
        def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            symbols, machines = Symbols(patterns), grammar()
            for part in texts:
                scores = np.array([clause_scores(t.as_py() or "", symbols, machines) for t in part]).reshape(-1, 3)
                yield pa.array(1 / (1 + np.exp(-np.clip(_inputs(scores) @ curve, -30, 30))))

        return run(F.col(text_col))


def drop_toxic(docs: DataFrame, labelled: DataFrame, limit: float = 0.3, text_col: str = "text") -> DataFrame:
    """Documents that score under the limit, with all their columns; ``labelled`` has (text, toxic)."""
    return docs.where(ToxicityModel.fit(labelled).score(text_col) < limit)
