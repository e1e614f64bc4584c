"""Token counts by greedy longest match, in one pass over each word and without building pieces.

The vocabulary is a trie. When a word can't be followed further, the longest pieces read so far
are popped: each trie node stores how many that is and the node to go on from (its failure link),
both computed once. Counting therefore takes time in proportion to the word's length.

The vocabulary is that of a tokenizer file whose words end in a mark (``</w>``): a word's last
piece must be one with the mark. Words are lower-cased; runs of letters, single digits and runs
of other signs are words of their own. Bytes missing from the vocabulary count as one token.
Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kestrel.llm.storage import small_batches

WORD = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END_MARK = "</w>"
END = 256
REMEMBERED = 100_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """Pieces of a tokenizer file as byte sequences; a piece that ends a word has ``END`` last."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    out = []
    for piece in vocabulary:
        body, last = (piece[: -len(END_MARK)], (END,)) if piece.endswith(END_MARK) else (piece, ())
        if all(c in letters for c in body):
            out.append(tuple(letters[c] for c in body) + last)
    return out


class Automaton:
    """Trie of pieces with failure links and the number of pieces each link pops."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        single = {(b,) for b in range(END + 1)}
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in single.union(pieces):
            node = 0
            for symbol in piece:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][symbol]
            whole[node] = True
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [(0, None, None)]
        while level:
            below = []
            for node, parent, symbol in level:
                if parent is not None:
                    if whole[node]:
                        self.fail[node], self.popped[node] = 0, 1
                    else:  # pop what the parent pops until the symbol can follow
                        at, count = self.fail[parent], self.popped[parent]
                        while symbol not in self.next[at]:
                            count += self.popped[at]
                            at = self.fail[at]
                        self.fail[node], self.popped[node] = self.next[at][symbol], count
                below += [(child, node, s) for s, child in self.next[node].items()]
            level = below

    def count(self, word: bytes) -> int:
        """Pieces in the greedy longest-match split of a word."""
        node = total = 0
        for symbol in (*word, END):
            while symbol not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
            node = self.next[node][symbol]
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


class Counts(dict):
    """Token counts of white-space-separated chunks, each worked out once while remembered."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, chunk: str) -> int:
        n = sum(self.automaton.count(w.encode("utf-8", "replace")) for w in WORD.findall(chunk.lower()))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = n
        return n


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) of every document; ``vocabulary`` is a path that all tasks can read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(Automaton(read_pieces(vocabulary)))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                chunks = (text.as_py() or "").split()
                words.append(len(chunks))
                tokens.append(sum(map(counts.__getitem__, chunks)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["id", "n_words", "n_tokens"])

    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"id {kind}, n_words long, n_tokens long")
