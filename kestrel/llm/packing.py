"""Token pieces packed into fixed-length training sequences.

Documents become token ids with an end mark; only those longer than a sequence are cut. Pieces are
then packed best-fit decreasing within partitions of bounded size. Dual feasible functions give a
lower bound on the sequences each partition needs: one that meets its bound is certified and done.
From the others, sequences that are full stay and those with gaps give their pieces back; these
are dealt anew over fewer partitions and packed again, until all are certified, one partition is
left or a round saves no sequence.

Null and empty texts are one end mark. Repeated rows are packed like any others.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.storage import small_batches, written
from kestrel.llm.wordpiece import byte_letters

SEQUENCE_TOKENS = 2048
END_ID = 0
PARTITION_PIECES = 100_000
TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with letters beyond these go through the tokenizer itself.
UNUSUAL = regex.compile(r"[^\x00-\u017f]")
#: White space that the split pattern would need too much memory for.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")


class Encoder:
    """Token ids as the tokenizer file defines them.

    ``tiktoken`` gives the same ids from the same vocabulary in a quarter of the time for texts in
    Latin letters, where both split alike; all other texts are encoded by ``tokenizers``. Very long
    white space is one part of the split, but for a last character before a word, so it is encoded
    apart from the text around it.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        letters, special = byte_letters(), {t["id"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in tokenizer["model"]["vocab"].items() if i not in special}
        self.quick = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def full(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            start, end = space.span()
            end -= end < len(text)
            parts += [self._encode_words(text[at:start]), np.array(self.unsplit.encode_ordinary(text[start:end]), "<u4")]
            at = end
        return np.concatenate([*parts, self._encode_words(text[at:])])

    def _encode_words(self, text: str) -> np.ndarray:
        if UNUSUAL.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.quick.encode_ordinary(text), "<u4")


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept by the Python process for its next task."""
    return Encoder(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", most: int = SEQUENCE_TOKENS
) -> DataFrame:
    """(id, piece, start, length, ids) of every document; ids are little-endian 32-bit numbers.

    A document longer than ``most`` tokens is cut from its end, so its first piece may be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            doc, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                got = np.append(encoder.encode(text.as_py() or ""), np.array([END_ID], "<u4"))
                first = len(got) % most or most
                edges = [0, *range(first, len(got) + 1, most)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    doc.append(i), piece.append(k), start.append(a), length.append(b - a)
                    ids.append(got[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=["id", "piece", "start", "length", "ids"])

    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, and how full each bin is: longest first, each into the fullest bin that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []  # distinct gaps, ascending
    open_: dict[int, list[int]] = {}
    filled: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(room, n)
        if at < len(room):
            gap = room[at]
            bin_ = open_[gap].pop()
            if not open_[gap]:
                del open_[gap], room[at]
        else:
            gap, bin_ = size, len(filled)
            filled.append(0)
        bins[i], offsets[i] = bin_, filled[bin_]
        filled[bin_] += n
        if gap > n:
            if gap - n not in open_:
                open_[gap - n] = []
                insort(room, gap - n)
            open_[gap - n].append(bin_)
    return bins, offsets, np.array(filled, np.int64)


def least_bins(lengths: np.ndarray, size: int) -> int:
    """Lower bound on the bins needed, by dual feasible functions.

    For a threshold t up to half the size, pieces over size - t count as whole bins and those under t
    as nothing. For a number k, a piece counts as the share of k + 1 equal parts it exceeds.
    """
    if len(lengths) == 0:
        return 0
    counts = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    x = np.arange(size + 1)
    total = counts * x
    upto, above = np.cumsum(total), np.cumsum(counts[::-1])[::-1]
    t = np.arange(1, size // 2 + 1)
    whole = np.where(size - t + 1 <= size, above[np.minimum(size - t + 1, size)], 0)
    bounds = [-(-upto[-1] // size), int((whole + -(-(upto[size - t] - upto[t - 1]) // size)).max())]
    for k in range(1, 21):
        parts = x * (k + 1)
        value = np.where(parts % size == 0, x * k, parts // size * size)  # in units of 1 / (k * size)
        bounds.append(-(-int((counts * value).sum()) // (k * size)))
    return int(max(bounds))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``size``.

    Only lengths matter, so pass other columns along only if they are small.
    """
    pieces = pieces.drop("sequence_id", "offset")
    settled = "settled"
    while settled in pieces.columns:
        settled += "_"
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + f", sequence_id long, offset long, `{settled}` boolean"
    sequences = lambda packed: packed.where("offset = 0").count()
    done, again, gaps, round_ = [], None, 0, 0
    left = pieces.count()
    while left:
        parts = max(1, -(-left // partition_pieces))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = [batch for batch in batches if batch.num_rows]
            if not table:
                return
            table = pa.Table.from_batches(table)
            lengths = table["length"].to_numpy()
            bins, offsets, filled = best_fit_decreasing(lengths, size)
            certified = len(filled) <= least_bins(lengths, size)
            base = (round_ << 48) | (TaskContext.get().partitionId() << 24)
            for name, column in (("sequence_id", base + bins), ("offset", offsets), (settled, (filled[bins] == size) | certified)):
                table = table.append_column(name, pa.array(column))
            yield from table.to_batches(max_chunksize=10_000)

        open_ = pieces if again is None else again.select(*pieces.columns)
        packed = written(open_.repartition(parts).mapInArrow(pack, schema), "packed-pieces")
        if again is not None and sequences(packed) >= gaps:  # exchange no longer helps: keep the places they had
            done.append(again)
            break
        done.append(packed.where(F.col(settled)))
        again = packed.where(~F.col(settled))
        left, gaps = again.count(), sequences(again)
        if left and parts == 1:
            done.append(again)
            break
        round_ += 1
    if not done:
        return pieces.select("*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop(settled)
