"""Byte-pair encoding and decoding with a word-end vocabulary.

A vocabulary file of the ``tokenizers`` JSON format lower-cases text, splits it
into words and merges each word's bytes.  The encoder keeps a word as a short
contiguous array of parts beside the merge ranks of adjacent parts.  It takes
the lowest rank, deletes the boundary between the two parts, refreshes the
ranks on both sides and repeats until no pair can merge.  Words of one length
go through these steps together, a row each.

Ids equal those of the ``tokenizers`` library for every character that both
its Unicode tables and those of Python's ``regex`` know.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmora.llm.arrow_text import slices, text_bytes

#: Words of more bytes than this merge through a heap: rescanning their ranks would take time with the square of the length.
SHORT_WORD = 256
#: Text bytes encoded together; a distinct word among them is merged once.
ENCODED_BYTES = 6_000_000

_NO_MERGE = np.int32(2**31 - 1)
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python also splits on these separators, which the vocabulary treats as symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# No lower-case text holds an upper-case letter, so this start tells special tokens from words.
_MARK = "X'"

# Kind of each byte of a chunk: letters, digits and other symbols.  Bytes from 0x80 count as letters only
# after 0xC3, the lead byte of most accented Latin letters; chunks with others, or with an apostrophe, are split by _PIECES.
_LETTER, _DIGIT, _SYMBOL, _OTHER = range(4)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.uint8)
    kinds[ord("a") : ord("z") + 1] = _LETTER
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    kinds[0x80:] = _OTHER
    kinds[[0xC3, *range(0x80, 0xC0)]] = _LETTER
    kinds[[0x97, 0xB7, ord("'")]] = _OTHER
    return kinds


_KINDS = _byte_kinds()


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def _normal(text: str) -> str:
    """Composed and in lower case, each letter by itself (Python alone gives a final sigma its own form)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordBpe:
    """The merge table of a vocabulary, as arrays."""

    def __init__(self, text: str):
        """``text``: content of a tokenizer JSON file whose words end in a suffix mark."""
        spec = json.loads(text)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.specials.values()]))
        for token, i in [*vocab.items(), *self.specials.items()]:
            self.tokens[i] = token
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.final = np.array([vocab[s + end] for s in symbols], np.int32)
        pairs = np.array([(vocab[a] << 16) | vocab[b] for a, b in model["merges"]], np.uint32)
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.order = pairs[order], order.astype(np.int32)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")" if self.specials else "(?!)")
        self.special_marks = {_MARK + token: i for token, i in self.specials.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each adjacent pair, or the largest int where no merge exists."""
        key = (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], _NO_MERGE)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the n + 1 places where texts start and end.

        Each distinct chunk between spaces is merged once.
        """
        if any(t and (self._marked(t) or _SEPARATORS.search(t)) for t in texts):
            rows = [self._chunks(t) if t else [] for t in texts]
            ends = np.cumsum([0, *map(len, rows)])
            chunks = pa.array([c for row in rows for c in row], pa.large_string())
        else:
            split = pc.utf8_split_whitespace(pa.array([_normal(t) if t else "" for t in texts], pa.large_string()))
            ends, chunks = split.offsets.to_numpy(), split.flatten()
        coded = chunks.dictionary_encode()
        ids, bounds = self._encode_chunks(coded.dictionary)
        offsets = pa.py_buffer(4 * bounds)
        packed = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)])
        _, bounds, data = packed.take(coded.indices).buffers()
        bounds = np.frombuffer(bounds, np.int64)[: len(chunks) + 1] // 4
        return np.frombuffer(data, "<i4")[: bounds[-1]], bounds[ends]

    def _encode_chunks(self, chunks: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of chunks, one after the other, and where chunks start and end."""
        data, bounds = text_bytes(chunks)
        kind = _KINDS[data]
        # Letters and other symbols stay together, digits stand alone.
        first = np.ones(len(data) + 1, bool)
        first[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        first[bounds] = True
        odd = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(kind == _OTHER)])[bounds]))
        marks = {}
        for i in odd.tolist():
            start, end = bounds[i], bounds[i + 1]
            chunk = data[start:end].tobytes().decode()
            if chunk in self.special_marks:
                marks[start] = self.special_marks[chunk]
                chunk, pieces = "", [chunk]
            else:
                pieces = _PIECES.findall(chunk)
            first[start:end] = False
            first[start + np.cumsum([0, *(len(p.encode()) for p in pieces[:-1])])] = True
        starts = np.flatnonzero(first)
        if len(data) == 0:
            return np.zeros(0, "<i4"), np.zeros(len(chunks) + 1, np.int64)
        ids, ends = self.encode_spans(data, starts, marks)
        return ids, ends[np.searchsorted(starts, bounds)]

    def encode_spans(self, data: np.ndarray, starts: np.ndarray, marks: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words that lie between neighbouring ``starts`` of ``data``; ``marks`` has the id of spans that are special tokens."""
        sizes = np.diff(starts)
        made, counts = [], np.zeros(len(sizes), np.int64)
        if marks:
            rows = np.searchsorted(starts, list(marks))
            made.append((rows, np.array(list(marks.values()))[:, None]))
            sizes[rows] = 0
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            if size > SHORT_WORD:
                for row in rows.tolist():
                    word = data[starts[row] : starts[row + 1]]
                    parts = [*self.inner[word[:-1]].tolist(), int(self.final[word[-1]])]
                    made.append((np.array([row]), np.array([self._merge_long(parts)])))
                continue
            letters = data[starts[rows, None] + np.arange(size)]
            parts = self.inner[letters]
            parts[:, -1] = self.final[letters[:, -1]]
            made += self._merge_rows(rows, parts)
        for rows, parts in made:
            counts[rows] = parts.shape[1]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(ends[-1], "<i4")
        for rows, parts in made:
            ids[ends[rows, None] + np.arange(parts.shape[1])] = parts
        return ids, ends

    def _merge_rows(self, rows: np.ndarray, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equal length; every round removes one boundary of each word that can still merge."""
        rank = self.ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(at)), at]
            if (done := best == _NO_MERGE).any():
                yield rows[done], parts[done]
                go = ~done
                rows, parts, rank, at, best = rows[go], parts[go], rank[go], at[go], best[go]
            if not len(rows):
                return
            n, width = parts.shape
            every = np.arange(n)
            parts[every, at] = self.merged[best]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(n, width - 1)
            rank = rank[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < width - 2))
                rank[near, side[near]] = self.ranks(parts[near, side[near]], parts[near, side[near] + 1])
        yield rows, parts

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long word: a heap of ranks over a linked list of parts."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        first = self.ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else -1
                if b >= 0 and (new := int(self.ranks(np.array([ids[a]]), np.array([ids[b]]))[0])) != _NO_MERGE:
                    heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def _marked(self, text: str) -> bool:
        """Whether a text holds the string of a special token."""
        return any(mark in text for mark in self.specials)

    def _chunks(self, text: str) -> list[str]:
        """Chunks between spaces of a text with special tokens; such a token becomes a private mark."""
        return [
            c
            for k, part in enumerate(self.marks.split(text))
            for c in ([_MARK + part] if k % 2 else [x for x in _SPACES.split(_normal(part)) if x])
        ]


def load(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file through Spark and hand it to every executor; its size is the vocabulary's, whatever the corpus."""
    text = spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0]
    return spark.sparkContext.broadcast(WordBpe(text))


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _free_name(df: DataFrame, name: str) -> None:
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"the input already has a column {name}")


def encode(df: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each text's token ids as array<int>, special tokens not added; a null or empty text has none.

    Every row keeps its other columns; repeated rows are encoded alike.  The
    new column's name must be free.
    """
    _free_name(df, ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, ENCODED_BYTES):
            flat, bounds = vocabulary.value.encode(batch.column(text).to_pylist())
            yield _with_column(batch, ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, vocabulary: Broadcast, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for: their tokens, word-end marks included, joined by a space.

    No ids give an empty text, null ids give null.
    """
    _free_name(df, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary.value.tokens)
        for big in batches:
            for start in range(0, len(big), 500):
                batch = big.slice(start, 500)
                column = batch.column(ids)
                words = pa.ListArray.from_arrays(
                    pc.subtract(column.offsets, column.offsets[0]), tokens.take(column.flatten())
                ) if not column.null_count else pa.array(
                    [None if x is None else [vocabulary.value.tokens[i] for i in x] for x in column.to_pylist()], pa.list_(pa.string())
                )
                yield _with_column(batch, text, pc.binary_join(words, " "))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(text, T.StringType())]))


def ids_digest(ids: str) -> Column:
    """SHA-256 of decimal ids joined by one space."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " ").cast("binary"), 256)
