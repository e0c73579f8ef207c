"""SentencePiece encoding and decoding with a batched lattice search.

A word is cut into pieces from left to right. For every prefix of a word the search keeps the piece
that ends there; the piece tells the number of pieces and points back to the prefix before it. Words
of equal length advance together, so each step is a handful of numpy operations: the hashes of all
substrings that end at the position are looked up among the sorted hashes of the pieces, and the best
admissible one becomes the backpointer.

The model merges pairs of pieces, so a piece may follow another only if merging leaves both as they
are; that is decided once for each pair. With this rule the search gives the ids of the sentencepiece
library. Characters without a piece become their bytes. Decoding puts the pieces back together.

Null counts as empty. A text holding the sign U+2581 decodes with a space in its place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from gradlens.llm.tables import documents, text_or_empty
from gradlens.llm.word_tokens import WordMemory, slices

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
MAX_WORDS = 500_000   # words a task remembers
CUT = "￿"        # parts words while a batch is split; no character, so no text should hold it


class PieceSearch(WordMemory):
    def __init__(self, model: bytes):
        super().__init__(np.dtype(np.int32))
        library = SentencePieceProcessor(model_proto=model)
        self.names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        ordinary = [i for i in range(len(self.names))
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.rank = {self.names[i]: library.get_score(i) for i in ordinary}
        numbers = {self.names[i]: i for i in ordinary}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        byte_of = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.written = pa.array([byte_of.get(i, name.encode()) for i, name in enumerate(self.names)], pa.large_binary())
        self.longest = max(map(len, numbers))
        hashes = np.array([self._hash(p) for p in numbers], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.values = hashes[order], np.array(list(numbers.values()), np.int64)[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[hashes & np.uint64((1 << 20) - 1)] = True
        self.follows: dict[int, bool] = {}

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(BASE) + ord(c) + 1) & (2**64 - 1)
        return h ^ (h >> 29)

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-ranked first, until no pair is a piece."""
        parts = list(text)
        while len(parts) > 1:
            score, i = max(((self.rank.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))))
            if score == -np.inf:
                break
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces stays as it is; ``before`` is -1 at the start of a word and -2 after
        a character without a piece."""
        pairs, back = np.unique((before + 2) * (1 << 32) + piece, return_inverse=True)
        for pair in pairs.tolist():
            if pair not in self.follows:
                first, second = (pair >> 32) - 2, self.names[pair & 0xFFFFFFFF]
                wanted = [self.names[first], second] if first >= 0 else [second]
                self.follows[pair] = self._merged("".join(wanted)) == wanted
        return np.array([self.follows[p] for p in pairs.tolist()], bool)[back]

    def _search(self, words: list[str]) -> None:
        """Encode words of one length."""
        n, length = len(words), len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(n, length).astype(np.uint64)
        last = np.full((n, length + 1), -1, np.int64)   # piece that ends at each prefix; -2: a character without one
        size = np.ones((n, length + 1), np.int64)       # its length
        with np.errstate(over="ignore"):
            for end in range(1, length + 1):
                best = np.zeros(n, np.int64)
                last[:, end] = -2
                tail, power = np.zeros(n, np.uint64), np.uint64(1)
                for k in range(1, min(end, self.longest) + 1):
                    tail = tail + (chars[:, end - k] + np.uint64(1)) * power
                    power = power * BASE
                    key = tail ^ (tail >> np.uint64(29))
                    rows = np.flatnonzero(self.filter[key & np.uint64((1 << 20) - 1)])
                    places = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                    hit = self.keys[places] == key[rows]
                    rows, piece = rows[hit], self.values[places[hit]]
                    if len(rows):
                        fits = self._may_follow(last[rows, end - k], piece) & (k > best[rows])
                        rows, piece = rows[fits], piece[fits]
                        best[rows], last[rows, end], size[rows, end] = k, piece, k
        found, sizes = [], []
        for word, pieces, steps in zip(words, last.tolist(), size.tolist()):
            ids, end = [], length
            while end > 0:
                ids += [pieces[end]] if pieces[end] >= 0 else [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= steps[end]
            found += ids[::-1]
            sizes.append(len(ids))
        self._add(words, np.array(found, np.int32), np.array(sizes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text starts in it, with the end of the last."""
        texts = pc.fill_null(texts, "")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(SPACE, pc.replace_substring(texts, " ", SPACE), ""))
        # A piece holds spaces only at its start and no line feed: words begin there.
        marked = pc.replace_substring(pc.replace_substring_regex(marked, f"([^{SPACE}])({SPACE})", rf"\1{CUT}\2"), "\n", f"{CUT}\n{CUT}")
        lists = pc.split_pattern(marked, CUT)
        coded = lists.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        if len(self.known) + len(names) > MAX_WORDS:
            self._forget()
        by_length: dict[int, list[str]] = {}
        for w in names:
            if w not in self.known:
                by_length.setdefault(len(w), []).append(w)
        for same in by_length.values():
            step = max(1, 2_000_000 // len(same[0]))
            for i in range(0, len(same), step):
                self._search(same[i:i + step])
        numbers = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        ids, stops = self._ids_of(numbers[coded.indices.to_numpy()])
        return ids, np.concatenate([[0], stops])[lists.offsets.to_numpy()]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The texts of these ids; ``starts`` is as :meth:`encode` gives it."""
        parts = pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), self.written.take(pa.array(ids)))
        texts = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # pieces for bytes can be put together to what is no text
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
        return pc.utf8_slice_codeunits(pc.replace_substring(texts, SPACE, " "), 1).cast(pa.string())


@lru_cache(maxsize=1)
def piece_search(model: bytes) -> PieceSearch:
    """The search of this Python process; its memory of words lasts from task to task."""
    return PieceSearch(model)


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """``id``, ``ids`` (array of piece ids) for every row."""
    definition = _model(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = piece_search(definition)
        for whole in batches:
            for batch in slices(whole):
                ids, starts = search.encode(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(starts.astype(np.int32), ids)], ["id", "ids"])

    return docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(
        encode, f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``id``, ``ids`` -> ``id``, ``text``, ``n_pieces``, ``ids_crc32`` (of little-endian 32-bit ids)."""
    definition = _model(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = piece_search(definition)
        for batch in batches:
            lists = batch.column("ids")
            flat, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy().astype(np.int64)
            # About a million ids at once, but one text at least.
            cuts = [0, *(np.flatnonzero(np.diff(ends[:-1] >> 20)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    starts, ids = ends[a:b + 1] - ends[a], flat[ends[a]:ends[b]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(a, b - a), search.decode(ids, starts), pa.array(np.diff(starts)),
                         pa.array([zlib.crc32(ids[i:j]) for i, j in zip(starts, starts[1:])], pa.int64())], ["id", "text", "n_pieces", "ids_crc32"])

    return encoded.select("id", "ids").mapInArrow(
        decode, f"id {encoded.schema['id'].dataType.simpleString()}, text string, n_pieces long, ids_crc32 long")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and give each document's number of pieces, the checksum of
    its ids, and size and checksum of the decoded text."""
    decoded = decode_pieces(encode_pieces(documents(spark, data_dir)))
    return decoded.select(F.col("id").alias("doc_id"), "n_pieces", "ids_crc32", F.octet_length("text").cast("long").alias("text_bytes"),
                          F.crc32(F.col("text")).alias("text_crc32"))
