"""Token ids of whole texts at the price of their distinct words.

The tokenizers used here never join characters across a space or a line feed, so a text's ids are
the ids of its pieces between them, one after another. Each task keeps the ids of the words it has
seen and asks the tokenizers library only for new ones; the ids of a batch of texts are then
gathered with numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_WORDS = 800_000  # words a task remembers (about 350 MB); beyond that it starts afresh
LINE_WORDS = 1_000   # new words that are encoded as one line: longer lines leave the processor's cache
MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"  # not those that special tokens end with


class WordMemory:
    """Words with their ids, all ids in one array."""

    def __init__(self, dtype: np.dtype):
        self.dtype = dtype
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.start, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32)
        self.ids, self.used = np.zeros(1 << 20, self.dtype), 0

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        first = len(self.known)
        while first + len(words) > len(self.start):
            self.start, self.size = np.resize(self.start, 2 * len(self.start)), np.resize(self.size, 2 * len(self.size))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used:self.used + len(ids)] = ids
        self.size[first:first + len(words)] = sizes
        self.start[first:first + len(words)] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        self.known.update(zip(words, range(first, first + len(words))))

    def _ids_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these word numbers in one array, and each word's end in it."""
        sizes = self.size[words]
        stops = np.cumsum(sizes, dtype=np.int64)
        places = np.repeat(self.start[words] - (stops - sizes), sizes)
        places += np.arange(len(places))
        return self.ids[places], stops


class WordTokens(WordMemory):
    """Ids of texts under one tokenizer file, with a memory of words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        super().__init__(np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4"))
        self.ends_word = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")

    def _encode_new(self, words: list[str]) -> None:
        """Encode words, many at once where that keeps them apart."""
        # A run of plain Latin letters is one word to the tokenizer, so in a line of such words each
        # ends with a token that closes a word. If the count of those differs, all go one by one.
        plain = [w for w in words if w.isalpha() and max(w) < "\u0250"]
        apart = set(words).difference(plain)
        for i in range(0, len(plain), LINE_WORDS):
            line = plain[i:i + LINE_WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(line)], add_special_tokens=False)[0].ids, np.int64)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(line):
                self._add(line, ids, np.diff(ends, prepend=0))
            else:
                apart.update(line)
        if apart:
            each = [e.ids for e in self.tokenizer.encode_batch_fast(list(apart), add_special_tokens=False)]
            sizes = np.fromiter(map(len, each), np.int64, len(each))
            self._add(list(apart), np.fromiter((i for ids in each for i in ids), np.int64, sizes.sum()), sizes)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. "word?!" is "word" and "?!": marks after a letter are a word of their own."""
        marked = [w for w in words if w[-1] in MARKS and w.rstrip(MARKS)[-1:].isalpha()]
        bare = [w.rstrip(MARKS) for w in marked]
        marks = [w[len(b):] for w, b in zip(marked, bare)]
        new = dict.fromkeys(bare)
        new.update(dict.fromkeys(words if not marked else set(words).difference(marked)))
        new.update(dict.fromkeys(marks))
        if new := [w for w in new if w not in self.known]:
            self._encode_new(new)
        if marked:
            pairs = np.empty(2 * len(marked), np.int64)
            pairs[0::2] = [self.known[w] for w in bare]
            pairs[1::2] = [self.known[w] for w in marks]
            ids, stops = self._ids_of(pairs)
            self._add(marked, ids, np.diff(stops[1::2], prepend=0))

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The word numbers of the texts, each text's end in that list, and the words."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # strings of special tokens keep their case
            texts = pc.ascii_lower(texts)
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = pieces.flatten()
        coded = words.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist()
        if len(self.known) + len(names) > MAX_WORDS:
            self._forget()
        numbers = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        if len(at := np.flatnonzero(numbers < 0)):
            new = [names[i] for i in at.tolist()]
            self._learn(new)
            numbers[at] = [self.known[w] for w in new]
        return numbers[coded.indices.to_numpy()], pieces.offsets.to_numpy()[1:], words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and each text's end in it."""
        words, ends, _ = self._words(texts)
        ids, stops = self._ids_of(words)
        return ids, np.concatenate([[0], stops])[ends]

    def word_sizes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens and bytes of every word of the texts, and each text's end in these lists."""
        words, ends, names = self._words(texts)
        return self.size[words], pc.binary_length(names).to_numpy(), ends


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of this Python process; its memory of words lasts from task to task."""
    return WordTokens(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizers file, to be sent to the tasks. Default: word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20, row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, but one row at least. Every row
    counts ``row_bytes`` more than its text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes + row_bytes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind each text's ids."""
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
