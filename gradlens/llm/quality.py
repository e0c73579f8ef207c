"""Text quality by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated trigram model with modified Kneser-Ney smoothing, one for each language,
over words as they are written. Every word that trusted text repeats has an entry of its own, whatever
the size of the tables. The words it holds only once stand for those it does not hold: they count as
one of a few shapes (small, Capitalised, CAPITALS, with digits, with signs inside).

An n-gram, its contexts and its shorter forms share their middle word, so the counts of trigrams fall into
shards by that word. Documents are cut into words once: every trigram of a text travels to the shard of its
middle word and is judged there, next to the counts it needs. A document's perplexity comes from the sums
over the shards. Only the most frequent trigrams stay at home: their probabilities are few enough to be
known everywhere. The number of shards follows the size of the model; a task holds one at a time, and neither
counts nor texts pass through the driver, which only sees the vocabulary and those few trigrams.

Half of the trusted texts train the model. The other half gives each language its threshold, a
quantile of their perplexities: texts above it are rejected. Languages without trusted text reject
nothing. A null language is a language of its own. Null and empty texts have perplexity 1 and stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from gradlens.llm.darts import mixed
from gradlens.llm.tables import documents, frugal, stored, text_or_empty
from gradlens.llm.word_tokens import slices
from gradlens.sources.tables import read_table

MIN_COUNT = 2               # occurrences in trusted text that give a word an entry of its own
SHARD_TRIGRAMS = 4_000_000  # that a task holds, with their contexts and shorter forms about 150 MB
SPREAD = 16                 # shards that a smaller model is dealt to, so that tasks can share the work
FREQUENT = 1 << 18          # trigrams whose probabilities every task knows, at most (10 MB)
QUANTILE = 0.995            # of the trusted texts' perplexities, per language
SMALL, CAPITAL, CAPITALS, DIGITS, SIGNS, START = range(6)  # shapes of words without an entry, and the start of a text
SHAPES = 6


def _shape(word: str) -> int:
    bare = word.strip(".,;:?!\"'()")
    if not bare.isalpha():
        return DIGITS if bare.isalnum() else SIGNS
    return CAPITALS if len(bare) > 1 and bare.isupper() else SMALL if bare.islower() else CAPITAL


class Vocabulary(NamedTuple):
    """Numbers of words. Each language has a range of numbers, first for its shapes, then for its words from
    the most frequent on; languages without trusted text share the last one. A word's place is its number
    within its language. The same word in two languages is two words."""
    langs: np.ndarray    # sorted hashes of the languages
    firsts: np.ndarray   # and their first numbers
    hashes: np.ndarray   # sorted hashes of the words
    places: np.ndarray   # and their places
    lang_of: np.ndarray  # for each number: the place of its language

    def numbers(self, b: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The numbers of words at these places of the languages of ``b``."""
        return self.firsts[self.lang_of[b]] + places


class Frequent(NamedTuple):
    """A hash table of trigrams with the logarithms of their probabilities. Each trigram has one slot, and
    the most frequent one keeps it. Slots are many, so they only hold the place of their trigram."""
    a: np.ndarray
    b: np.ndarray       # -1: no trigram, at place 0
    c: np.ndarray
    logs: np.ndarray
    places: np.ndarray  # for each slot; 0: empty

    @staticmethod
    def slots(a: np.ndarray, b: np.ndarray, c: np.ndarray, size: int) -> np.ndarray:
        return (mixed(mixed(_pair(b, a).view(np.uint64)) ^ c.astype(np.uint64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, c: np.ndarray, n: np.ndarray, logs: np.ndarray) -> Frequent:
        size = 1 << (2 * len(a)).bit_length()
        order, rows = np.argsort(n, kind="stable"), np.full(size, -1)
        rows[cls.slots(a, b, c, size)[order]] = order
        filled, places = rows >= 0, np.zeros(size, np.int32)
        rows = rows[filled]
        places[filled] = np.arange(1, len(rows) + 1)
        return cls(*(np.insert(x[rows].astype(np.int32), 0, -1) for x in (a, b, c)), np.insert(logs[rows], 0, 0.0), places)

    def find(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which trigrams are held, and the logarithms of those."""
        at = self.places[self.slots(a, b, c, len(self.places))]
        held = (self.b[at] == b) & (self.a[at] == a) & (self.c[at] == c)
        return held, self.logs[at[held]]


class Model(NamedTuple):
    vocabulary: Broadcast  # a Vocabulary; tasks have it since training
    chances: Broadcast     # for each word's number its probability without context; and what smoothing takes from
                           # a count of 1, 2, 3 and more, for bigrams and trigrams of each language
    trigrams: DataFrame    # size, grams: packed b, a, c, n; all trigrams of a middle word are in one row
    frequent: Frequent


class Words(NamedTuple):
    at: np.ndarray      # for each word of the batch: its place among the different ones
    text: np.ndarray    # and its text
    names: np.ndarray   # the different words; those of two languages are two
    salts: np.ndarray   # hashes of their languages
    hashes: np.ndarray  # of word and language
    starts: np.ndarray  # for each text: the hash of its language


def _words(batch: pa.RecordBatch) -> Words:
    lists = pc.utf8_split_whitespace(pc.fill_null(batch.column("text"), ""))
    coded, langs = lists.flatten().dictionary_encode(), pc.fill_null(batch.column("lang"), "").dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in names], np.uint64)
    salts = np.array([xxhash.xxh3_64_intdigest(s) for s in langs.dictionary.to_pylist()], np.uint64)
    at, text = coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    filled = np.array([w != "" for w in names], bool)[at]
    lang, at, text = langs.indices.to_numpy(), at[filled], text[filled]
    at = at * len(salts) + lang[text]
    seen = np.zeros(len(names) * len(salts), bool)
    seen[at] = True
    word, of = np.divmod(np.flatnonzero(seen), max(len(salts), 1))
    with np.errstate(over="ignore"):
        # Of the sum's parts one is mixed: the word "en" in "es" is not the word "es" in "en".
        return Words((np.cumsum(seen) - 1)[at], text, names[word], salts[of], mixed(hashes[word] + mixed(salts[of])), salts[lang])


def _places(table: np.ndarray, keys: np.ndarray, otherwise: int = -1) -> np.ndarray:
    """The place of each key in a sorted table."""
    if not len(table):
        return np.full(len(keys), otherwise)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, otherwise)


def _trigrams(batch: pa.RecordBatch, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the place of the word two before it, the number of the one before it, its own place, and its text."""
    words = _words(batch)
    at = _places(known.hashes, words.hashes)
    new = at < 0
    places = np.zeros(len(at), np.int32)
    places[~new] = known.places[at[~new]]
    places[new] = [_shape(w) for w in words.names[new]]
    c, firsts = places[words.at], known.firsts[_places(known.langs, words.starts, len(known.langs))]
    return _before(c, words.text, 2), _before(c, words.text, 1) + firsts[words.text], c, words.text


def _before(words: np.ndarray, text: np.ndarray, by: int) -> np.ndarray:
    """The word ``by`` places before each word; the start sign at the start of a text."""
    out = np.full_like(words, START)
    same = text[by:] == text[:-by] if len(words) > by else np.zeros(0, bool)
    out[by:][same] = words[:-by][same]
    return out


def _packed(rising: np.ndarray, *others: np.ndarray) -> bytes:
    """Columns of 4-byte numbers, compressed byte by byte; of the first, which mostly rises, the steps."""
    table = np.stack([np.diff(rising, prepend=rising.dtype.type(0)), *others]).astype(np.int32, copy=False)
    return pa.compress(table.view(np.uint8).reshape(*table.shape, 4).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * columns * size, "zstd", asbytes=True), np.uint8).reshape(columns, 4, size)
    # A copy, even where one row leaves nothing to transpose: decompressed bytes can't be written to.
    table = planes.transpose(0, 2, 1).copy().view(np.int32).reshape(columns, size)
    table[0] = np.cumsum(table[0], dtype=np.int32)
    return table


def _runs(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and their lengths."""
    first = np.flatnonzero(np.diff(of, prepend=-1))
    return first, np.diff(first, append=len(of))


def _steps(of: np.ndarray, rising: np.ndarray) -> np.ndarray:
    """The steps of numbers that rise within each run of ``of``, from 0 on."""
    steps, (first, _) = np.diff(rising, prepend=0), _runs(of)
    steps[first] = rising[first]
    return steps


def _risen(of: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The numbers that have these steps."""
    sums, (first, sizes) = np.cumsum(steps, dtype=np.int64), _runs(of)
    return sums - np.repeat(sums[first] - steps[first], sizes)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) << 32) | second


def _parts(number: np.ndarray, order: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each part that has any, sorted by ``order``; ``number`` % ``parts`` gives a row's part."""
    part = number % parts
    rows = np.argsort(_pair(part, order), kind="stable")
    cuts = np.searchsorted(part[rows], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        yield i, rows[cuts[i]:cuts[i + 1]]


@frugal
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, max_bytes=8 << 20):
            words = _words(batch)
            n = np.bincount(words.at, minlength=len(words.names))
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes.view(np.int64)), pa.array(words.salts.view(np.int64)), pa.array(n)],
                                             ["word", "lang", "n"])


def _vocabulary(counted: DataFrame) -> Vocabulary:
    langs = np.sort(np.array([r["lang"] for r in counted.select("lang").distinct().collect()], np.int64).view(np.uint64))
    rows = counted.filter(F.col("n") >= MIN_COUNT).toArrow()
    hashes, salts = (rows[c].to_numpy().astype(np.int64).view(np.uint64) for c in ("word", "lang"))
    lang = np.searchsorted(langs, salts)
    order = np.lexsort((hashes, -rows["n"].to_numpy(), lang))
    hashes, lang = hashes[order], lang[order]
    sizes = np.bincount(lang, minlength=len(langs) + 1) + SHAPES
    firsts = (np.cumsum(sizes) - sizes).astype(np.int32)
    places = (np.arange(len(lang)) + SHAPES * (lang + 1) - firsts[lang]).astype(np.int32)
    order = np.argsort(hashes)
    return Vocabulary(langs, firsts, hashes[order], places[order], np.repeat(np.arange(len(sizes), dtype=np.int32), sizes))


def _merged(rows: pa.Table) -> pa.Table:
    """The trigrams of one group of middle words, each with the sum of its counts."""
    a, b, c, n = np.concatenate([_unpacked(r["grams"], 4, r["size"])[[1, 0, 2, 3]] for r in rows.to_pylist()], axis=1)
    order = np.lexsort((c, a, b))
    a, b, c, n = a[order], b[order], c[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 0) | (np.diff(b) != 0) | (np.diff(c) != 0)]))
    return pa.table({"size": [len(first)], "grams": [_packed(b[first], a[first], c[first], np.add.reduceat(n, first))]})


def _discount(k: int, n: list[int]) -> float:
    """What a gram seen ``k`` times gives away to unseen ones, where ``n`` are seen once, twice and so on.
    Half the count where the counts allow no estimate."""
    if not n[k - 1] or not n[0] + 2 * n[1]:
        return 0.5 * k
    return min(k - 0.1, max(0.1, k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]))


def train(trusted: DataFrame) -> Model:
    """The model of ``text``, ``lang``."""
    counted = stored(trusted.select("text", "lang").mapInArrow(_count_words, "word long, lang long, n long").groupBy("word").agg(
        F.min("lang").alias("lang"), F.sum("n").alias("n")), "quality-words")
    known = _vocabulary(counted)
    groups = max(1, -(-(counted.agg(F.sum("n")).first()[0] or 0) // (SHARD_TRIGRAMS // 4)))
    sent = trusted.sparkSession.sparkContext.broadcast(known)

    @frugal
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, max_bytes=8 << 20):
                a, b, c, _ = _trigrams(batch, sent.value)
                for group, rows in _parts(b, b, groups):
                    yield pa.RecordBatch.from_pydict({"group": [group], "size": [len(rows)], "grams": [
                        _packed(b[rows], a[rows], c[rows], np.ones(len(rows), np.int32))]})

    three = stored(trusted.select("text", "lang").mapInArrow(count_grams, "group long, size long, grams binary")
                   .groupBy("group").applyInArrow(_merged, "size long, grams binary"), "quality-trigrams")

    @frugal
    def shorter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word the number of different words before it; below 0, how many bigrams and trigrams of
        each language have a count of 1, 2, 3 and 4."""
        for batch in batches:
            for row in batch.to_pylist():
                b, _, c, n = _unpacked(row["grams"], 4, row["size"])
                pairs, kinds = np.unique(_pair(b, c), return_counts=True)
                few = [(sent.value.lang_of[x] * 2 + i) * 4 + np.minimum(m, 5) - 1 for i, x, m in ((0, pairs >> 32, kinds), (1, b, n))]
                few = np.concatenate([x[m <= 4] for x, m in zip(few, (kinds, n))])
                after = sent.value.numbers(pairs >> 32, pairs & 0xFFFFFFFF)
                words, n = np.unique(np.concatenate([after, -1 - few]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(n)], ["word", "n"])

    sums = three.mapInArrow(shorter, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = (sums[c].to_numpy().astype(np.int64) for c in ("word", "n"))
    few = np.zeros(8 * (len(known.langs) + 1), np.int64)
    few[-1 - word[word < 0]] = n[word < 0]
    cuts = np.array([[_discount(k, x) for k in (1, 2, 3)] for x in few.reshape(-1, 4).tolist()]).reshape(-1, 2, 3)
    word, n = word[word >= 0], n[word >= 0]
    lang = known.lang_of[word]
    total, kinds = np.bincount(lang, n, len(cuts)), np.bincount(lang, minlength=len(cuts))
    chance = (n + 0.5) / (total + 0.5 * kinds)[lang]
    chances = np.full(len(known.lang_of), chance.min() if len(chance) else 1.0)
    chances[word] = chance
    sent_chances = trusted.sparkSession.sparkContext.broadcast((chances, cuts))

    @frugal
    def most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each group of middle words an equal number of trigrams."""
        (chances, cuts), known = sent_chances.value, sent.value
        for batch in batches:
            for row in batch.to_pylist():
                table = _unpacked(row["grams"], 4, row["size"])
                b, a, c, n = table[:, np.argsort(-table[3], kind="stable")[:FREQUENT // groups]]
                p = Shard([table], known.lang_of, cuts).chances(a, b, c, chances[known.numbers(b, c)])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, c, n, np.log(p))], ["a", "b", "c", "n", "logs"])

    rows = three.mapInArrow(most_frequent, "a int, b int, c int, n int, logs double").toArrow()
    return Model(sent, sent_chances, three, Frequent.of(*(c.to_numpy() for c in rows.columns)))


class Shard:
    """The tables of some middle words: contexts with their total and the weight of the shorter form, and
    grams with their count less what smoothing takes."""

    def __init__(self, parts: list[np.ndarray], lang_of: np.ndarray, cuts: np.ndarray):
        b, a, c, n = np.concatenate(parts, axis=1)
        order = np.lexsort((c, a, b))
        b, a, c, n = b[order], a[order], c[order], n[order]
        self.pairs, of = np.unique(_pair(b, a), return_inverse=True)
        self.three = self._level(of, _pair(of, c), n, cuts[lang_of[b], 1, np.minimum(n, 3) - 1])
        grams, n = np.unique(_pair(b, c), return_counts=True)
        b = grams >> 32
        self.middle, of = np.unique(b, return_inverse=True)
        self.two = self._level(of, grams, n, cuts[lang_of[b], 0, np.minimum(n, 3) - 1])

    @staticmethod
    def _level(of: np.ndarray, grams: np.ndarray, n: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, ...]:
        total = np.bincount(of, n)
        return grams, (n - cut).astype(np.float32), total.astype(np.float32), (np.bincount(of, cut) / total).astype(np.float32)

    def chances(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, p: np.ndarray) -> np.ndarray:
        """The probability of ``c`` after ``a`` and ``b``, where ``p`` is the one without context."""
        middle = _places(self.middle, b)
        for context, gram, (grams, left, total, weight) in ((middle, _pair(b, c), self.two), (_places(self.pairs, _pair(b, a)), None, self.three)):
            held = np.flatnonzero(context >= 0)
            context = context[held]
            at = _places(grams, gram[held] if gram is not None else _pair(context, c[held]))
            p[held] = np.where(at >= 0, left[at], np.float32(0)) / total[context] + weight[context] * p[held]
        return p


def perplexities(docs: DataFrame, model: Model, shard_trigrams: int = SHARD_TRIGRAMS) -> DataFrame:
    """``id``, ``text``, ``lang`` -> ``id``, ``lang``, ``perplexity``. Rows with the same identifier
    and language are judged as one text."""
    size = model.trigrams.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-size // shard_trigrams), min(SPREAD, -(-4 * size // shard_trigrams)))
    # Where the texts are many and the model is small, several tasks hold the same shard.
    copies = max(1, docs.rdd.getNumPartitions() // (4 * shards))
    kind = docs.schema["id"].dataType.simpleString()
    vocabulary, sent_chances, frequent = model.vocabulary, model.chances, docs.sparkSession.sparkContext.broadcast(model.frequent)
    # block -1: counts of the model. Else trigrams of a slice of the texts; one row of each slice also has its identifiers,
    # and for each text the number of its words and the sum over its frequent trigrams.
    sums = f"block long, ids array<{kind}>, langs array<string>, words binary"
    row = f"place int, size long, grams binary, {sums}"
    arrow = docs.select(F.array("id").alias("ids"), F.array("lang").alias("langs")).limit(0).toArrow().schema

    def batch_of(place: int, size: int, grams: bytes, block: int, ids=None, langs=None, words=None) -> pa.RecordBatch:
        lists = [pa.nulls(1, f.type) if x is None else pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x).cast(f.type)
                 for f, x in zip(arrow, (ids, langs))]
        return pa.RecordBatch.from_arrays(
            [pa.array([place], pa.int32()), pa.array([size], pa.int64()), pa.array([grams], pa.binary()), pa.array([block], pa.int64()), *lists,
             pa.array([words], pa.binary())], ["place", "size", "grams", "block", "ids", "langs", "words"])

    @frugal
    def deal_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                table = _unpacked(r["grams"], 4, r["size"])
                for shard, rows in _parts(table[0], table[0], shards):
                    grams = _packed(*table[:, rows])
                    for copy in range(copies):
                        yield batch_of(shard * copies + copy, len(rows), grams, -1)

    @frugal
    def deal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in slices(whole, max_bytes=8 << 20):
                a, b, c, text = _trigrams(batch, vocabulary.value)
                held, logs = frequent.value.find(a, b, c)
                words = [np.bincount(text, minlength=len(batch)), np.bincount(text[held], logs, minlength=len(batch))]
                names = (batch.column("id"), batch.column("lang"), np.array(words, np.float64).tobytes())
                a, b, c, text = (x[~held] for x in (a, b, c, text))
                for shard, rows in _parts(b, b, shards):
                    # Within a middle word the texts rise, so their steps are small.
                    steps = _steps(b[rows], text[rows])
                    yield batch_of(shard * copies + block % copies, len(rows), _packed(b[rows], steps, a[rows], c[rows]), block, *names)
                    names = ()
                if names:
                    yield batch_of(block % copies, 0, b"", block, *names)
                block += 1

    @frugal
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (chances, cuts) = vocabulary.value, sent_chances.value
        place, parts, shard = None, [], None
        for batch in batches:
            for i in range(len(batch)):
                at, size, grams, block = (batch.column(k)[i].as_py() for k in range(4))
                if at != place:
                    place, parts, shard = at, [], None
                if block < 0:
                    parts.append(_unpacked(grams, 4, size))
                    continue
                if parts:
                    shard, parts = Shard(parts, known.lang_of, cuts), []
                logs = np.zeros(0)
                if size:
                    b, steps, a, c = _unpacked(grams, 4, size)
                    p = chances[known.numbers(b, c)]
                    logs = np.bincount(_risen(b, steps), np.log(shard.chances(a, b, c, p) if shard else p))
                yield pa.RecordBatch.from_arrays([pa.array([logs.tobytes()], pa.binary()), *(batch.column(k).slice(i, 1) for k in range(3, 7))],
                                                 ["logs", "block", "ids", "langs", "words"])

    @frugal
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The row with a slice's identifiers comes first."""
        names, logs = None, None

        def summed() -> pa.RecordBatch:
            ids, langs, words = names
            return pa.RecordBatch.from_arrays([ids, langs, pa.array(logs), pa.array(words)], ["id", "lang", "logs", "words"])

        for batch in batches:
            for i, (data, words) in enumerate(zip(batch.column("logs").to_pylist(), batch.column("words").to_pylist())):
                if words is not None:
                    if names:
                        yield summed()
                    count, logs = np.frombuffer(words).reshape(2, -1).copy()
                    names = (*(batch.column(k)[i].values for k in ("ids", "langs")), count.astype(np.int64))
                part = np.frombuffer(data)
                logs[:len(part)] += part
        if names:
            yield summed()

    dealt = docs.select("id", "text", "lang").mapInArrow(deal_texts, row).unionByName(model.trigrams.mapInArrow(deal_counts, row))
    judged = dealt.repartition("place").sortWithinPartitions("place", "block").mapInArrow(judge, f"logs binary, {sums}")
    return (judged.repartition("block").sortWithinPartitions("block", F.col("words").isNull())
            .mapInArrow(add_up, f"id {kind}, lang string, logs double, words long")
            .groupBy("id", "lang").agg(F.sum("logs").alias("logs"), F.sum("words").alias("words"))
            .select("id", "lang", F.exp(-F.col("logs") / F.greatest("words", F.lit(1))).alias("perplexity")))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  quantile: float = QUANTILE) -> DataFrame:
    """``id``, ``lang``, ``perplexity``, ``limit`` (null: none) and ``accepted``. Texts that ``labels``
    (id, quality) marks with quality 1 are the trusted ones."""
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), F.col(lang_col).alias("lang"))
    trusted = labels.filter("quality = 1").select(F.col(id_col).alias("id")).distinct().withColumn(
        "trains", F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    # The identifiers go to the texts: they are few bytes each, so no text has to be moved or kept twice.
    model = train(texts.join(F.broadcast(trusted.filter("trains")), "id", "left_semi"))
    judged = stored(perplexities(texts, model), "quality-perplexities")
    limits = judged.join(trusted.filter("not trains"), "id", "left_semi").groupBy("lang").agg(
        F.percentile_approx("perplexity", F.lit(quantile), F.lit(100_000)).alias("limit"))
    limits = stored(limits, "quality-limits").select(F.col("lang").alias("of"), "limit")
    return judged.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "accepted", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for every document."""
    return judge_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels")).withColumnRenamed("id", "doc_id")
