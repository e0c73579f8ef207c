"""Spelling variants: words that differ by one character, grouped under their most frequent form.

Two words are near if one inserted, deleted or replaced code point turns one into the other. That is
so exactly if their common prefix and common suffix together reach the longer word's length minus one,
so no edit distance is computed: words lie as rows of code-point matrices, one aligned to the left and
one to the right, and whole blocks of words are compared at once.

Blocks are cut so that no near pair is missed. With m the length of the shorter word, a near pair has
two thirds of m characters in common at the start, or at the end, or one third at both. Words meet in
the blocks of these parts; a pair is counted in the first one that it shares. A part that very many
words have is cut into tiles of bounded size, each pair of tiles being one row of work, and only
totals per word leave a tile.

A word's form is its near word with the largest count (ties: the smallest word), if that has at least
twice the word's own count. Following forms to the end gives its root.

Null texts have no words, repeated rows count as often as they occur, and an empty table gives an empty
result. Columns other than the text are never looked at.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from gradlens.llm.tables import stored

BETWEEN_WORDS = r"[^A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
TILE = 1024      # words of a part that are compared with as many others at once
CELLS = 1 << 21    # characters, padding included, that are compared at once
NEAR = "word string, n_near long, best struct<minus_n:long,word:string>"


def words_of(text: Column) -> Column:
    """The runs of letters of a text, A to Z in lower case."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """word, n: the words of all texts, A to Z in lower case, that are long and frequent enough."""
    found = docs.select(F.explode(words_of(F.col(text_col))).alias("word"))
    return (found.filter(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def _parts(words: DataFrame) -> DataFrame:
    """word, n, m, kind, part: where each word meets others, as the shorter (or equal) and as the longer one."""
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m"))
    most = F.floor(F.col("m") * 2 / 3).cast("int")
    ends = [F.left("word", most), F.right("word", most),
            F.concat(F.left("word", F.col("m") - most), F.lit(" "), F.right("word", F.col("m") - most))]
    return sized.select("word", "n", "m", F.posexplode(F.array(*ends)).alias("kind", "part"))


def _tiles(words: DataFrame, tile: int) -> DataFrame:
    """m, kind, one (whether the tile meets itself), words: the work of one comparison per row."""
    parts, key = _parts(words), ["m", "kind", "part"]
    large = stored(parts.groupBy(*key).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") > tile), "spelling-large-parts")
    cut = parts.join(large, key, "left").withColumn("_tiles", F.ceil(F.coalesce("_size", F.lit(1)) / tile).cast("int"))
    own = cut.withColumn("_own", F.pmod(F.xxhash64("word"), F.col("_tiles")).cast("int"))
    met = own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    return (met.groupBy(*key, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
            .agg(F.collect_list(F.struct("word", "n", (F.col("_own") > F.col("_other")).alias("second"))).alias("words"))
            .filter(F.size("words") > 1)
            .select("m", "kind", (F.col("_low") == F.col("_high")).alias("one"), "words"))


def _matrices(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and the code points of the words from the left and from the right, padded with zeros."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    if codes.max() < 256:
        codes = codes.astype(np.uint8)
    row = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = np.zeros((len(words), lengths.max() + 1), codes.dtype)
    right = left.copy()
    left[row, at] = codes
    right[row, lengths[row] - 1 - at] = codes
    return lengths, left, right


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles -> per word of a tile: how many near words it has there, and the most frequent one."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column("m")))  # words of one length lie together: little padding
        cells = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy() * (batch.column("m").to_numpy() + 2).astype(np.int64))
        start = 0
        while start < len(batch):
            before = cells[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(cells, before + CELLS, side="right")))
            yield _near_in(batch.slice(start, stop - start))
            start = stop


def _near_in(tiles: pa.RecordBatch) -> pa.RecordBatch:
    sizes = pc.list_value_length(tiles.column("words")).to_numpy()
    fields = tiles.column("words").flatten()
    words, n, second = (fields.field(i) for i in range(3))
    tile, total = np.repeat(np.arange(len(sizes)), sizes), int(sizes.sum())
    m, kind, one = (tiles.column(c).to_numpy(zero_copy_only=False)[tile] for c in ("m", "kind", "one"))
    later = np.repeat(np.cumsum(sizes), sizes) - np.arange(total) - 1  # words that follow in the same tile
    lengths, left, right = _matrices(words)
    side, most = second.to_numpy(zero_copy_only=False), m * 2 // 3
    # Place of every word by falling count, then by code points: the smallest place is the best form.
    order = pc.sort_indices(pa.table({"n": n, "word": words}), [("n", "descending"), ("word", "ascending")]).to_numpy()
    place = np.empty(total, np.int64)
    place[order] = np.arange(total)
    near, best = np.zeros(total, np.int64), np.full(total, total)
    a = np.arange(total)
    for step in range(1, int(sizes.max(initial=0))):
        a = a[later[a] >= step]
        b = a + step
        # The shorter word must have m characters, and words of two tiles meet across them only.
        met = (np.minimum(lengths[a], lengths[b]) == m[a]) & (one[a] | (side[a] != side[b]))
        i, j = a[met], b[met]
        start, end = ((x[i] != x[j]).argmax(1) for x in (left, right))
        first = np.where(start >= most[i], 0, np.where(end >= most[i], 1, 2))
        hit = (start + end >= np.maximum(lengths[i], lengths[j]) - 1) & (first == kind[i])
        for x, y in ((i[hit], j[hit]), (j[hit], i[hit])):  # a word stands only once on each side of a step
            near[x] += 1
            best[x] = np.minimum(best[x], place[y])
    found = np.flatnonzero(near)
    form = order[best[found]]
    pair = pa.StructArray.from_arrays([pc.negate(n.take(pa.array(form))), words.take(pa.array(form))], ["minus_n", "word"])
    return pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(near[found]), pair], ["word", "n_near", "best"])


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """word, n_near and best (minus_n, word) for every word of ``words`` (word, n) that has near words."""
    return (_tiles(words, tile).mapInArrow(_compare, NEAR).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where the chain of forms that starts at each word ends.

    Counts at least double from form to form, so a chain is short, and each round halves what is left."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")),
                       "spelling-roots")
        if roots.filter("_moved").isEmpty():
            return roots.drop("_moved")
        roots = roots.drop("_moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      tile: int = TILE) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of the texts (see the module's description)."""
    words = stored(word_counts(docs, text_col, min_length, min_count), "spelling-words")
    found = (words.join(near_words(words, tile), "word", "left")
             .withColumn("form_n", F.when(-F.col("best.minus_n") >= 2 * F.col("n"), -F.col("best.minus_n"))))
    found = stored(found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.word")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "spelling-forms")
    roots = _roots(found.filter("form IS NOT NULL"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
