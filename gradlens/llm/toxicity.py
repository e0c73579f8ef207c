"""Toxicity scores from gradient-boosted trees over a few dense features of the text.

The features are shares of the words: words of the lexicon (strong and weaker marks apart), lexicon
words in disguise (``1d!ot``), second-person words, and marked words with a second-person word close
by; further the shares of capitals and of punctuation among the characters, and of words in capitals.
The trees are fitted to two thirds of the labelled texts; isotonic regression on the last third turns
their output into a probability.

The lexicon is learned as well: it holds words, and beginnings of words marked ``*``, that labelled
toxic texts hold far more often than chance explains. Labels, language, source and identifiers are
never features. Texts are read whole. A null or empty text has all features 0 and gets a score like
any other; labels that are null or belong to no document are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from gradlens.llm.tables import documents, frugal, stored, text_or_empty
from gradlens.llm.word_tokens import slices
from gradlens.sources.tables import read_table

TRAINING_ROWS = 20_000  # labelled texts that the lexicon and the trees are fitted to, at most
LEXICON_SIZE = 1_000    # entries, at most
BEGINNINGS = (4, 5)     # letters of the word beginnings that the lexicon may hold
TOXIC_FROM = 0.3        # score from which a text counts as toxic
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos ti usted ustedes "
    "vosotros".split())
DISGUISES = str.maketrans("013457@$!", "oieastasi")  # signs that stand for letters
FEATURES = ["strong", "weak", "disguised", "second_person", "aimed", "capitals", "shouted", "punctuation"]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """``text``, ``toxic`` -> words and beginnings with the share of toxic texts among their texts."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    terms = F.concat(words, *(F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) > n),
                                                           lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))))
                              for n in BEGINNINGS))
    counts = stored(labelled.select("toxic", F.explode(terms).alias("term")).filter("term != ''").groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).filter("bad > 1"), "toxic-terms")
    base, size = min(0.9, max(1e-6, labelled.agg(F.avg("toxic")).first()[0] or 0)), counts.count()
    rate = F.col("bad") / (F.col("n") + 0.1)
    # Log-likelihood against the base rate, held to what the best of so many terms reaches by chance.
    gain = F.col("n") * (rate * F.log(rate / base) + (1 - rate) * F.log((1 - rate) / (1 - base)))
    rows = (counts.withColumn("rate", rate).filter((F.col("rate") > max(0.4, 2 * base)) & (gain > np.log(size + 1) + 3))
            .orderBy(gain.desc(), "term").limit(LEXICON_SIZE).collect())
    return {r["term"]: r["rate"] for r in rows}


def text_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``id``, ``text`` -> ``id``, ``features`` (an array in the order of FEATURES)."""
    capital, mark, space = np.zeros(256, np.int64), np.zeros(256, np.int64), np.zeros(256, np.int64)
    capital[65:91], space[[9, 10, 13, 32]] = 1, 1
    mark[[i for i in range(33, 127) if not chr(i).isalnum()]] = 1

    def rate(word: str) -> float:
        return max(lexicon.get(word, 0.0), *(lexicon.get(word[:n] + "*", 0.0) if len(word) > n else 0.0 for n in BEGINNINGS))

    def kinds(word: str) -> int:
        """Five flags in one small number: a task remembers many words."""
        bare = word.strip(".,;:?!\"'()-|")
        low = bare.lower()
        found = rate(low)
        plain = not low.isalpha() and found == 0 and rate("".join(filter(str.isalpha, word.lower().translate(DISGUISES)))) > 0
        flags = found >= 0.9, 0 < found < 0.9, plain, low in SECOND_PERSON, len(bare) > 1 and bare.isupper()
        return sum(flag << i for i, flag in enumerate(flags))

    @frugal
    def per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for whole in batches:
            for batch in slices(whole, max_bytes=1 << 20):  # the sums below take many times the memory of the text
                texts = pc.fill_null(batch.column("text"), "")
                lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
                coded = lists.flatten().dictionary_encode()
                names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
                if len(known) > 300_000:
                    known = {}
                for w in names:
                    if w not in known:
                        known[w] = kinds(w)
                codes = np.array([known[w] for w in names], np.uint8)[coded.indices.to_numpy()]
                flags = (codes[:, None] >> np.arange(5, dtype=np.uint8) & 1).astype(bool)
                marked, second = flags[:, :3].any(axis=1), flags[:, 3]
                near = np.zeros(len(flags), bool)
                for step in (1, 2, 3):
                    near[step:] |= second[:-step]
                    near[:-step] |= second[step:]
                ends = lists.offsets.to_numpy()
                sums = np.concatenate([np.zeros((1, 6)), np.cumsum(np.column_stack([flags, marked & near]), axis=0)])
                words = np.diff(sums[ends], axis=0) / np.maximum(np.diff(ends), 1)[:, None]
                data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
                stops = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
                shares = [np.diff(np.concatenate([[0], np.cumsum(table[data])])[stops]) / np.maximum(np.diff(stops), 1)
                          for table in (capital, mark)]
                columns = [*words[:, :4].T, words[:, 5], shares[0], words[:, 4], shares[1]]
                flat = np.column_stack(columns).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), flat)],
                    ["id", "features"])

    return docs.select("id", "text").mapInArrow(
        per_text, f"id {docs.schema['id'].dataType.simpleString()}, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1) for every row of ``docs``, learned from ``labels`` (id, toxic 0/1)."""
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    taken = (labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("double").alias("toxic")).dropna()
             .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS))
    taken = stored(taken, "toxicity-labels")
    lexicon = learn_lexicon(stored(texts.join(taken, "id"), "toxicity-texts"))
    described = stored(text_features(texts, lexicon), "toxicity-features").withColumn("features", array_to_vector("features"))
    known = described.join(taken, "id").withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(3))).cache()
    if known.select("toxic").distinct().count() < 2:  # nothing to tell apart: everyone gets the share of toxic labels
        share = known.agg(F.avg("toxic")).first()[0] or 0.0
        return described.select("id", F.lit(float(share)).alias("score"))
    fit = known.filter("fold != 0")
    fit = fit if fit.select("toxic").distinct().count() == 2 else known
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(fit)
    judged = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    rest = known.filter("fold = 0")
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="fitted").fit(judged(rest if rest.take(1) else known))
    known.unpersist()
    # The curve has steps; the trees' own output orders the texts within a step.
    return curve.transform(judged(described)).select(
        "id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("fitted") + 0.02 * F.col("raw"))).alias("score"))


def held_out(id_col: str = "doc_id"):
    """Rows whose labels are never learned from, so that they can judge the scores."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document; a quarter of the labels is held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return score_toxicity(documents(spark, data_dir), labels).select(
        F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
