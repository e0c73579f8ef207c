"""Small tables, made up for these tests, against brute force, round trips and exact rules."""

from __future__ import annotations

import functools
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gradlens.llm import exact_dedup, near_dedup, packing, pieces, quality, shards, tables, token_counts, token_files, toxicity, word_tokens

DOCS = "doc_id long, text string, lang string, source string, _extra string"
ODD = [None, "", " ", "It's <|endoftext|>, x.", "ÀB ab", "àB ab", "tab\tand\r\nline", "a  b\n\nc.", "日本語 テスト。", "word " * 30_000,
       "<|ENDOFTEXT|> don't 1,234.5", "x"]
FOLDER = os.environ["TOKENIZER_DIR"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2] if i % 5 else None, "made up") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))).capitalize() + "." for _ in range(60)]
    near = []
    for t in base[:25]:
        for share in (0.01, 0.03, 0.08):
            near.append(" ".join(rng.choice(words) if rng.random() < share else w for w in t.split()))
    return ODD + base + near + base[:10] + [t.upper() for t in base[10:14]]


@functools.cache
def tokenizer():
    return Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")


def library_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def test_exact_duplicates_with_a_digest_that_collides(spark, texts):
    """A digest of one letter puts unlike texts together; the comparison of whole texts parts them."""
    docs = table(spark, texts)
    lowered = ["".join(c.lower() if c < "\x80" else c for c in t or "") for t in texts]
    for digest in (exact_dedup.sha256, lambda t: F.substring(F.sha2(t, 256), 1, 1)):
        rows = exact_dedup.duplicate_groups(docs, digest=digest).collect()
        assert sorted(r["_id"] for r in rows) == list(range(len(texts)))
        for r in rows:
            same = [i for i, t in enumerate(lowered) if t == lowered[r["_id"]]]
            assert (r["keep"]["_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["_id"] == max(same))
    assert rows and exact_dedup.drop_duplicates(docs).count() == len(set(lowered))
    full = exact_dedup.duplicate_groups(docs).filter("_id = 4").first()
    assert full["text_digest"] == hashlib.sha256("Àb ab".encode()).hexdigest()


def test_near_duplicates_equal_brute_force(spark, texts):
    runs = [near_dedup.runs_of(t or "") for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert got == dict(enumerate(group))


def test_pairs_five_deviations_below_the_similarity_are_checked():
    """Made-up signatures that agree in 0.706 of their coordinates."""
    a = np.zeros(near_dedup.BANDS * near_dedup.ROWS, np.uint8)
    b = (np.arange(len(a)) >= 271).astype(np.uint8)
    pair = pa.RecordBatch.from_pydict({"a": [b"a"], "b": [b"b"], "sa": [a.tobytes()], "sb": [b.tobytes()]})
    assert [len(x) for x in near_dedup._alike([pair])] == [1]


def test_short_texts_are_signed_a_few_at_a_time(monkeypatch):
    """A signature takes the same memory however short its text is."""
    counts = []
    monkeypatch.setattr(near_dedup, "signatures", lambda s, e, w, count, length, sign=near_dedup.signatures:
                        counts.append(count) or sign(s, e, w, count, length))
    batch = pa.RecordBatch.from_pydict({"id": range(600), "text": [f"short text {i}" for i in range(600)]})
    assert sum(map(len, near_dedup._sign(iter([batch])))) == sum(counts) == 600 and max(counts) <= 128


def test_a_block_of_similar_texts_gives_no_more_links_than_it_has_texts():
    """Made-up texts with equal signatures: 30 that are linked, and 30 that only look it."""
    body = [f"w{i}" for i in range(100)]
    linked = [" ".join([*body, f"end{i}"]) for i in range(30)]
    unlike = [" ".join([*body[:40], *(f"x{i}.{k}" for k in range(60))]) for i in range(30)]
    runs = [near_dedup.hashed_runs(t).tobytes() for t in linked + unlike]
    n, signature = len(runs), bytes(near_dedup.BANDS * near_dedup.ROWS)
    block = pa.RecordBatch.from_pydict({
        "band": [0] * n, "value": [b"v"] * n, "pair": [0] * n, "side": pa.array([0] * n, pa.int32()), "words": [b"%02d" % i for i in range(n)],
        "component": [b"%02d" % i for i in range(n)], "signature": [signature] * n, "runs": runs})
    found = pa.Table.from_batches(near_dedup._apart([block]))
    assert len(found) == 29 and {*found["a"].to_pylist(), *found["b"].to_pylist()} == {b"%02d" % i for i in range(30)}


def test_token_files_and_counts_and_packing_agree_with_the_library(spark, texts, tmp_path):
    docs = table(spark, texts)
    ids = [library_ids(t) for t in texts]
    token_files.write_tokens(docs, str(tmp_path / "tokens"))
    at = 0
    for r in sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["id"]):
        assert (r["start"], r["ids"]) == (at, ids[r["id"]] + [2])
        at += len(r["ids"])
    for r in token_counts.prefix_counts(docs, limit=5).collect():
        assert (r["n_tokens"], r["n_bytes"]) == (len(ids[r["id"]]), len((texts[r["id"]] or "").encode()))
        if len(r["ends"]) < 200:
            data = (texts[r["id"]] or "").encode()
            assert [len(library_ids(data[:e].decode())) for e in r["ends"]] == r["tokens"]
            assert r["fitting_bytes"] == max([e for e, n in zip(r["ends"], r["tokens"]) if n <= 5], default=0)
    placed, sequences = {}, {}
    for r in packing.pack(docs, sequence=64, window=4).collect():
        placed.setdefault(r["id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u2").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {k: sum((v[s] for s in sorted(v)), []) for k, v in placed.items()} == {i: x + [2] for i, x in enumerate(ids)}
    wide = {(r["id"], r["start"]): np.frombuffer(r["ids"], "<u4").tolist() for r in packing.pack(docs, sequence=64, window=4, id_bytes=4).collect()}
    assert wide == {(i, start): x for i, parts in placed.items() for start, x in parts.items()}
    for number, parts in sequences.items():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 64 or number == max(sequences))


def test_words_with_marks_behind_them_are_encoded_once(monkeypatch):
    words, marks = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"], ["", ".", "!!", ",***", "'", "?).", "$$$"]
    texts = [" ".join(w + m for w in words) for m in marks] + ["a<|endoftext|> b<|endoftext|>. c<|endoftext|"]
    tokens, seen = word_tokens.WordTokens(tokenizer().to_str()), []
    monkeypatch.setattr(tokens, "_encode_new", lambda new, encode=tokens._encode_new: seen.extend(new) or encode(new))
    ids, ends = tokens.encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [library_ids(t) for t in texts]
    assert len(seen) < len(words) + len(marks) + 5


def test_pieces_equal_the_library_and_decode_back(spark, texts):
    library = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    encoded = pieces.encode_pieces(table(spark, texts))
    assert {r["id"]: r["ids"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r["id"]: r["text"] for r in pieces.decode_pieces(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_of_many_texts_are_written_at_once():
    """The second text ends within a character, made up for this test."""
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        search = pieces.piece_search(f.read())
    ids, starts = search.encode(pa.array(["one two", "a \U0001F9FF", None, "end"]))
    assert starts[3] == starts[2] and search.decode(ids, starts).to_pylist() == ["one two", "a \U0001F9FF", "", "end"]
    cut = np.delete(ids, starts[2] - 1)
    starts = np.where(np.arange(5) >= 2, starts - 1, starts)
    assert search.decode(cut, starts).to_pylist() == ["one two", "a \uFFFD", "", "end"]


def test_shards_are_even_and_gapless(spark, texts):
    rows = shards.shuffle_into_shards(table(spark, texts), 7, rows_per_block=5).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots = {}
    for r in rows:
        slots.setdefault(r["_shard"], []).append(r["_slot"])
        assert zlib.crc32((r["text"] or "").encode()) == zlib.crc32((texts[r["doc_id"]] or "").encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_communication_matrix_follows_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    draws = [shards.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    matrix = np.array(shards.communication_matrix([5, 0, 90], [32, 32, 31], 1))
    assert matrix.sum(axis=0).tolist() == [32, 32, 31] and matrix.sum(axis=1).tolist() == [5, 0, 90]


def test_toxicity_and_quality_on_held_out_texts(spark, texts):
    """The insult and the junk are made up for this test."""
    rng = random.Random(8)
    words = "the of and to in is that for it as was with be by on not he his but at".split()
    rows, marks = [], []
    for i in range(600):
        body = rng.choices(words, k=40)
        bad, junk = i % 5 == 0, i % 7 == 3
        if bad:
            body[rng.randrange(40)] = "blorgface"
        rows.append(" ".join(w.upper() + "!!" if junk else w for w in body))
        marks.append((i, int(not junk), int(bad)))
    docs = table(spark, rows + ODD)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    scores = {r["id"]: r["score"] for r in toxicity.score_toxicity(docs, labels.filter("doc_id % 3 != 0")).collect()}
    assert len(scores) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == bool(t) for i, _, t in marks if i % 3 == 0]) > 0.95
    judged = {r["id"]: r["accepted"] for r in quality.judge_quality(docs, labels.filter("doc_id % 3 != 0")).collect()}
    assert np.mean([judged[i] == bool(q) for i, q, _ in marks if i % 3 == 0]) > 0.95


def test_empty_tables(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (exact_dedup.duplicate_groups(docs), exact_dedup.drop_duplicates(docs), near_dedup.near_duplicates(docs),
                   packing.pack(docs), pieces.encode_pieces(docs), token_counts.prefix_counts(docs), shards.shuffle_into_shards(docs, 3),
                   toxicity.score_toxicity(docs, labels), quality.judge_quality(docs, labels)):
        assert result.count() == 0


def test_quality_knows_the_words_of_trusted_text(spark):
    """Both the trusted texts and the junk are made up, of lower-case words only."""
    rng = random.Random(4)
    words, junk = (["".join(rng.choices(letters, k=6)) for _ in range(80)] for letters in ("abcdefgh", "stuvwxyz"))
    rows = [" ".join(rng.choices(junk if i % 6 == 1 else words, k=40)) for i in range(600)]
    labels = spark.createDataFrame([(i, 1) for i in range(600) if i % 6 != 1 and i % 3], "doc_id long, quality int")
    judged = {r["id"]: r["accepted"] for r in quality.judge_quality(table(spark, rows), labels).collect()}
    assert np.mean([judged[i] == (i % 6 != 1) for i in range(600)]) > 0.95


def test_quality_probabilities_sum_to_one_in_any_number_of_shards(spark):
    """After any two words, the words of the model and their shapes share the whole probability."""
    rng = random.Random(6)
    words = ["ab", "cd", "ef", "gh", "ij"]
    model = quality.train(table(spark, [" ".join(rng.choices(words, k=9)) for _ in range(60)]))
    starts = ["", "ab", "ab cd", "gh gh"]
    texts = [(f"{s}|{w}", f"{s} {w}".strip(), "en") for s in starts for w in ["", *words]]
    docs = spark.createDataFrame(texts, "id string, text string, lang string")
    found = []
    for size in (quality.SHARD_TRIGRAMS, 20):
        p = {r["id"]: r["perplexity"] ** -max(1, len(r["id"].replace("|", " ").split()))
             for r in quality.perplexities(docs, model, size).collect()}
        found.append(p)
        for s in starts:
            assert sum(p[f"{s}|{w}"] for w in words) / p[f"{s}|"] == pytest.approx(1, abs=1e-4)
    assert found[0] == pytest.approx(found[1])


def test_a_word_named_like_a_language_is_a_word_of_its_own():
    words = quality._words(pa.RecordBatch.from_pydict({"text": ["en", "es"], "lang": ["es", "en"]}))
    assert len(set(words.hashes.tolist())) == 2


def test_a_packed_table_of_one_row_is_unpacked():
    """A middle word can occur once in a group; its table still has to be worked on."""
    for rows in (1, 3):
        columns = [np.arange(rows, dtype=np.int32) * k + 7 for k in (2, 5, 0, 3)]
        assert quality._unpacked(quality._packed(*columns), 4, rows).tolist() == [c.tolist() for c in columns]


def test_frequent_trigrams_stay_where_they_are_and_keep_their_probabilities(spark):
    rng = random.Random(9)
    words = ["ab", "cd", "ef", "gh", "ij"]
    docs = table(spark, [" ".join(rng.choices(words, k=30)) for _ in range(40)]).withColumnRenamed("doc_id", "id")
    model = quality.train(docs)
    slots = model.frequent.b >= 0
    held, logs = model.frequent.find(*(x[slots] for x in model.frequent[:3]))
    assert held.all() and len(logs) > 60 and (logs < 0).all()
    none = quality.Frequent.of(*(np.zeros(0, np.int32) for _ in range(4)), np.zeros(0))
    found = [{r["id"]: r["perplexity"] for r in quality.perplexities(docs, m).collect()} for m in (model, model._replace(frequent=none))]
    assert len(found[0]) == 40 and found[0] == pytest.approx(found[1])


def test_what_every_task_knows_of_frequent_trigrams_is_small():
    """Each executor keeps a copy on disk and each of its processes one in memory."""
    a, b, c = np.random.default_rng(3).integers(0, 1 << 20, (3, 1 << 14)).astype(np.int32)
    known = quality.Frequent.of(a, b, c, np.arange(len(a)), -np.arange(1.0, len(a) + 1))
    held, logs = known.find(a, b, c)
    assert held.mean() > 0.8 and (logs == -1.0 - np.flatnonzero(held)).all() and not known.find(a, b, c + 1)[0].any()
    assert sum(column.nbytes for column in known) <= 40 * len(a)


def test_quality_sends_the_vocabulary_to_the_tasks_once(spark, monkeypatch):
    sent = []
    context = type(spark.sparkContext)
    monkeypatch.setattr(context, "broadcast", lambda self, value, send=context.broadcast: sent.append(value) or send(self, value))
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    assert quality.judge_quality(table(spark, ["ab cd ef"] * 30), labels).count() == 30

    def holds(value):
        return isinstance(value, quality.Vocabulary) or type(value) is tuple and any(map(holds, value))
    assert sum(map(holds, sent)) == 1


def test_steps_within_middle_words_are_never_negative():
    """Negative steps would fill the upper bytes of a packed column."""
    middle, text = np.array([3, 3, 3, 7, 9, 9]), np.array([4, 4, 8, 1, 0, 5])
    steps = quality._steps(middle, text)
    assert steps.tolist() == [4, 0, 4, 1, 0, 5] and quality._risen(middle, steps).tolist() == text.tolist()


def test_written_tables_hand_packed_rows_to_python_in_small_batches(spark):
    """A thousand long rows at once would take many times the memory of a task's own tables."""
    def largest(batches):
        yield pa.RecordBatch.from_pydict({"size": [max(b.nbytes for b in batches)]})

    long = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert tables.stored(long.mapInArrow(largest, "size long"), "made-up").first()["size"] < 10 << 20


def test_written_tables_leave_no_shuffle_files(spark):
    kept = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before = kept.size()
    df = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert tables.stored(df, "made-up").count() == 7
    assert kept.size() <= before + 1  # that of the last count


def test_quality_reads_each_text_once_however_many_shards_the_model_has(spark):
    words = ["ab", "cd", "ef", "gh", "ij"]
    docs = table(spark, [" ".join(words[i % 5:] + words[:i % 3]) for i in range(60)]).withColumnRenamed("doc_id", "id")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    model = quality.train(docs)
    assert quality.perplexities(docs.mapInArrow(counted, docs.schema), model, 5).count() == read.value == 60


def test_quality_keeps_no_second_copy_of_texts(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(quality, "stored", lambda df, name, write=quality.stored: kept.append(df.columns) or write(df, name))
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    assert quality.judge_quality(table(spark, ["ab cd ef"] * 30), labels).count() == 30
    assert kept and not any("text" in columns for columns in kept)
