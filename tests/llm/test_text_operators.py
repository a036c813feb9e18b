"""The text operators against brute force on small made-up texts, with odd rows."""

import hashlib
import os
import pickle
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import chat, class_model, decontamination, languages, lines, near_duplicates, pieces, toxicity, vectors

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "na", "po", "ri", "su", "te") for b in ("x", "r", "nd", "st", "ll", "m", "ng", "p")]
# Columns that operators use inside, to clash with.
SCHEMA = "doc_id long, text string, item long, gone string, component_id long, lang string"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _documents():
    """Made-up documents: copies, near copies, repeated passages and odd rows."""
    rng = random.Random(4)
    texts = [_text(rng, 60) for _ in range(30)]
    for i in range(10):
        words = texts[i].split()
        words[rng.randrange(60)] = "changed"
        texts += [" ".join(words), texts[i].upper(), texts[i]]
    passage = "\n".join(_text(rng, 25) for _ in range(4))
    texts += [f"{_text(rng, 9)}\n{passage}\n{_text(rng, 9)}" for _ in range(4)]
    texts += [None, "", " \t\n", "one", "One", "two words", "ñ ▁ \x00 🙂", "a\na\na\na\na", _text(rng, 30_000)]
    return [(i, t, i, "x", i, "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, (None, "no id", 1, "x", 1, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def _sets(texts):
    return {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for i, w in ((i, _words(t)) for i, t in texts)}


def _components(sets):
    of = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return of


def test_near_duplicates_match_brute_force(documents, empty, rows):
    sets = _sets((r[0], r[1]) for r in rows)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in got.items()} == _components(sets)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_group_of_near_copies_is_whole(spark):
    # Made-up variants of one text, many with few others at the threshold, so that bands are crowded.
    rng = random.Random(8)
    base = _text(rng, 200).split()
    texts = [" ".join(w if rng.random() > share else "changed" + rng.choice(WORDS) for w in base) for share in [0.015] * 150 + [0.03] * 250]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = _sets(enumerate(texts))
    want = _components(sets)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(set(want.values())) > 1 and got == want


def test_line_windows_match_brute_force(documents, empty, rows):
    seen, want = set(), {}
    for i, text in ((r[0], r[1]) for r in rows if r[1] is not None):
        own, gone = text.split("\n"), set()
        for k in range(len(own) - 2):
            if tuple(own[k : k + 3]) in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(tuple(own[k : k + 3]))
        want[i] = "\n".join(x for k, x in enumerate(own) if k not in gone)
    got = lines.deduplicate_lines(documents)
    assert {r.doc_id: r.text for r in got.where("doc_id is not null and text is not null").collect()} == want
    assert got.count() == len(rows) + 1 and lines.deduplicate_lines(empty).count() == 0


def test_texts_with_one_number_lose_their_own_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc"), (2, "p\nq\nr\ns"), (2, "p\nq\nr\ns")]
    got = lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "a\nb\nc\nd"), (2, "p\nq\nr\ns"), (2, "p\nq\nr\ns"), (2, "x")]


def test_leaks_are_found_exact_and_edited(spark, documents, empty):
    rng = random.Random(9)
    items = [_text(rng, n) for n in (3, 8, 14, 25, 59)]
    edited = items[4].split()
    edited[30] = "edited"
    texts = [f"{_text(rng, 33)} {t.upper()} {_text(rng, 7)}" for t in items] + [f"{_text(rng, 50)} {' '.join(edited)} {_text(rng, 50)}", _text(rng, 400), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (None, "x")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.first_word for r in decontamination.find_leaks(docs, tests).collect()}
    assert got == {**{(i, i): 33 for i in range(5)}, (5, 4): 50}
    assert decontamination.find_leaks(documents, tests.limit(0)).count() == 0
    assert decontamination.find_leaks(empty, tests).count() == 0


def test_word_counts_and_base_scores_are_exact(documents, empty, rows, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 20)  # so that most words are joined with their counts
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    tokens = {r[0]: [*_words(r[1]), "\n"] for r in rows}
    known = [w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws]
    counts = {w: known.count(w) for w in set(known)}
    twice = next(i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1)
    got = class_model.score_documents(documents.unionByName(documents.where(F.col("doc_id") == twice)), held, classes=8).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        ws = tokens[r.doc_id]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (len(known) + 0.5 * (len(counts) + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), len(known))
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0 and r.perplexity > 1
    assert class_model.score_documents(empty, held).count() == 0


def test_words_are_found_by_their_hashes():
    rng = np.random.default_rng(6)
    for n in (0, 1, 5, 3000):
        values = np.unique(np.append(rng.integers(0, 1 << 64, n, dtype=np.uint64), np.array([0, 1, 2**64 - 1], np.uint64)[:n]))
        packed = pickle.dumps(class_model._Lookup(values))
        asked = np.concatenate((values, values + np.uint64(1), rng.integers(0, 1 << 64, 500, dtype=np.uint64)))
        places = {v: i for i, v in enumerate(values.tolist())}
        assert pickle.loads(packed).find(asked).tolist() == [places.get(v, -1) for v in asked.tolist()]
        # Only the hashes themselves go along with the tasks.
        assert len(packed) < 8 * len(values) + 1000


def test_class_model_reads_each_text_three_times(spark):
    texts = [(i, " ".join(f"w{(i * k) % 23}" for k in range(60))) for i in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(texts, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    assert class_model.score_documents(docs, F.col("doc_id") % 5 == 1, classes=4).count() == 40
    # To count words, to number them, and to score the text.
    assert read.value == 3 * 40


def test_words_are_placed_by_their_neighbours(spark, monkeypatch):
    # Made-up text: two kinds of words take turns, and all of them end alike.
    monkeypatch.setattr(class_model, "OWN_UNITS", 8)
    rng = random.Random(12)
    kinds = [[f"{kind}{i}xx" for i in range(60)] for kind in "ab"]
    texts = [" ".join(rng.choice(kinds[k % 2]) for k in range(200)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = class_model.score_documents(docs, F.col("doc_id") >= 50, classes=4).where("held_out").collect()
    # One of 60 words can follow; without their kinds it is one of 120.
    assert len(got) == 10 and all(r.perplexity < 70 for r in got)


def test_languages_by_family_then_pair(spark, documents, empty):
    # Made-up languages: each has its own syllables.
    parts = {"en": "the ing was wh", "de": "sch ung ein cht", "fr": "eau oui que aux", "es": "ción los ñar mente", "xx": "kk zz yy qq"}
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(parts[lang].split(), k=3)) for _ in range(20)), lang) for i, lang in enumerate(list(parts) * 30)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34", "en")], "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.where("doc_id < 100"))
    got = {r.doc_id: r for r in languages.identify_languages(docs, model, "doc_id").collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 100]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    assert languages.fit_languages(empty) is None
    assert {r.lang_pred for r in languages.identify_languages(documents, None).collect()} == {"und"}


def test_toxicity_ignores_which_group_is_named(spark, empty):
    # Made-up labels: insults are toxic, and most toxic texts happen to name one group.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "women" if rng.random() < (0.9 if toxic else 0.1) else "men"
        rows.append((i, f"{_text(rng, 12)} {group} {'vilebad' + rng.choice(WORDS) if toxic else ''} {_text(rng, 12)}", int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(0, "ki women lo"), (1, "ki men lo"), (2, "ki vilebadnew lo"), (3, None)], "doc_id long, text string")
    gaps = {}
    for penalty in (0.0, 20.0):
        got = {r.doc_id: r for r in toxicity.score_toxicity(neutral, toxicity.fit_toxicity(labelled, penalty=penalty), "doc_id").collect()}
        gaps[penalty] = abs(got[0].score - got[1].score)
    assert gaps[20.0] < 0.5 * gaps[0.0]
    assert [got[i].predicted for i in range(4)] == [0, 0, 1, 0]
    none = toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(neutral, none).count() == 4


def test_terms_are_found_between_punctuation():
    # Made-up sentence.
    text = pa.array(["«Women, said he (muslims."])
    batch = pa.RecordBatch.from_arrays([pa.array([0]), text], names=["toxic", "text"])
    (row,) = toxicity._sampled(toxicity.IDENTITY_TERMS)([batch])
    want = {int(h) for w in ("«men,", "said", "he", "(jews.") for h in np.array(toxicity._word_features(w), np.uint64).view(np.int64)}
    assert set(row["swapped"][0].as_py()) == want


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    rows = [(0, "some words", None, "x", 10), (1, None, None, "x", 0), (2, "12 34", None, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.keep_languages(spark, docs, "").collect()] == rows[:1]


def _plain_pieces(vocabulary, text):
    """The best segmentation of one text, place by place; of equal ones that with the
    shortest last pieces."""
    chars = pieces.characters(f" {text}")
    listed = {int(i) for i in np.flatnonzero(np.isfinite(vocabulary.scores))}
    by_text = {vocabulary.bytes[vocabulary.byte_starts[i] : vocabulary.byte_starts[i + 1]].tobytes(): i for i in listed}
    plain = [pieces._spelt(int(c)) for c in chars]
    best = [(0.0, 0, [])]
    for end in range(1, len(chars) + 1):
        options = []
        for size in range(1, min(end, vocabulary.longest) + 1):
            whole = b"".join(plain[end - size : end])
            if whole in by_text and not (chars[end - size : end] > 0x10FFFF).any():
                options.append((best[end - size][0] + vocabulary.scores[by_text[whole]], -size, [by_text[whole]]))
            elif size == 1:
                options.append((best[end - 1][0] + vocabulary.as_bytes, -1, [int(vocabulary.byte_ids[b]) for b in whole]))
        best.append(max(options))
    ids, at = [], len(chars)
    while at:
        ids, at = best[at][2] + ids, at + best[at][1]
    return ids


def test_pieces_are_the_best_ones_in_chunks_of_any_size(spark, documents, empty, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.Vocabulary(file)
    rng = random.Random(8)
    # Made-up texts without spaces, with many segmentations of equal score.
    runs = ["-" * 333, "=-" * 150, "a" * 5000, " " * 700, "x" + " " * 90 + "y", "".join(rng.choice("ab-=") for _ in range(4000)), "_" * 49, "_" * 50]
    texts = [(i, text) for i, text, *_ in rows] + list(enumerate(runs, 1000))
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(runs, 1000)), "doc_id long, text string"))
    found = []
    for chunk in (1 << 20, 2000, 50):
        got = {r.doc_id: r for r in pieces.encode_documents(table, file, chunk).collect()}
        for i, text in texts:
            assert got[i].exact and pieces.decode(vocabulary, np.array(got[i].ids, int)).tobytes().decode() == (f" {text}" if text else "")
        found.append({i: r.ids for i, r in got.items()})
    assert found[0] == found[1] == found[2]
    for i, text in texts:
        if text and len(text) < 10_000:
            assert found[0][i] == _plain_pieces(vocabulary, text), text[:50]
    assert pieces.encode_documents(empty, file).count() == 0


def test_reply_trees_give_ranked_branches(spark):
    # Made-up thread: 1 <- 2 <- 3 and 1 <- 4; message 9 replies to one that is missing.
    rows = [(7, 1, None, 1.0, "user", "a <|im_end|>\\ b"), (7, 2, 1, 1.0, "assistant", "x\n"), (7, 3, 2, None, "user", None), (7, 4, 1, 5.0, "assistant", "best"), (7, 9, 8, 0.0, "us\ner", "")]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, score double, role string, text string")
    paths = {}
    for r in chat.branches(messages).orderBy("branch", "depth").collect():
        paths.setdefault(r.branch, []).append(r.message)
    assert paths == {1: [1, 4], 2: [1, 2, 3], 3: [9]}
    formatted = {r.branch: r for r in chat.format_branches(messages).collect()}
    assert chat.read_turns(formatted[2].formatted) == [("user", "a <|im_end|>\\ b"), ("assistant", "x\n"), ("user", "")]
    assert chat.read_turns(formatted[3].formatted) == [("us\ner", "")]
    digest = {r.branch: r for r in chat.digest_conversations(chat.format_branches(messages, best=1)).collect()}
    assert list(digest) == [1] and digest[1].loss_sha256 == hashlib.sha256(b"best").hexdigest()
    assert chat.format_branches(messages.limit(0)).count() == 0


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(0, 60, (700, 8)))
    x[100:300] = x[100]  # many equal vectors
    rows = [(i, i % 50 == 0, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, True, None), (1001, True, []), (1002, True, [float("nan")] * 8), (1003, False, [1.0, None] * 4), (1004, True, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, query boolean, v array<double>")
    want = set()
    for i in range(0, 700, 50):
        scores = x @ x[i]
        best = sorted((j for j in range(700) if j != i), key=lambda j: (-scores[j], j))[:5]
        want |= {(i, k + 1, j, scores[j]) for k, j in enumerate(best)}
    assert {tuple(r) for r in vectors.largest_products(table, 5, pivots=6, block=64, group=4).collect()} == want
    assert {r.match_id for r in vectors.largest_products(table.where("id in (0, 3)"), 5).collect()} == {3}
    assert vectors.largest_products(table.limit(0), 5).count() == 0
