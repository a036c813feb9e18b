"""A class-based bigram model (Brown et al.) that scores every document.

A word's probability is that of its class after the class of the word before,
times that of the word within its class.  Classes come from exchange
clustering: units move between classes as long as the likelihood of the
training text grows.  At first the most frequent words are units of their own and
all others move together with the words of the same ending.  Then every word that
is not too rare moves by itself, by the classes of its own neighbours, in rounds
over the whole text.  Rare words keep the class of their ending.

The training texts are read twice, to count words and to number them.  All clustering
works on these numbers, five bytes for each token.

Word counts are exact and cover the whole vocabulary.  The counts of frequent
words go along with the tasks, so that only rare words, none of which can be a
hot key, are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles as sh
from blotter.workspace import finished_shuffles_removed, work_root

CLASSES = 64
#: Words that are clustered one by one, and groups of word endings.
OWN_UNITS, ENDINGS = 255, 256
#: Words that occur less often have too few neighbours to be placed by them.
PLACED = 5
#: Rounds in which words move by themselves, at most.
ROUNDS = 3
#: Words whose counts go along with each task, at most (16 bytes each).
FREQUENT = 1 << 18
#: The hash of the token that ends each text.
END = np.uint64(0x5EED)


class _Tokens(NamedTuple):
    """The words of a run of texts with one end after each text."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def _tokens(run: sh.Words) -> _Tokens:
    n = len(run.hashes) + len(run.bounds) - 1
    bounds = run.bounds + np.arange(len(run.bounds))
    is_word = np.ones(n, bool)
    is_word[bounds[1:] - 1] = False
    hashes, endings = np.full(n, END), np.zeros(n, np.int64)
    hashes[is_word] = run.hashes
    last = run.data[run.ends - 1].astype(np.int64)
    before = run.data[np.maximum(run.ends - 2, run.starts)].astype(np.int64)
    endings[is_word] = (last * 31 + before * 7) % ENDINGS
    return _Tokens(hashes, endings, bounds)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of a partition, their endings and counts."""
    def merged(parts):
        words, endings, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(words, kind="stable")
        words, counts = words[order], counts[order]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        return words[first], endings[order][first], np.add.reduceat(counts, first)

    def out(part):
        return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1].astype(np.int32)), pa.array(part[2])], names=["word", "ending", "n"])

    parts = []
    for batch in batches:
        for run in sh.batch_words(batch["text"]):
            t = _tokens(run)
            parts.append((t.hashes, t.endings, np.ones(len(t.hashes), np.int64)))
            if sum(len(p[0]) for p in parts) > 1 << 21:
                parts = [merged(parts)]
                if len(parts[0][0]) > 1 << 20:
                    yield out(parts.pop())
    if parts:
        yield out(merged(parts))


class _Lookup:
    """Positions of 64-bit hashes in a sorted list.

    Hashes are spread evenly, so the leading bits of one tell nearly where it is,
    however long the list.  The table of these places is made anew in each task."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        bits = (2 * len(values) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(values, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def __reduce__(self) -> tuple:
        return _Lookup, (self.values,)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Each value's position, or -1."""
        out = np.full(len(x), -1)
        left, at = np.arange(len(x)), self.starts[(x >> self.shift).astype(np.int64)]
        while len(self.values) and len(left):
            value, wanted = self.values.take(at, mode="clip"), x[left]
            hit = value == wanted
            out[left[hit]] = at[hit]
            further = np.flatnonzero((value < wanted) & (at < len(self.values)))
            left, at = left[further], at[further] + 1
        return out


def _before(units: np.ndarray) -> np.ndarray:
    """The unit before each; before a text's first stands an end."""
    return np.append(0, units[:-1])


class _Classes:
    """The class of every token: 0 for an end, a placed word's own, else that of
    the ending.  It goes along with each task, with 10 bytes for a placed word."""

    def __init__(self, placed: _Lookup, of_word: np.ndarray, of_ending: np.ndarray) -> None:
        self.placed, self.of_word, self.of_ending = placed, of_word.astype(np.uint16), of_ending

    def find(self, tokens: _Tokens) -> np.ndarray:
        classes, found = self.of_ending[tokens.endings], self.placed.find(tokens.hashes)
        classes[found >= 0] = self.of_word[found[found >= 0]]
        classes[tokens.bounds[1:] - 1] = 0
        return classes

    def by_number(self) -> np.ndarray:
        """The class of each number that `_numbered` gives."""
        return np.concatenate(([0], self.of_ending, self.of_word)).astype(np.uint16)


def _numbered(placed: _Lookup):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's tokens as numbers: 0 for an end, then the endings, for words
        that aren't placed, then the placed words; and every token's ending."""
        for batch in batches:
            for run in sh.batch_words(batch["text"]):
                tokens = _tokens(run)
                found = placed.find(tokens.hashes)
                numbers = np.where(found >= 0, found + ENDINGS, tokens.endings) + 1
                numbers[tokens.bounds[1:] - 1] = 0
                columns = [pa.Array.from_buffers(pa.binary(), len(tokens.bounds) - 1, [None, pa.py_buffer((tokens.bounds * x.itemsize).astype(np.int32)), pa.py_buffer(x)]) for x in (numbers.astype(np.uint32), tokens.endings.astype(np.uint8))]
                yield pa.RecordBatch.from_arrays(columns, names=["numbers", "endings"])

    return number


def _stored(batches: Iterator[pa.RecordBatch], name: str, kind: type) -> Iterator[np.ndarray]:
    """A column of `_numbered`, for up to 500 texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield np.frombuffer(b"".join(batch[name].slice(at, 500).to_pylist()), kind)


def _packed(keys: np.ndarray, counts: np.ndarray, n: int) -> pa.RecordBatch:
    """Sorted keys (word and slot of `n`) and their counts as one row per word."""
    word, slot = keys // n, (keys % n).astype(np.uint16)
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    ends = np.append(first, len(word)).astype(np.int32)
    columns = [pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends * x.itemsize), pa.py_buffer(x)]) for x in (slot, counts.astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array(word[first]), *columns], names=["word", "slots", "counts"])


def _neighbours(of_number: np.ndarray, fixed: np.ndarray, n: int):
    free = np.append(np.zeros(1 + ENDINGS, bool), ~fixed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each placed word that isn't `fixed` stands after (slots 0 to
        n - 1) and before (n to 2 n - 1) each class."""
        def tallied() -> pa.RecordBatch:
            every = np.sort(np.concatenate(keys))
            first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
            return _packed(every[first], np.diff(np.append(first, len(every))), 2 * n)

        keys = []
        for numbers in _stored(batches, "numbers", np.uint32):
            own = of_number[numbers]
            at = np.flatnonzero(free[numbers])
            word = numbers[at].astype(np.int64) - 1 - ENDINGS
            keys += [word * 2 * n + _before(own)[at], (word * 2 + 1) * n + own[at + 1]]
            if sum(map(len, keys)) > 1 << 22:
                yield tallied()
                keys = []
        if keys:
            yield tallied()

    return count


def _moves(joint: np.ndarray):
    """The class under which each word's neighbours are likeliest; the rows of a
    word come one after another."""
    n = len(joint)
    log, left, right = np.log(joint + 0.5), np.log(joint.sum(axis=1) + 0.5 * n), np.log(joint.sum(axis=0) + 0.5 * n)
    gains = np.concatenate((log, log.T)) - (left + right) / 2

    def best(words: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        likeliest = 1 + (seen @ gains[:, 1:]).argmax(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(likeliest.astype(np.int32))], names=["word", "class"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = np.zeros(0, np.int64), np.zeros((0, 2 * n))
        for batch in batches:
            slots, counts = (np.frombuffer(b"".join(batch[name].to_pylist()), kind) for name, kind in (("slots", np.uint16), ("counts", np.uint32)))
            lengths = pc.binary_length(batch["slots"]).to_numpy() // 2
            new, row = np.unique(batch["word"].to_numpy(), return_inverse=True)
            total = np.bincount(np.repeat(row, lengths) * 2 * n + slots, counts, minlength=len(new) * 2 * n).reshape(-1, 2 * n)
            # The last word so far may go on in the next batch.
            if len(words) and len(new) and words[0] == new[0]:
                total[0] += seen[0]
            elif len(words):
                new, total = np.append(words, new), np.concatenate((seen, total))
            yield best(new[:-1], total[:-1])
            words, seen = new[-1:], total[-1:]
        yield best(words, seen)

    return choose


def _likelihood(joint: np.ndarray) -> float:
    """The log likelihood of the text, but for what doesn't depend on classes."""
    return _nlogn(joint).sum() - _nlogn(joint.sum(axis=0)).sum() - _nlogn(joint.sum(axis=1)).sum()


def place_words(numbered: DataFrame, classes: _Classes, fixed: np.ndarray, joint: np.ndarray, rounds: int) -> tuple[_Classes, np.ndarray]:
    """The classes after each placed word that isn't `fixed` has moved to where
    its neighbours are likeliest, and the counts of neighbouring classes.  Rounds
    end when the text gets no likelier."""
    n = len(joint)
    for _ in range(rounds):
        counted = numbered.select("numbers").mapInArrow(_neighbours(classes.by_number(), fixed, n), "word bigint, slots binary, counts binary")
        moved = counted.repartition("word").sortWithinPartitions("word").mapInArrow(_moves(joint), "word bigint, class int").toArrow()
        of_word = classes.of_word.copy()
        of_word[moved["word"].to_numpy()] = moved["class"].to_numpy()
        new = _Classes(classes.placed, of_word, classes.of_ending)
        counts = _pair_counts(numbered, new.by_number(), n)
        if _likelihood(counts) <= _likelihood(joint):
            break
        classes, joint = new, counts
    return classes, joint


def _pair_counts(numbered: DataFrame, of_number: np.ndarray, size: int, of_ending: np.ndarray | None = None) -> np.ndarray:
    """How often each of `size` units stands before each.  Numbers whose unit is -1
    have that of the token's ending."""
    pairs = np.zeros(size * size, np.int64)
    used = numbered.select("numbers") if of_ending is None else numbered
    for r in used.mapInArrow(_pairs(of_number, size, of_ending), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_batches():
        pairs[r["pair"].to_numpy()] = r["n"].to_numpy()
    return pairs.reshape(size, size)


def _pairs(of_number: np.ndarray, size: int, of_ending: np.ndarray | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            endings = _stored([batch], "endings", np.uint8) if of_ending is not None else None
            for numbers in _stored([batch], "numbers", np.uint32):
                units = of_number[numbers].astype(np.int64)
                if endings is not None:
                    units = np.where(units < 0, of_ending[next(endings)], units)
                total += np.bincount(_before(units) * size + units, minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    return count


def _nlogn(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Each unit's class, from the counts of neighbouring units.

    Unit 0, the end of a text, keeps class 0 to itself.  Each other unit in
    turn moves to the class that makes the text likeliest, until none moves.
    """
    n = len(pairs)
    of = np.zeros(n, int)
    of[1 + np.argsort(-pairs.sum(axis=1)[1:], kind="stable")] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes, dtype=np.int64)[of]
    joint = member.T @ pairs @ member
    for _ in range(rounds):
        moved = False
        for u in range(1, n):
            after, before, twice = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            old = of[u]
            after[old] -= twice
            before[old] -= twice
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= twice
            grown = _nlogn(joint + after) - _nlogn(joint)
            grown_up = _nlogn(joint + before[:, None]) - _nlogn(joint)
            same = np.diagonal(joint)
            gain = grown.sum(axis=1) - np.diagonal(grown) + grown_up.sum(axis=0) - np.diagonal(grown_up) + _nlogn(same + after + before + twice) - _nlogn(same)
            left, right = joint.sum(axis=1), joint.sum(axis=0)
            gain -= _nlogn(left + after.sum() + before + twice) - _nlogn(left) + _nlogn(right + before.sum() + after + twice) - _nlogn(right)
            gain[0] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += twice
            member[u, old] -= 1
            member[u, new] += 1
            of[u], moved = new, moved or new != old
        if not moved:
            break
    return of


def _scored(words: _Classes, frequent: _Lookup, counts: np.ndarray, follow: np.ndarray, within: np.ndarray):
    known_log = np.log10(counts + 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's tokens, without the counts of its rare words."""
        for batch in batches:
            for run in sh.batch_words(batch["text"]):
                tokens = _tokens(run)
                starts = tokens.bounds[:-1]
                classes = words.find(tokens)
                path = follow[_before(classes), classes] - within[classes]
                found = frequent.find(tokens.hashes)
                known = np.where(found >= 0, known_log[found], 0.0) if len(known_log) else np.zeros(len(found))
                rare = found < 0
                offsets = np.append(0, np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))).astype(np.int32)
                columns = [pa.array(np.diff(tokens.bounds)), pa.array(np.add.reduceat(~rare, starts, dtype=np.int64)), pa.array(np.add.reduceat(known, starts)), pa.array(np.add.reduceat(path, starts)),
                           pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens.hashes[rare].view(np.int64)))]
                kept = [batch[name].slice(run.first, len(starts)) for name in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays([*kept, *columns], names=["doc_id", "held_out", "n_tokens", "n_known", "known", "path", "rare"])

    return score


class _Model(NamedTuple):
    """What the training texts say: every word's count, those of the words that are
    `frequent` (`known`), and log probabilities of and within the classes."""

    counts: DataFrame
    train_tokens: int
    vocabulary: int
    enough: int
    frequent: _Lookup
    known: np.ndarray
    words: _Classes
    follow: np.ndarray
    within: np.ndarray


def _fitted(training: DataFrame, classes: int) -> _Model:
    counts = training.mapInArrow(_counted, "word bigint, ending int, n bigint").groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")).checkpoint()
    # How many words have which count, in steps of an eighth of a power of two,
    # gives the least count that at most FREQUENT (or OWN_UNITS) words reach.
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    train_tokens, vocabulary = sum(r.n for r in steps), sum(r.words for r in steps)

    enough, words = 1 << 62, 0
    for r in steps:
        words += r.words
        if words > FREQUENT:
            break
        enough = r.least
    table = counts.where(F.col("n") >= enough).select("word", "n").toArrow()
    hashes, ns = (table[name].to_numpy() for name in ("word", "n"))
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    frequent, known = _Lookup(hashes[order]), ns[order]
    top = np.lexsort((hashes, -ns))
    top = top[hashes[top] != END][:OWN_UNITS]
    own_order = top[np.argsort(hashes[top])]
    own = _Lookup(hashes[own_order])

    is_word = F.col("word") != int(END)
    table = counts.where(is_word & ((F.col("n") >= PLACED) | F.col("word").isin(own.values.view(np.int64).tolist()))).select("word", "ending").toArrow()
    hashes, endings = table["word"].to_numpy().view(np.uint64), table["ending"].to_numpy()
    order = np.argsort(hashes)
    placed, at = _Lookup(hashes[order]), own.find(hashes[order])
    numbered = training.mapInArrow(_numbered(placed), "numbers binary, endings binary").checkpoint()

    # Unit 0 is an end; then come the words with units of their own, then the endings.
    units = np.concatenate(([0], np.full(ENDINGS, -1), np.where(at >= 0, at + 1, -1)))
    pairs = _pair_counts(numbered, units, 1 + len(own.values) + ENDINGS, np.arange(ENDINGS) + 1 + len(own.values))
    of = exchange_classes(pairs, classes)
    member = np.eye(classes, dtype=np.int64)[of]
    of_ending = of[1 + len(own.values) :]
    start = _Classes(placed, np.where(at >= 0, of[at + 1], of_ending[endings[order]]), of_ending)
    words, joint = place_words(numbered, start, at >= 0, member.T @ pairs @ member, ROUNDS)
    follow = np.log10((joint + 0.5) / (joint.sum(axis=1, keepdims=True) + 0.5 * classes))

    # Distinct words of each class: the placed ones, and the others by ending.
    distinct = np.bincount(words.of_word, minlength=classes)
    for r in counts.where(is_word).groupBy("ending").agg(F.count("*").alias("words")).collect():
        distinct[of_ending[r.ending]] += r.words
    np.subtract.at(distinct, of_ending[endings], 1)
    distinct[0] = 1
    within = np.log10(joint.sum(axis=0) + 0.5 * (distinct + 1))
    return _Model(counts, train_tokens, vocabulary, enough, frequent, known, words, follow, within)


def score_documents(documents: DataFrame, held_out: Column, classes: int = CLASSES) -> DataFrame:
    """The log10 probability of every text under a model of the texts for which
    `held_out` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (by smoothed word
    frequencies alone), ``score`` (by the class model) and ``perplexity``.

    Words are runs of characters other than white space, with A-Z as a-z, and
    each text ends with one more token.  A null text counts as empty.  Rows
    without doc_id take no part; other columns are ignored.  Repeated rows count and
    are scored as often as they come.
    """
    work_root(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).where("doc_id is not null")
    training = texts.where(~F.col("held_out")).select("text")
    with finished_shuffles_removed(documents.sparkSession):
        m = _fitted(training, classes)
        summed = texts.mapInArrow(_scored(m.words, m.frequent, m.known, m.follow, m.within), "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, known double, path double, rare array<bigint>")
        # Rows have numbers of their own, since a doc_id may come twice.
        summed = summed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = summed.select("row", F.explode("rare").alias("word")).join(m.counts.where(F.col("n") < m.enough).select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 0.5)).alias("more"))
    unseen = F.size("rare") - F.coalesce("found", F.lit(0))
    logs = F.col("known") + F.coalesce("more", F.lit(0.0)) + unseen * float(np.log10(0.5))
    score = F.col("path") + logs
    return summed.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(m.train_tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(m.train_tokens + 0.5 * (m.vocabulary + 1)))).alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))
