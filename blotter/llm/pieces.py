"""SentencePiece encoding and decoding of texts of any length.

A text's encoding is its segmentation into vocabulary pieces with the highest
total score, found by dynamic programming in the max-plus algebra.  No piece
spans the start of a word, so words are encoded once and looked up after that.

A giant text is cut into chunks anywhere.  A chunk's transfer matrix holds the
best score from each state at its start to each state at its end, the state
being how many characters of the next chunk the last piece covers.  A scan combines
the matrices by levels, so that each chunk learns the scores with which the text
before it ends.  From these follows, for each state in which a chunk may be left,
the one in which it was entered; a second scan, from the end of the text, combines
these steps back and fixes the state at every boundary.  Then each chunk is encoded
by itself.

Scores are whole numbers, so their sums are exact in any order.  Of segmentations
with equal scores, the one with the shortest last piece is taken, then with the
shortest piece before it, and so on.  So a text has the same pieces however it is cut.

The vocabulary file lists its pieces by rank; a piece's score is the logarithm
of its expected share by Zipf's law.  Characters without a piece become bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles as sh
from blotter.workspace import work_root

#: Characters of a chunk; longer texts are cut.
CHUNK = 1 << 14
#: Longer words are encoded one by one.
LONG_WORD = 32
#: Distinct words whose pieces a task remembers.
REMEMBERED = 1 << 19
#: Bytes of short texts encoded together.
RUN = 1 << 22
#: Neighbouring chunks whose matrices one task combines.
FAN = 64
#: Steps of a score in one unit of the natural logarithm.
PRECISION = 1 << 16
SPACE = 0x2581

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Pieces by hash, with their scores and bytes."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        texts = [model.id_to_piece(i) for i in ids]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.longest = max(map(len, texts))
        # White space comes first in its word or in a run of its own.
        if any(f and b == "▁" and a != "▁" for t in texts for f, (a, b) in enumerate(zip(t, t[1:], strict=False), 1)):
            raise ValueError("the vocabulary has pieces across words")
        hashes = np.array([self.hashes(np.array([list(map(ord, t))], np.uint32).T, len(t))[0, 0] for t in texts], np.uint64)
        self._hashes, self._ids = np.append(hashes, np.uint64(0)), np.array([*ids, -1], np.int32)
        # A piece has a slot by its first bits or, if that is taken, by its last.
        self._slots = np.full((2, 1 << 20), len(ids), np.int32)
        first = (hashes >> np.uint64(44)).astype(np.int64)
        self._slots[0, first] = np.arange(len(ids))
        late = np.flatnonzero(self._slots[0, first] != np.arange(len(ids)))
        last = (hashes[late] & np.uint64(0xFFFFF)).astype(np.int64)
        self._slots[1, last] = late
        if len(np.unique(last)) < len(late):
            raise ValueError("the vocabulary is too large for its table")
        self._taken, self._slots = self._slots[0] < len(ids), self._slots.ravel()
        self.scores = np.full(model.get_piece_size(), -np.inf)
        self.scores[ids] = np.rint(-PRECISION * np.log(np.arange(len(ids)) + 2.7))
        #: A character written as bytes scores below any piece.
        self.as_bytes = float(np.rint(-4 * PRECISION * np.log(len(ids) + 2.7)))
        data = [b""] * model.get_piece_size()
        for i, t in zip(ids, texts, strict=True):
            data[i] = t.replace("▁", " ").encode()
        for b, i in enumerate(self.byte_ids):
            data[i] = bytes([b])
        self.bytes = np.frombuffer(b"".join(data), np.uint8)
        self.byte_starts = np.append(0, np.cumsum([len(d) for d in data]))

    @staticmethod
    def hashes(chars: np.ndarray, length: int, shorter: np.ndarray | None = None) -> np.ndarray:
        """The hash of the `length` characters from each row on, down the
        columns; `shorter` has those of one character less."""
        n = len(chars) - length + 1
        if shorter is None:
            out = np.zeros((n, chars.shape[1]), np.uint64)
            for k in range(length):
                out = (out + chars[k : k + n] + np.uint64(1)) * _BASE
            return out
        return (shorter[:n] + chars[length - 1 :] + np.uint64(1)) * _BASE

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The pieces with these hashes, or -1."""
        out = np.full(hashes.size, -1, np.int32)
        first = (hashes.ravel() >> np.uint64(44)).view(np.int64)
        some = np.flatnonzero(self._taken.take(first))
        own = hashes.ravel()[some]
        for slot in (first[some], (own & np.uint64(0xFFFFF)).view(np.int64) + (1 << 20)):
            piece = self._slots.take(slot)
            hit = self._hashes.take(piece) == own
            out[some[hit]] = self._ids.take(piece[hit])
        return out.reshape(hashes.shape)

    def lattice(self, chars: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, the piece and score of the characters from each row
        on; a character without a piece has the piece -1."""
        out, hashes = [], None
        for length in range(1, min(self.longest, len(chars)) + 1):
            hashes = self.hashes(chars, length, hashes if length > 1 else None)
            found = self.find(hashes)
            score = np.where(found >= 0, self.scores[found], self.as_bytes if length == 1 else -np.inf)
            out.append((found, score))
        return out


def _forward(lattice: list[tuple[np.ndarray, np.ndarray]], start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best scores at each place and the length of the piece that ends there.
    `start` has a score for each of the first places (rows) and each lane, reached
    by pieces from before; where one of them is the best, the length is 0."""
    n = len(lattice[0][0])
    best, back = np.full((n + 1, start.shape[1]), -np.inf), np.zeros((n + 1, start.shape[1]), np.int8)
    best[0] = start[0]
    used = [score.max(axis=1, initial=-np.inf) > -np.inf for _, score in lattice]
    for p in range(1, n + 1):
        for length in range(1, min(p, len(lattice)) + 1):
            if used[length - 1][p - length]:
                new = best[p - length] + lattice[length - 1][1][p - length]
                np.copyto(back[p], length, where=new > best[p])
                np.maximum(best[p], new, out=best[p])
        if p < len(start):
            np.copyto(back[p], 0, where=start[p] > best[p])
            np.maximum(best[p], start[p], out=best[p])
    return best, back


def _cuts(chars: np.ndarray, n: int, states: int) -> np.ndarray:
    """Starts of words in a chunk that no piece from before it reaches."""
    cuts = np.flatnonzero((chars[1:n] == SPACE) & (chars[: n - 1] != SPACE)) + 1 if n else np.zeros(0, int)
    return cuts[cuts >= states]


def transfer(vocabulary: Vocabulary, chars: np.ndarray, n: int) -> np.ndarray:
    """The max-plus matrix of a chunk of `n` characters, followed in `chars` by
    the first ones of the next chunk (up to the longest piece less one).  It is
    right up to a constant, which makes no difference to the best path."""
    states = vocabulary.longest
    cuts = _cuts(chars, n, states)
    start = np.full((states, states), -np.inf)
    start[range(states), range(states)] = 0

    def ends(best: np.ndarray, at: int) -> np.ndarray:
        out = np.full((states, best.shape[1]), -np.inf)
        rows = best[at : at + states]
        out[: len(rows)] = rows
        return out

    if not len(cuts):
        return ends(_crossing(vocabulary.lattice(chars[:, None]), start, n)[0], n).T
    # All paths meet at each cut, so the matrix is a sum of two vectors and the
    # score of the words between, which is the same for all.
    first, last = int(cuts[0]), int(cuts[-1])
    head = _forward(vocabulary.lattice(chars[:first, None]), start)[0][first]
    tail = _crossing(vocabulary.lattice(chars[last:, None]), np.zeros((1, 1)), n - last)[0]
    return head[:, None] + ends(tail, n - last)[:, 0][None]


def _crossing(lattice: list[tuple[np.ndarray, np.ndarray]], start: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As `_forward`, for pieces that start before place `n` only."""
    kept = []
    for found, score in lattice:
        score = score.copy()
        score[n:] = -np.inf
        kept.append((found, score))
    return _forward(kept, start)


def entered(vocabulary: Vocabulary, chars: np.ndarray, n: int, reached: np.ndarray) -> np.ndarray:
    """For each state in which the first `n` characters may be left, the one in which
    the best path entered them; `reached` has the text's best score up to each."""
    _, back = _crossing(vocabulary.lattice(chars[:, None]), reached[:, None], n)
    out = np.zeros(len(reached), np.int8)
    for state in range(min(len(out), len(chars) - n + 1)):
        at = n + state
        while back[at, 0]:
            at -= int(back[at, 0])
        out[state] = at if at < len(out) else 0  # no path leaves in this state
    return out


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product: the transfer matrix of two chunks in a row."""
    return (a[:, :, None] + b[None]).max(axis=1)


class Encoder:
    """Encodes runs of texts and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._words, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool, self._used = [], 0

    def _segmented(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words (a column each, padded with 0) and
        their number for each word."""
        v, n = self.vocabulary, words.shape[1]
        lengths = (words > 0).sum(axis=0)
        lattice = v.lattice(words)
        _, back = _forward(lattice, np.zeros((1, n)))
        found = np.concatenate([f for f, _ in lattice])
        first = np.append(0, np.cumsum([len(f) for f, _ in lattice]))
        at, lane, steps = lengths.copy(), np.arange(n), []
        while len(lane):
            size = back[at, lane].astype(np.int64)
            at = at - size
            piece = found[first[size - 1] + at, lane]
            steps.append((lane, at, piece))
            lane, at = lane[at > 0], at[at > 0]
        lane, at, piece = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.lexsort((at, lane))
        lane, at, piece = lane[order], at[order], piece[order]
        as_bytes = np.flatnonzero(piece < 0)
        if len(as_bytes):
            spelt = [v.byte_ids[list(_spelt(int(c)))] for c in words[at[as_bytes], lane[as_bytes]]]
            sizes = np.ones(len(piece), np.int64)
            sizes[as_bytes] = [len(s) for s in spelt]
            lane = np.repeat(lane, sizes)
            starts = np.cumsum(sizes) - sizes
            piece = np.repeat(piece, sizes)
            for i, s in zip(as_bytes, spelt, strict=True):
                piece[starts[i] : starts[i] + len(s)] = s
        return piece, np.bincount(lane, minlength=n)

    def _learn(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> None:
        order = np.argsort(sizes, kind="stable")
        starts, sizes, hashes = starts[order], sizes[order], hashes[order]
        known, first = [], 0
        while first < len(sizes):
            # Words of like length together, a long one by itself.
            size = -(-int(sizes[first]) // 4) * 4
            last = int(np.searchsorted(sizes, size, "right")) if size <= LONG_WORD else first + 1
            last = min(last, first + (1 << 16))
            row = np.arange(min(size, int(sizes[last - 1])))[:, None]
            columns = np.where(row < sizes[first:last], chars[np.minimum(starts[first:last] + row, len(chars) - 1)], np.uint32(0))
            pieces, counts = self._segmented(columns)
            known.append((self._used + np.cumsum(counts) - counts, counts))
            self._pool.append(pieces)
            self._used += len(pieces)
            first = last
        begin, counts = (np.concatenate(x) for x in zip(*known, strict=True))
        words = np.concatenate((self._words, hashes))
        order = np.argsort(words, kind="stable")
        self._words, self._starts, self._sizes = words[order], np.concatenate((self._starts, begin))[order], np.concatenate((self._sizes, counts))[order]
        self._pool = [np.concatenate(self._pool)]

    def encode(self, chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of texts (characters with spaces as SPACE; text i from
        bounds[i] on) and the bounds of each text's pieces."""
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        new = np.append(True, (chars[1:] == SPACE) & (chars[:-1] != SPACE))
        new[bounds[:-1][bounds[:-1] < len(chars)]] = True
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(chars)))
        hashes = _word_hashes(chars, starts, sizes)
        words, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._words) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self._words, words), max(len(self._words) - 1, 0))
        unknown = np.flatnonzero(self._words[at] != words) if len(self._words) else np.arange(len(words))
        if len(unknown):
            self._learn(chars, starts[where[unknown]], sizes[where[unknown]], words[unknown])
            at = np.searchsorted(self._words, words)
        begin, counts = self._starts[at][inverse], self._sizes[at][inverse]
        total = np.append(0, np.cumsum(counts))
        out = self._pool[0][np.repeat(begin - total[:-1], counts) + np.arange(total[-1])]
        return out, total[np.searchsorted(starts, bounds)]


def _spelt(char: int) -> bytes:
    return {0x110000: "▁".encode(), 0x110001: b"\0", SPACE: b" "}.get(char) or chr(char).encode()


def _word_hashes(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    values = sh.mix(chars.astype(np.uint64) + np.uint64(1))
    out = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), 1 << 16):
        first, last = starts[low], (starts[low + (1 << 16)] if low + (1 << 16) < len(starts) else len(chars))
        if last - first > sh.PIECE:  # long words among them
            for i in range(low, min(low + (1 << 16), len(starts))):
                own = values[starts[i] : starts[i] + sizes[i]]
                h = np.zeros(1, np.uint64)
                for a in range(0, len(own), sh.PIECE):
                    part = own[a : a + sh.PIECE]
                    h = sh.mix(h + (part * sh._UP[: len(part)]).sum())
                out[i] = h[0]
            continue
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values[first:last] * sh._UP[: last - first], out=sums[1:])
        a = starts[low : low + (1 << 16)] - first
        b = a + sizes[low : low + (1 << 16)]
        out[low : low + (1 << 16)] = sh.mix((sums[b] - sums[a]) * sh._DOWN[a])
    return out


def characters(text: str) -> np.ndarray:
    """Code points with spaces as SPACE; the mark SPACE itself and the null
    character, which pads words, stand apart."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    chars[chars == SPACE] = 0x110000
    chars[chars == 0] = 0x110001
    chars[chars == 32] = SPACE
    return chars


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of the pieces."""
    begin = vocabulary.byte_starts[ids]
    sizes = vocabulary.byte_starts[ids + 1] - begin
    ends = np.cumsum(sizes)
    return vocabulary.bytes[np.repeat(begin - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of neighbouring texts: the first one's index, the characters and
    bytes with a space before each text that isn't empty, and their bounds."""
    data, offsets = sh.texts(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN, "right")) - 1)
        own = offsets[first : last + 1] - offsets[first]
        full = np.diff(own) > 0
        begin = own + np.append(0, np.cumsum(full))
        spaced = np.full(int(begin[-1]), 32, np.uint8)
        filled = np.ones(len(spaced), bool)
        filled[begin[:-1][full]] = False
        spaced[filled] = data[offsets[first] : offsets[last]]
        lead = np.append(0, np.cumsum((spaced & 0xC0) != 0x80))
        yield first, characters(spaced.tobytes().decode()), lead[begin], spaced, begin
        first = last


def _encoded(vocabulary: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for first, chars, bounds, data, begin in _runs(batch["text"]):
                ids, ends = encoder.encode(chars, bounds)
                back = decode(vocabulary, ids)
                exact = np.full(len(bounds) - 1, np.array_equal(back, data))
                if not exact.all():
                    for i in range(len(exact)):
                        exact[i] = np.array_equal(decode(vocabulary, ids[ends[i] : ends[i + 1]]), data[begin[i] : begin[i + 1]])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(exact)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(exact)], names=["doc_id", "ids", "exact"])

    return encode


def _cut(size: int, longest: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks of each text, each with the characters a piece can reach into, and
        their `edges`: all that the matrix depends on.  The words between the first
        and the last place where all paths meet are left out."""
        for batch in batches:
            for row, doc_id, text in zip(*(batch[name] for name in ("row", "doc_id", "text")), strict=True):
                whole = " " + text.as_py()
                last = (len(whole) - 1) // size
                for part, at in enumerate(range(0, len(whole), size)):
                    chunk, n = whole[at : at + size + longest - 1], min(size, len(whole) - at)
                    cuts = _cuts(characters(chunk), n, longest)
                    first, final = (int(cuts[0]), int(cuts[-1])) if len(cuts) else (0, 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()]), pa.array([doc_id.as_py()], pa.int64()), *(pa.array([x], pa.int32()) for x in (part, last, n, n - final + first)), pa.array([chunk]), pa.array([chunk[:first] + chunk[final:]])],
                        names=["row", "doc_id", "part", "last", "n", "n_edges", "chunk", "edges"])

    return cut


def _matrices(vocabulary: Vocabulary):
    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's matrix, and the characters up to the first place where all
        paths meet (`whole`: there is none, and these are the chunk's)."""
        for batch in batches:
            found, heads = [], []
            for chunk, n in zip(batch["edges"].to_pylist(), batch["n_edges"].to_pylist(), strict=True):
                chars = characters(chunk)
                found.append(transfer(vocabulary, chars, n).tobytes())
                cuts = _cuts(chars, n, vocabulary.longest)
                heads.append((chunk[: cuts[0]], int(cuts[0]), False) if len(cuts) else (chunk, n, True))
            head, size, whole = zip(*heads, strict=True) if heads else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["part"], batch["last"], pa.array(found, pa.binary()), pa.array(head, pa.string()), pa.array(size, pa.int32()), pa.array(whole, pa.bool_())],
                names=["row", "place", "last", "element", "head", "n", "whole"])

    return matrices


def _entries(vocabulary: Vocabulary):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's step back, numbered from the end of the text."""
        for batch in batches:
            steps = []
            for head, n, whole, state in zip(*(batch[name].to_pylist() for name in ("head", "n", "whole", "state")), strict=True):
                step = entered(vocabulary, characters(head), n, np.frombuffer(state, np.float64))
                steps.append((step if whole else np.full_like(step, step[0])).tobytes())
            place = pa.array(batch["last"].to_numpy() - batch["place"].to_numpy(), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["row"], place, batch["last"], pa.array(steps, pa.binary())], names=["row", "place", "last", "element"])

    return entries


def _scanned(table: DataFrame, places: int, start: bytes, act: Callable[[bytes, bytes], bytes], join: Callable[[bytes, bytes], bytes]) -> DataFrame:
    """`table` with the `state` before each `element` of its `row`, in the order of
    `place` (below `places`): `start`, changed by `act` with each element before.

    `join` makes one element of two.  A task takes `FAN` neighbours at a time: they are
    joined to one element each, these are scanned in the same way, and the states
    found are passed down again.
    """

    def walk(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        states = [group["start"][0].as_py()]
        for element in group["element"].to_pylist()[:-1]:
            states.append(act(states[-1], element))
        return group.drop_columns(["start", "level"]).append_column("state", pa.array(states, pa.binary()))

    def total(group: pa.Table) -> pa.Table:
        elements = group.sort_by("place")["element"].to_pylist()
        whole = elements[0]
        for element in elements[1:]:
            whole = join(whole, element)
        return pa.table({"row": group["row"][:1], "place": group["level"][:1], "element": pa.array([whole], pa.binary())})

    if places <= FAN:
        grouped = table.withColumns({"level": F.lit(0), "start": F.lit(start)})
    else:
        table = table.withColumn("level", F.floor(F.col("place") / FAN).cast("int")).checkpoint()
        totals = table.groupBy("row", "level").applyInArrow(total, "row bigint, place int, element binary")
        above = _scanned(totals, -(-places // FAN), start, act, join)
        grouped = table.join(above.select("row", F.col("place").alias("level"), F.col("state").alias("start")), ["row", "level"])
        grouped = grouped.select(*table.columns, "start")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema if f.name not in ("start", "level"))
    return grouped.groupBy("row", "level").applyInArrow(walk, f"{schema}, state binary")


def _boundaries(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The states in which each chunk is entered and left (`row`, `part`, `enter`, `leave`)."""
    states = vocabulary.longest
    places = (chunks.agg(F.max("last")).first()[0] or 0) + 1

    def vector(data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.float64)

    def matrix(data: bytes) -> np.ndarray:
        return vector(data).reshape(states, states)

    begin = np.where(np.arange(states) == 0, 0.0, -np.inf).tobytes()
    # The edges of one text's chunks go to many tasks.
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matrices = chunks.select("row", "part", "last", "n_edges", "edges").repartition(tasks, "row", "part").mapInArrow(
        _matrices(vocabulary), "row bigint, place int, last int, element binary, head string, n int, whole boolean")
    reached = _scanned(matrices, places, begin, lambda v, m: (vector(v)[:, None] + matrix(m)).max(axis=0).tobytes(),
                       lambda a, b: combine(matrix(a), matrix(b)).tobytes())
    steps = reached.mapInArrow(_entries(vocabulary), "row bigint, place int, last int, element binary")
    # A state is one byte, and a step the bytes of the states it leads to.
    left = _scanned(steps, places, b"\0", lambda s, step: step[s[0] : s[0] + 1], lambda a, b: bytes(b[s] for s in a))
    leave = F.conv(F.hex("state"), 16, 10).cast("int")
    enter = F.conv(F.hex(F.substring("element", leave + 1, F.lit(1))), 16, 10).cast("int")
    return left.select("row", (F.col("last") - F.col("place")).alias("part"), enter.alias("enter"), leave.alias("leave"))


def _encoded_chunks(vocabulary: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows = []
            for chunk, n, enter, leave in zip(*(batch[name].to_pylist() for name in ("chunk", "n", "enter", "leave")), strict=True):
                text = chunk[enter : n + leave]
                ids = encoder.encode(characters(text), np.array([0, len(text)]))[0]
                rows.append((ids, decode(vocabulary, ids).tobytes() == text.encode()))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["part"], pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.bool_())], names=["row", "doc_id", "part", "ids", "exact"])

    return encode


def encode_documents(documents: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``ids`` (the pieces of the text) and ``exact`` (whether they
    decode to the same text) of each row.

    A text of more than `chunk` characters is encoded in chunks by several
    tasks, into the same pieces as in one go.  A null or empty text has no
    pieces.  Repeated rows are returned as often as they come; a row may lack
    its doc_id.  Other columns are ignored.
    """
    work_root(documents.sparkSession)
    vocabulary = Vocabulary(model_file)
    chunk = max(chunk, vocabulary.longest)
    texts = documents.select("doc_id", "text")
    giant = F.length("text") > chunk
    short = texts.where(~F.coalesce(giant, F.lit(False))).mapInArrow(_encoded(vocabulary), "doc_id bigint, ids array<int>, exact boolean")
    chunks = (texts.where(giant).withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(_cut(chunk, vocabulary.longest), "row bigint, doc_id bigint, part int, last int, n int, n_edges int, chunk string, edges string").checkpoint())
    parts = chunks.select("row", "doc_id", "part", "n", "chunk").join(_boundaries(chunks, vocabulary), ["row", "part"]).mapInArrow(_encoded_chunks(vocabulary), "row bigint, doc_id bigint, part int, ids array<int>, exact boolean")
    joined = parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"), F.bool_and("exact").alias("exact"))
    return short.unionByName(joined.select("doc_id", F.flatten("parts.ids").alias("ids"), "exact"))
