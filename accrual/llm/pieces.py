"""SentencePiece encoding and decoding that can split one text over many tasks.

A sequence of pieces is the byte-pair encoding of a text exactly when every two neighbours
are the encoding of their own joint text. That makes encoding a path problem: nodes are
pieces in place, and a step between neighbours scores 0 if they fit and minus infinity if
not. A chunk of a text is then a transfer matrix in max-plus algebra, from the pieces that
can cross its left edge to those that can cross its right edge. Matrices of neighbouring
chunks combine associatively; the product over a document has one path of score 0, which
names the piece at every edge. Given its two edges, each chunk is traced back on its own.

Only finite entries (score 0) are kept: a matrix is a set of pairs of edge states. An edge
state is how far a piece starts before an edge and ends after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.vocabularies import read_vocabulary
from accrual.llm.words import slices
from accrual.session import stored

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: The same, but also ending after Latin letters, for models without pieces that go on from there.
LATIN = "A-Za-zÀ-ɏ"
LATIN_WORD = re.compile(f"{BLANK}*[^{BLANK}{LATIN}]*[{LATIN}]+|{BLANK}*[^{BLANK}{LATIN}]+|{BLANK}+")
#: Entries that a task remembers of each kind before it starts afresh.
REMEMBERED = 500_000

#: Words up to this length are merged directly, where they lie whole in a chunk.
LONGEST_WORD = 64
NO_PIECE = float("-inf")

Edge = tuple[int, int]
Matrix = set[tuple[Edge, Edge]]


class PieceEncoder:
    """Encodes by a byte-pair SentencePiece model."""

    def __init__(self, content: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        goes_on = re.compile(f"[{LATIN}][^{LATIN}]")
        self.split = (WORD if any(map(goes_on.search, self.ids)) else LATIN_WORD).findall
        self.fitting: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short text."""
        parts, score = list(text), self.scores.get
        found = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while found and (best := max(found)) != NO_PIECE:
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del found[at]
            if at:
                found[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(found):
                found[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether the two are neighbours in the encoding of their joint text."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > REMEMBERED:
                self.fitting.clear()
            known = self.merged(left + right) == [part for part in (left, right) if part]
            self.fitting[left, right] = known
        return known

    def reach(self, text: str, start: int, before: str, stop: int) -> dict[int, str]:
        """The last piece up to each place that a path from ``start``, after ``before``, reaches."""
        last = {start: before}
        known, scores, longest = self.fitting.get, self.scores, self.longest
        for end in range(start + 1, stop + 1):
            for at in range(start if end - start < longest else end - longest, end):
                if at in last and ((piece := text[at:end]) in scores or end - at == 1):
                    fits = known((last[at], piece))
                    if fits or fits is None and self.fits(last[at], piece):
                        last[end] = piece
                        break
        return last

    def trace(self, text: str, start: int, before: str, stop: int) -> bytes:
        """The ids of the pieces from ``start`` to ``stop``, as little-endian 32-bit numbers."""
        last, parts = self.reach(text, start, before, stop), []
        while stop > start:
            parts.append(last[stop])
            stop -= len(last[stop])
        return np.array([i for part in reversed(parts) for i in self.id_of(part)], "<i4").tobytes()

    def id_of(self, piece: str) -> list[int]:
        """A piece's id; a character that the model lacks becomes its bytes."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.bytes[b] for b in piece.encode()]

    def word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            if len(word) > LONGEST_WORD:
                return self.trace(word, 0, "", len(word))
            # no edge falls into this word, and merging a short one is quicker than its path
            found = np.array([i for part in self.merged(word) for i in self.id_of(part)], "<i4").tobytes()
            self.words[word] = found
        return found

    def whole(self, text: str) -> bytes:
        """The ids of a text whose ends are ends of pieces; units that never share a piece are done one by one."""
        return b"".join(map(self.word, self.split(text)))

    def breaks(self, text: str, start: int, stop: int) -> Iterator[int]:
        """The places after ``start`` and before ``stop`` where a word begins."""
        return (m.start() + 1 for m in re.compile(f"[^{BLANK}]{BLANK}").finditer(text, start, stop))

    def edges(self, text: str, at: int) -> list[Edge]:
        """The states in which a piece can lie over, or end at, place ``at``."""
        return [(at - a, b - at) for a in range(max(0, at - self.longest), at)
                for b in range(at, min(len(text), a + self.longest) + 1)
                if (b - a == 1 or text[a:b] in self.scores) and self.fits("", text[a:b])]

    def matrix(self, text: str, start: int, stop: int) -> Matrix:
        """Which edge states at ``start`` and ``stop`` a path joins; the text's ends have state (0, 0)."""
        into = self.edges(text, start) if start else [(0, 0)]
        out = self.edges(text, stop) if stop < len(text) else [(0, 0)]

        def leaving(begin: int, before: str) -> set[Edge]:
            last = self.reach(text, begin, before, stop)
            return {(a, b) for a, b in out if stop - a in last and (
                a == 0 or self.fits(last[stop - a], text[stop - a:stop + b]))}

        pieces = {(a, b): text[start - a:start + b] for a, b in into}
        places = [*self.breaks(text, max(0, start), stop)]
        if not places:  # one word covers the chunk, perhaps even one piece
            return {(i, o) for i in into for o in (
                leaving(start + i[1], pieces[i]) if start + i[1] < stop or stop == len(text) else
                [o for o in out if (stop - o[0], stop + o[1]) == (start - i[0], start + i[1])])}
        alive = [i for i in into if start + i[1] <= places[0]
                 and places[0] in self.reach(text, start + i[1], pieces[i], places[0])]
        return {(i, o) for i in alive for o in leaving(places[-1], "")}

    def chunk(self, text: str, start: int, stop: int, into: Edge, out: Edge) -> bytes:
        """The ids of the pieces that start in the chunk, given the states at its edges."""
        begin, end = start + into[1], stop + out[1]
        if begin >= end:
            return b""
        before = text[start - into[0]:begin]
        places = [p for p in self.breaks(text, begin, end) if begin < p < end]
        if not places:
            return self.trace(text, begin, before, end)
        return (self.trace(text, begin, before, places[0]) + self.whole(text[places[0]:places[-1]])
                + self.trace(text, places[-1], "", end))


def product(left: Matrix, right: Matrix) -> Matrix:
    """The max-plus product of two transfer matrices."""
    onward: dict[Edge, set[Edge]] = {}
    for middle, out in right:
        onward.setdefault(middle, set()).add(out)
    return {(into, out) for into, middle in left for out in onward.get(middle, ())}


def edge_states(matrices: list[Matrix]) -> list[Edge]:
    """The state at each edge of a document's chunks, its two ends included."""
    after = [matrices[-1]]
    for matrix in reversed(matrices[:-1]):
        after.append(product(matrix, after[-1]))
    states: list[Edge] = [(0, 0)]
    for matrix, rest in zip(matrices, [*reversed(after[:-1]), {((0, 0), (0, 0))}]):
        open_ways = {into for into, _ in rest}
        states.append(next(out for into, out in sorted(matrix) if into == states[-1] and out in open_ways))
    return states


@lru_cache(maxsize=2)
def encoder(content: bytes) -> PieceEncoder:
    """One encoder per model and Python process."""
    return PieceEncoder(content)


def encode(docs: DataFrame, model: bytes, chunk: int = 1 << 16, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``doc_id, part, ids``: the piece ids of every text, as the model's own library gives them.

    A text of more than ``chunk`` characters is split into parts from 0, which are encoded
    in separate tasks; their ids follow each other without a break. Null and empty texts
    have one part without ids. Rows that repeat a ``doc_id`` and text are encoded each.
    """
    margin = encoder(model).longest

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model)
        for batch in slices(batches, "text", 8 << 20):
            ids = [tool.whole(tool.model.normalize(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.zeros(len(ids), np.int32)),
                                              pa.array(ids, pa.binary())], names=["doc_id", "part", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model)
        for batch in slices(batches, "text", 8 << 20):
            owner, rows = [], []
            for row, value in enumerate(batch.column(1)):
                line = tool.model.normalize(value.as_py())
                version = xxhash.xxh3_64_intdigest(line.encode()) >> 1
                places = [*range(0, len(line), chunk), len(line)]
                for part, (a, b) in enumerate(zip(places, places[1:])):
                    low = max(0, a - margin)
                    owner.append(row)
                    rows.append((version, part, line[low:b + margin], a - low, b - low))
            columns = [*zip(*rows)] or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns, kinds)],
                names=["doc_id", "version", "part", "line", "start", "stop"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    parts = stored(rows.where(long).mapInArrow(
        cut, f"doc_id {kind}, version bigint, part int, line string, start int, stop int"), "pieces")
    return (rows.where(~long).mapInArrow(whole, f"doc_id {kind}, part int, ids binary")
            .union(_joined(parts, model, kind)))


def _joined(parts: DataFrame, model: bytes, kind: str) -> DataFrame:
    """Encode the parts of long texts: matrices per part, one product per text, ids per part."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model)
        for batch in batches:
            found = [[(*i, *o) for i, o in sorted(tool.matrix(line, start, stop))] for line, start, stop in
                     zip(*(batch.column(n).to_pylist() for n in ("line", "start", "stop")))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in ("doc_id", "version", "part")),
                 pa.array(found, pa.list_(pa.list_(pa.int32())))], names=["doc_id", "version", "part", "matrix"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows in batch.column(2).to_pylist():
                own = {row["part"]: {((a, b), (c, d)) for a, b, c, d in row["matrix"]} for row in rows}
                found.append([list(s) for s in edge_states([own[part] for part in sorted(own)])])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(found, pa.list_(pa.list_(pa.int32())))],
                                             names=["other_id", "other_version", "states"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model)
        for batch in batches:
            ids = [tool.chunk(r["line"], r["start"], r["stop"], tuple(r["states"][r["part"]]),
                              tuple(r["states"][r["part"] + 1])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(ids, pa.binary())],
                                             names=["doc_id", "part", "ids"])

    states = (parts.mapInArrow(measure, f"doc_id {kind}, version bigint, part int, matrix array<array<int>>")
              .groupBy("doc_id", "version").agg(F.collect_list(F.struct("part", "matrix")).alias("rows"))
              .mapInArrow(combine, f"other_id {kind}, other_version bigint, states array<array<int>>"))
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("version") == F.col("other_version"))
    return (parts.join(states, same).select("doc_id", "version", "part", "line", "start", "stop", "states")
            .mapInArrow(finish, f"doc_id {kind}, part int, ids binary"))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, part, ids, text``: the encoded rows with the texts that ``ids`` stand for.

    The blank that the model puts before a text is taken off its first part. A character
    never falls into two parts, so each part decodes alone.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model).model
        opening = [library.piece_to_id("<0x2E>")]
        for batch in slices(batches, "ids", 8 << 20):
            texts = []
            for part, ids in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ids = np.frombuffer(ids, "<i4").tolist()
                # a full stop before later parts keeps their own leading blank
                texts.append(library.decode(ids) if not part else library.decode(opening + ids)[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "part", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return (encoded.select("doc_id", "part", "ids")
            .mapInArrow(read, f"doc_id {kind}, part int, ids binary, text string"))


def piece_report(spark, source_dir: str) -> DataFrame:
    """The piece ids of all ``documents``, in parts of at most 65,536 characters, and what they decode to.

    ``n_chars`` and ``text_sha256`` describe the decoded text of each part.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = read_vocabulary("piece_bpe_32k.model")
    return decode(encode(docs, model), model).select(
        "doc_id", "part", (F.octet_length("ids") / 4).cast("bigint").alias("n_pieces"), "ids",
        F.length("text").cast("bigint").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
