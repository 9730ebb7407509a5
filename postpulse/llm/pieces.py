"""Subword encoding with a SentencePiece BPE vocabulary, a batch of texts at a time.

New words of a batch are put into one string and its suffixes sorted. A binary search finds
the range of suffixes that start with each piece of the vocabulary, which gives every
place where it occurs. These occurrences are the edges over the text, filed by position.
Where no edge crosses, the string falls into independent parts. Within a part the edges
are then applied as merges, the best score first and the leftmost of equals, which is how a
BPE vocabulary defines its segmentation (the best sum of scores would give another one).
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass

SPACE = "▁"  # stands for a space in pieces
CACHED_WORDS = 300_000
BATCH_CHARACTERS = 200_000
LONG_PART = 64  # parts with more characters are merged with a heap, one by one
_NONE = np.iinfo(np.int64).max


class PieceCoder:
    """Encodes and decodes texts with the vocabulary of a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        names = [source.id_to_piece(k) for k in range(size)]
        self.bytes = np.zeros(256, np.int32)
        self.text = [name.replace(SPACE, " ").encode() for name in names]
        usable = []
        for k, name in enumerate(names):
            if source.is_byte(k):
                value = int(name[3:5], 16)
                self.bytes[value], self.text[k] = k, bytes([value])
            elif source.is_control(k) or source.is_unknown(k):
                self.text[k] = b""
            elif not source.is_unused(k):
                usable.append(k)
        # Pieces with equal scores share a place in the order; the leftmost one is merged first.
        scores = np.array([source.get_score(k) for k in range(size)])
        self.order = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        alphabet = sorted({ch for k in usable for ch in names[k]})
        if len(alphabet) >= 1 << 16:
            raise ValueError("vocabularies with more than 65,535 different characters are not supported")
        self.codes = np.zeros(0x110000, np.uint64)
        self.codes[[ord(ch) for ch in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.longest = max((len(names[k]) for k in usable), default=1)
        self.ids = np.array(usable, np.int32)
        self.sizes = np.array([len(names[k]) for k in usable], np.int64)
        joined = "".join(names[k].ljust(self.longest + 4, "\0") for k in usable)
        windows = self._windows(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        starts = np.arange(len(usable)) * (self.longest + 4)
        self.first = windows[starts]
        self.last = self.first | ((np.uint64(1) << (np.uint64(16) * np.maximum(4 - self.sizes, 0).astype(np.uint64)
                                                     ).astype(np.uint64)) - np.uint64(1))
        # A piece longer than four characters must agree in further windows, the last one at its end.
        self.checks = [(at, windows[starts + at]) for at in
                       (np.clip(self.sizes - 4, 0, step) for step in range(4, self.longest, 4))]
        inner = any(re.search(f"[^{SPACE}]{SPACE}", names[k]) for k in usable)
        line = any("\n" in names[k] and len(names[k]) > 1 for k in usable)
        self.words = re.compile("(?s).+" if inner or line else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def _windows(self, characters: np.ndarray) -> np.ndarray:
        """Four characters from each position on, as one number; 0 for what is in no piece."""
        codes = np.concatenate([self.codes[characters], np.zeros(4, np.uint64)])
        n = len(characters)
        return codes[:n] << np.uint64(48) | codes[1:n + 1] << np.uint64(32) | codes[2:n + 2] << np.uint64(16) | codes[3:n + 3]

    def _edges(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all pieces in the text, and which piece each is."""
        windows = self._windows(characters)
        suffixes = np.argsort(windows)
        ordered = windows[suffixes]
        low = np.searchsorted(ordered, self.first)
        counts = np.searchsorted(ordered, self.last, side="right") - low
        piece = np.repeat(np.arange(len(counts)), counts)
        at = suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + low[piece]]
        padded = np.concatenate([windows, np.zeros(self.longest, np.uint64)])
        for step, (offsets, expected) in enumerate(self.checks, 1):
            same = (self.sizes[piece] <= 4 * step) | (padded[at + offsets[piece]] == expected[piece])
            piece, at = piece[same], at[same]
        return at, piece

    def _encode(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word, as 32-bit numbers."""
        characters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4")
        n = len(characters)
        at, piece = self._edges(characters)
        table = np.zeros((n + 1, self.longest + 1), np.int32)
        sizes = self.sizes[piece]
        table[at, sizes] = self.ids[piece]
        crossed = np.cumsum(np.bincount(at + 1, minlength=n + 2) - np.bincount(at + sizes, minlength=n + 2))[:n]
        starts = np.flatnonzero(crossed == 0)
        end, alive = self._merge(table, starts, np.diff(starts, append=n))
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        alive[stops] = False
        places = np.flatnonzero(alive)
        ids = table[places, end[places] - places]
        owner = np.searchsorted(stops, places)
        missing = np.flatnonzero(ids == 0)
        if len(missing):
            spelled = [chr(c).encode("utf-8", "replace") for c in characters[places[missing]]]
            counts = np.ones(len(ids), np.int64)
            counts[missing] = [len(s) for s in spelled]
            ids, owner, unknown = np.repeat(ids, counts), np.repeat(owner, counts), np.repeat(ids == 0, counts)
            ids[unknown] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        cuts = np.searchsorted(owner, np.arange(len(words) + 1)) * 4
        data = ids.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _merge(self, table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End of the piece that starts at each position, and which positions still start one."""
        n = len(table) - 1
        end, before = np.arange(1, n + 2), np.arange(-1, n)
        part = np.repeat(np.arange(len(starts)), lengths)
        part = np.append(part, -1)
        alive = np.ones(n, bool)

        def keys(left: np.ndarray) -> np.ndarray:
            """What joining the pieces at and behind ``left`` is worth: its order, then the place."""
            right = end[left]
            size = np.where(part[right] == part[left], end[np.minimum(right, n)] - left, self.longest + 1)
            found = table[left, np.minimum(size, self.longest)]
            good = (size <= self.longest) & (found > 0)
            return np.where(good, self.order[found] << 32 | left, _NONE)

        for k in np.flatnonzero(lengths > LONG_PART).tolist():
            self._merge_long(table, int(starts[k]), int(starts[k] + lengths[k]), end, alive)
        short = np.flatnonzero((lengths > 1) & (lengths <= LONG_PART))
        starts, lengths = starts[short], lengths[short]
        value = np.append(keys(np.arange(n)), _NONE)
        while len(starts):
            offsets = np.cumsum(lengths) - lengths
            index = np.arange(int(lengths.sum())) + np.repeat(starts - offsets, lengths)
            for _ in range(4):  # merges before finished parts are put aside
                best = np.minimum.reduceat(value[index], offsets)
                left = best[best < _NONE] & 0xFFFFFFFF
                if not len(left):
                    return end, alive
                right = end[left]
                after = end[right]
                end[left] = after
                alive[right], value[right] = False, _NONE
                before[after[after < n]] = left[after < n]
                value[left] = keys(left)
                previous = before[left]
                previous = previous[(previous >= 0) & (part[previous] == part[left])]
                value[previous] = keys(previous)
            rest = best < _NONE
            starts, lengths = starts[rest], lengths[rest]
        return end, alive

    def _merge_long(self, table: np.ndarray, start: int, stop: int, end: np.ndarray, alive: np.ndarray) -> None:
        ends = list(range(start + 1, stop + 1))
        previous = list(range(start - 1, stop))
        live = [True] * (stop - start)
        heap: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            right = ends[left - start]
            if right < stop and ends[right - start] - left <= self.longest:
                found = table[left, ends[right - start] - left]
                if found:
                    heapq.heappush(heap, (int(self.order[found]), left, ends[right - start]))

        for left in range(start, stop):
            offer(left)
        while heap:
            _, left, after = heapq.heappop(heap)
            right = ends[left - start]
            if not live[left - start] or right >= stop or ends[right - start] != after:
                continue
            ends[left - start] = after
            live[right - start] = False
            if after < stop:
                previous[after - start] = left
                offer(left)
            if previous[left - start] >= start:
                offer(previous[left - start])
        end[start:stop], alive[start:stop] = ends, live

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null counts as empty and has none."""
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({word for words in split for word in words} - self.known.keys())
        first, size = 0, 0
        for k, word in enumerate(new, 1):
            size += len(word) + 1
            if size > BATCH_CHARACTERS or k == len(new):
                self.known.update(zip(new[first:k], self._encode(new[first:k])))
                first, size = k, 0
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put before it on encoding."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@cache
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_documents(documents: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, piece_ids, decoded) of every row: the pieces of the whole text, and the text they give.

    ``model_path`` names a SentencePiece BPE model that the driver can read; by default
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. ``decoded`` equals the text but for the
    character U+2581, which is read as a space. Null and empty texts have no pieces.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                ids = coder.encode(part.column(1).to_pylist())
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32())),
                     pa.array([coder.decode(one) for one in ids], pa.string())], ["doc_id", "piece_ids", "decoded"])

    kind = documents.schema[id_col].dataType.simpleString()
    return arrow_pass(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run,
                      f"doc_id {kind}, piece_ids array<int>, decoded string")
