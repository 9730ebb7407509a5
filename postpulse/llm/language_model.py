"""How likely texts are, by context mixing over the running text.

A text is predicted bit by bit. Each predictor looks up what followed the same context in the
training texts: the last few bytes, the word so far, or the word so far and the word before it.
The word so far stands for plain word counts. One more predictor expects what followed the same
bytes earlier in the text itself. Weights that a gate selects combine them, and the outcome is
refined by how often such predictions came true. Both are learned online over all training
texts, with the occurrence at hand taken out of the counts.

Texts are handled in blocks. Every block lists its distinct contexts with their next bytes, dealt
out by a hash of the context. There the counts of all blocks are summed, and each block gets back
what it asked for. The tables grow with the input, and no task or driver ever holds them whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import LOWER, arrow_pass, byte_texts, own_columns, written
from postpulse.session import ship_package

BLOCK_BYTES = 4 << 20
ORDERS = (1, 2, 3, 4, 6)  # bytes that predictors look back, also into the words before
WORD = len(ORDERS)  # the predictor that knows the word so far; the next one knows the word before too
PREDICTORS = WORD + 2
CHUNK = 1 << 14
PRIOR = 0.4
GATES = PREDICTORS + 1  # how many predictors know their context
LEVELS = 25  # steps of a prediction for the refinement
RATE = 0.2
_SPACE = 32
_WEIGHTS = 8 * GATES * (PREDICTORS + 1)
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)
# What a repeat says about each bit, by how many first bits it has right; the last row is for no repeat.
_REPEATS = np.array([[1.0] * right + [-1.0] * (right < 8) + [0.0] * (7 - right) for right in range(9)] + [[0.0] * 8], np.float32)
# Counts are kept as codes, about 9 % apart. What a branch of bits counts is the code of the sum of its
# two branches, so both sides of a bit are rounded alike and their chances add up to 1.
_SIZES = 2 ** (np.arange(256) / 8) - 1


def _codes(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(8 * np.log2(1.0 + counts)), 255).astype(np.uint8)


_SUMS = _codes(_SIZES[:, None] + _SIZES)
_ODDS = np.log((_SIZES[:, None] + PRIOR) / (_SIZES + PRIOR)).astype(np.float32)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that all of them fit in."""
    top = int(values.max(initial=0))
    return values.astype("<u1" if top < 1 << 8 else "<u2" if top < 1 << 16 else "<u4" if top < 1 << 32 else "<u8").tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}").astype(np.int64)


_BLOCK_SCHEMA = "block long, ids array<long>, held_out array<boolean>, n_bytes array<long>, sizes array<long>, text binary, learned long"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in a row: their words, each with a space behind it, and one more space as the end."""
    block = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    size = 0

    def close() -> pa.RecordBatch:
        ids, held_out, n_bytes, texts = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([held_out]), pa.array([n_bytes]),
             pa.array([[len(text) for text in texts]]), pa.array([b"".join(texts)], pa.binary()),
             pa.array([sum(text.count(b" ") for text, out in zip(texts, held_out) if not out)])],
            ["block", "ids", "held_out", "n_bytes", "sizes", "text", "learned"])

    for batch in batches:
        for doc, held_out, text in zip(*(batch.column(k).to_pylist() for k in range(2)), byte_texts(batch.column(2))):
            rows.append((doc, held_out, len(text), b" ".join([*text.translate(LOWER).split(), b" "])))
            size += len(rows[-1][-1])
            if size >= BLOCK_BYTES:
                yield close()
                block, rows, size = block + 1, [], 0
    if rows:
        yield close()


def _keys(text: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For each predictor, the context of every byte as a hash, with the byte itself in the last 8 bits.

    A context is a stretch of text that ends before the byte and never starts before its text. The
    bit before the last 8 marks the predictor of word counts.
    """
    every = np.arange(len(text))
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    word = np.maximum.accumulate(np.where(np.concatenate([[True], text[:-1] == _SPACE]), every, 0))
    powers = np.cumprod(np.full(len(text), _FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(text), pow(_FACTOR, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[text] * powers)])[:-1]
    del powers
    for k in range(PREDICTORS):
        keys = np.empty(len(text), np.uint64)
        for part in range(0, len(text), CHUNK):  # small enough for the processor's cache
            now = slice(part, part + CHUNK)
            start = np.maximum(every[now] - ORDERS[k] if k < WORD else word[now] if k == WORD
                               else word[np.maximum(word[now] - 1, 0)], begin[now])
            key = (sums[now] - sums[start]) * inverse[start] + _BYTE_VALUES[k]
            for shift in (32, 29):
                key = (key ^ (key >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
            key ^= key >> np.uint64(32)
            keys[now] = key & np.uint64((1 << 64) - 512) | np.uint64(256 * (k == WORD)) | text[now]
        yield keys


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[_runs(ordered)]


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and, for each place, which of them stands there.

    They are sorted by the first bits of the context, the last 8 bits and the place, which fit into one
    number. Where contexts share those bits, a value may be listed more than once.
    """
    bits = np.uint64(len(values).bit_length())
    high = bits + np.uint64(8)
    order = np.sort(values >> high << high | (values & np.uint64(255)) << bits | np.arange(len(values), dtype=np.uint64))
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = values[order]
    starts = _runs(ordered)
    own = np.empty(len(values), np.int32)
    own[order] = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(values)))
    return ordered[starts], own


def _asked(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """What each block has to know, and how often it stands in its training texts; a row for each part."""
    for batch in batches:
        for k in range(batch.num_rows):
            block, _, held_out, _, sizes, data, _ = (column[k].as_py() for column in batch.columns)
            text, learned = np.frombuffer(data, np.uint8), np.repeat(~np.array(held_out), sizes)
            every, counted = [], []
            for own in _keys(text, np.array(sizes)):
                every.append(_distinct(own[~learned]))
                own = np.sort(own[learned])
                starts = _runs(own)
                every.append(own[starts])
                counted.append((own[starts], np.diff(starts, append=len(own))))
            keys = _distinct(np.concatenate(every))
            counts = np.zeros(len(keys), np.int64)
            for own, often in counted:
                counts[np.searchsorted(keys, own)] += often
            part = keys >> np.uint64(64 - bits)
            cuts = [*_runs(part), len(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * (len(cuts) - 1)), pa.array(part[cuts[:-1]].astype(np.int64)),
                 pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([_packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["block", "part", "keys", "counts"])


def _other_branches(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of the 8 bits of each key, the code of how often the other bit came. Keys are distinct and sorted."""
    others, own = np.empty((8, len(keys)), np.uint8), _codes(counts)
    for bit in range(7, -1, -1):
        first = np.zeros(len(keys), np.int64)  # the code of each branch once
        branches = _runs(keys >> np.uint64(7 - bit))
        first[branches] = own[branches]
        starts = _runs(keys >> np.uint64(8 - bit))
        others[bit] = np.repeat(np.add.reduceat(first, starts), np.diff(starts, append=len(keys))) - own
        own = _SUMS[own, others[bit]]
    return others


def _bit_odds(counts: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key and bit, the log odds of the bit that came; and which keys have a known context."""
    odds, own = np.empty((len(counts), 8), np.float32), _codes(counts)
    for bit in range(7, -1, -1):
        odds[:, bit] = _ODDS[own, others[bit]]
        own = _SUMS[own, others[bit]]
    return odds, own > 0


def _answered(asked: pa.Table) -> pa.Table:
    """For each key its count, and for each of its bits how often the other bit came instead.

    The first row also says how many distinct training words the part has.
    """
    lists = [np.frombuffer(data, "<u8") for data in asked["keys"].to_pylist()]
    keys = _distinct(np.concatenate(lists))
    places = [np.searchsorted(keys, own) for own in lists]
    counts = np.zeros(len(keys), np.int64)
    for place, own, data in zip(places, lists, asked["counts"].to_pylist()):
        counts[place] += _unpacked(data, len(own))
    others = _other_branches(keys, counts)
    words = int((((keys & np.uint64(511)) == 256 + _SPACE) & (counts > 0)).sum())
    return pa.table({"block": asked["block"], "part": asked["part"], "words": pa.array([words] + [0] * (len(lists) - 1), pa.int64()),
                     "size": pa.array([len(own) for own in lists], pa.int64()),
                     "counts": pa.array([_packed(counts[place]) for place in places], pa.binary()),
                     "others": pa.array([others[:, place].tobytes() for place in places], pa.binary())})


class _Block:
    """A block of texts with the answers to what it asked."""

    def __init__(self, texts: pa.Table, answers: pa.Table) -> None:
        row = texts.to_pylist()[0]
        self.ids, self.held_out, self.n_bytes = row["ids"], np.array(row["held_out"]), np.array(row["n_bytes"])
        self.sizes, self.text = np.array(row["sizes"]), np.frombuffer(row["text"], np.uint8)
        self.begins = np.cumsum(self.sizes) - self.sizes
        answers = answers.sort_by("part").to_pydict()
        self.counts = np.concatenate([_unpacked(data, n) for data, n in zip(answers["counts"], answers["size"])])
        self.others = np.concatenate([np.frombuffer(data, np.uint8).reshape(8, n)
                                      for data, n in zip(answers["others"], answers["size"])], axis=1)
        found = []
        for k, own in enumerate(_keys(self.text, self.sizes)):
            found.append(_grouped(own))
            if k == WORD - 1:
                self.repeated = self._repeats(own >> np.uint64(9))
        keys = _distinct(np.concatenate([values for values, _ in found]))
        self.places = [np.searchsorted(keys, values).astype(np.int32)[own] for values, own in found]

    def _repeats(self, context: np.ndarray) -> np.ndarray:
        """For every byte, how many of its first bits a repeat would have right; -1 without an earlier context."""
        of_text = np.repeat(np.arange(len(self.sizes), dtype=np.uint64), self.sizes)
        _, own = _grouped((context + of_text) * np.uint64(_FACTOR))
        order = np.sort(own.astype(np.int64) << 32 | np.arange(len(own)))
        place, group = order & 0xFFFFFFFF, order >> 32
        again = np.flatnonzero(group[1:] == group[:-1])
        right = np.full(len(own), -1, np.int8)
        differ = self.text[place[again + 1]] ^ self.text[place[again]]
        right[place[again + 1]] = 8 - np.ceil(np.log2(differ + 1.0)).astype(np.int8)
        return right

    def odds(self, own_out: bool) -> tuple[np.ndarray, np.ndarray]:
        """For each key and bit, the log odds of the bit that came; and which keys have a known context."""
        return _bit_odds(np.maximum(self.counts - own_out, 0), self.others)

    def inputs(self, places: np.ndarray | slice, odds: np.ndarray, known: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Inputs for the 8 bits of each byte at ``places``, and the bytes' gates."""
        own = [place[places] for place in self.places]
        gate = sum(known[place].astype(np.int64) for place in own)
        return [*(np.take(odds, place, axis=0) for place in own), _REPEATS[self.repeated[places]]], gate


def _mixed(inputs: list[np.ndarray], weights: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chance of each bit that came, whether it was the likelier one, and the bit's place in the refinement."""
    total = sum(np.take(own, gate, axis=0) * values for own, values in zip(weights, inputs))
    np.clip(total, -12, 12, out=total)
    step = np.rint(np.abs(total) * 2).astype(np.int64) + np.arange(8) * LEVELS
    return 1 / (1 + np.exp(-total)), total > 0, step


def _learn(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """One online pass over a block: weights follow the errors, and the refinement counts outcomes."""
    block = _Block(texts, answers)
    weights = np.full((PREDICTORS + 1, GATES, 8), 0.2, np.float32)
    right, times = np.zeros(8 * LEVELS), np.zeros(8 * LEVELS)
    learned = np.flatnonzero(np.repeat(~block.held_out, block.sizes))
    tables = block.odds(own_out=True)
    for part in range(0, len(learned), CHUNK):
        inputs, gate = block.inputs(learned[part:part + CHUNK], *tables)
        chance, likelier, step = _mixed(inputs, weights, gate)
        chosen = (np.arange(GATES)[:, None] == gate).astype(np.float32)
        chosen /= np.maximum(chosen.sum(axis=1, keepdims=True), 100)
        for own, values in zip(weights, inputs):
            own += np.float32(RATE) * (chosen @ ((1 - chance) * values))
        right += np.bincount(step[likelier], minlength=8 * LEVELS)
        times += np.bincount(step.ravel(), minlength=8 * LEVELS)
    values = np.concatenate([weights.ravel().astype(np.float64) * len(learned), right, times, [len(learned)]])
    return pa.table({"parameter": np.arange(len(values)), "value": values})


def text_scores(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of every row.

    Tokens are the words, with A-Z in lower case, and one end. The model learns from rows whose
    crc32 of the id, written as text, leaves no remainder 1 by 5; the others are held out, and rows without an
    id too. ``base_score`` is the log10 probability by smoothed counts of tokens, ``score`` that by the model, and
    ``bits_per_byte`` is the latter for each byte of text. A null text counts as empty. Repeated rows are scored,
    and learned from, one by one.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(True))
    table = documents.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    blocks = written(arrow_pass(table, _blocks, _BLOCK_SCHEMA), "text-blocks")
    size, tokens = blocks.agg(*(F.coalesce(F.sum(column), F.lit(0)) for column in (F.octet_length("text"), "learned"))).first()
    bits = max(11, (size // BLOCK_BYTES).bit_length())  # many parts keep rows small, as Spark reads thousands at a time
    asked = arrow_pass(blocks, lambda batches: _asked(batches, bits), "block long, part long, keys binary, counts binary")
    answers = written(asked.groupBy("part").applyInArrow(
        _answered, "block long, part long, words long, size long, counts binary, others binary"), "context-counts")
    distinct = answers.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    both = blocks.groupBy("block").cogroup(own_columns(answers).groupBy("block"))
    found = (blocks.filter("learned > 0").groupBy("block").cogroup(own_columns(answers).groupBy("block"))
             .applyInArrow(_learn, "parameter long, value double")
             .groupBy("parameter").agg(F.sum("value").alias("value")).orderBy("parameter").toPandas()["value"].to_numpy())
    if not len(found):
        found = np.zeros(_WEIGHTS + 16 * LEVELS + 1)
    weights = (found[:_WEIGHTS] / max(1.0, found[-1])).reshape(PREDICTORS + 1, GATES, 8).astype(np.float32)  # the mean over blocks, by their bytes
    right, times = found[_WEIGHTS:-1].reshape(2, -1)
    refined = (right + 20 / (1 + np.exp(-np.tile(np.arange(LEVELS), 8) / 2))) / (times + 20)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts, answers)
        log_p = np.zeros(len(block.text))
        tables = block.odds(own_out=False)
        for part in range(0, len(log_p), CHUNK):
            now = slice(part, part + CHUNK)
            inputs, gate = block.inputs(now, *tables)
            chance, likelier, step = _mixed(inputs, weights, gate)
            often = refined[step]
            chance = np.clip((chance + np.where(likelier, often, 1 - often)) / 2, 1e-6, 1 - 1e-6)
            log_p[now] = np.log10(chance).sum(axis=1)
        ends = block.text == _SPACE
        count = np.where(ends, block.counts[block.places[WORD]], 0)
        base = np.where(ends, np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1))), 0)
        n_tokens, n_known, base_score, total = (np.add.reduceat(values, block.begins)
                                                for values in (ends.astype(np.int64), (count > 0).astype(np.int64), base, log_p))
        return pa.table({"doc_id": pa.array(block.ids, pa.int64()), "held_out": block.held_out, "n_tokens": n_tokens,
                         "n_known": n_known, "train_tokens": np.full(len(total), tokens, np.int64), "base_score": base_score,
                         "score": total, "bits_per_byte": -total * np.log2(10) / np.maximum(block.n_bytes, 1)})

    ship_package(documents.sparkSession)
    return both.applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double, bits_per_byte double")
