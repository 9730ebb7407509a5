"""Secrets in texts: patterns for known forms, and a grammar learned from what they find.

Three patterns find assignments such as password=..., access keys and long hexadecimal strings.
The credentials found serve as examples: a probabilistic automaton is inferred for each
form by merging the states of a prefix tree whose futures do not differ significantly. All other strings
of such characters are then scored by how well an automaton predicts them, and those that look like its
examples are reported too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
KINDS = ("assign", "access", "hex", "format")

EXAMPLES = 2000  # credentials of each form, taken evenly by their hash, that an automaton is fitted to
EXAMPLE_CHARACTERS = 1 << 20  # of these together
HELD_STRINGS = 1 << 17  # whose result a task remembers
CONFIDENCE = 0.05  # of the test that keeps two states apart
MARGIN = 0.05  # share of its own examples that an automaton may find unlikely

_STRING = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
# Characters count by their class: digits, hexadecimal and other letters in both cases, signs.
_CLASS = {ord(c): "d" if c.isdigit() else "x" if c in "abcdef" else "X" if c in "ABCDEF" else "a" if c.islower() else
          "A" if c.isupper() else "-" for c in _STRING | {"."}}


@dataclass
class State:
    """Texts that reached a state, ended there, and went on with each class of characters."""

    seen: int = 0
    ended: int = 0
    next: dict[str, int] = field(default_factory=dict)
    took: dict[str, int] = field(default_factory=dict)


def _differ(a: int, n: int, b: int, m: int) -> bool:
    """Whether two shares a/n and b/m differ by more than chance (Hoeffding's bound)."""
    return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))


class Automaton:
    """A probabilistic automaton inferred from examples by state merging."""

    def __init__(self, examples: Iterable[str]) -> None:
        self.states = [State()]
        shapes = [text.translate(_CLASS) for text in examples]
        self.shortest = min(map(len, shapes), default=0)
        for shape in shapes:
            at = 0
            for c in shape:
                state = self.states[at]
                state.seen += 1
                state.took[c] = state.took.get(c, 0) + 1
                if c not in state.next:
                    state.next[c] = len(self.states)
                    self.states.append(State())
                at = state.next[c]
            self.states[at].seen += 1
            self.states[at].ended += 1
        self._merge_states()
        own = sorted(self.score_shape(shape) for shape in shapes)
        self.least, self.most = (own[int(MARGIN * len(own))], own[-1]) if own else (math.inf, math.inf)

    def _merge_states(self) -> None:
        kept = [0]
        waiting = [(0, c) for c in sorted(self.states[0].next)]
        while waiting:
            source, c = waiting.pop(0)
            new = self.states[source].next[c]
            if new in kept:
                continue
            match = next((old for old in kept if self._alike(old, new)), None)
            if match is None:
                kept.append(new)
            else:
                self.states[source].next[c] = match
                self._fold(match, new)
            waiting = [(s, c) for s in kept for c, to in sorted(self.states[s].next.items()) if to not in kept]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            one, two = (self.states[k] for k in pairs.pop())
            if _differ(one.ended, one.seen, two.ended, two.seen):
                return False
            for c in one.took.keys() | two.took.keys():
                if _differ(one.took.get(c, 0), one.seen, two.took.get(c, 0), two.seen):
                    return False
                if c in one.next and c in two.next:
                    pairs.append((one.next[c], two.next[c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            one, two = self.states[a], self.states[b]
            one.seen += two.seen
            one.ended += two.ended
            for c, n in two.took.items():
                one.took[c] = one.took.get(c, 0) + n
                if c in one.next:
                    pairs.append((one.next[c], two.next[c]))
                else:
                    one.next[c] = two.next[c]

    def score_shape(self, shape: str) -> float:
        """Mean logarithm of the chance of each class; minus infinity for what no example allows."""
        at, total = 0, 0.0
        for c in shape:
            state = self.states[at]
            if c not in state.next:
                return -math.inf
            total += math.log(state.took[c] / state.seen)
            at = state.next[c]
        state = self.states[at]
        return (total + math.log(state.ended / state.seen)) / (len(shape) + 1) if state.ended else -math.inf

    def accepts(self, text: str) -> bool:
        """Whether a text is as likely as the examples are, and not plainer than all of them, as a mere number would be."""
        return len(text) >= self.shortest and self.least <= self.score_shape(text.translate(_CLASS)) <= self.most


def find_known(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and credential of what the patterns find."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def find_strings(text: str, known: list[tuple[int, int, int, str]], least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the other strings of at least so many characters that might be credentials."""
    at, covered = 0, 0  # known spans that start before the string ends, and how far they reach
    for m in re.finditer(f"[A-Za-z0-9+/_=-]{{{least},}}", text):
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][2])
            at += 1
        if covered <= m.start():
            yield m.span()


def _listed(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): one row per row.

    ``spans`` lists kind:start:end by start, then kind, in characters, joined by commas. Strings that
    only an automaton found have the kind ``format`` and are not counted; ``base_sha256`` hashes the list
    without them. A null text counts as empty. If a form has no examples, nothing is compared with it.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted({(kind, value) for text in batch.column(0).to_pylist() for _, kind, _, value in find_known(text or "")})
            yield pa.RecordBatch.from_arrays([pa.array([kind for kind, _ in found], pa.int32()),
                                              pa.array([value for _, value in found], pa.string())], ["kind", "value"])

    examples = arrow_pass(documents.select(F.col(text_col).alias("text")), learn, "kind int, value string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    examples = (examples.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= EXAMPLES)
                .withColumn("characters", F.sum(F.length("value")).over(order)).filter(F.col("characters") <= EXAMPLE_CHARACTERS)
                .select("kind", "value").collect())
    automata = [Automaton(sorted(row["value"] for row in examples if row["kind"] == form)) for form in sorted({row["kind"] for row in examples})]
    least = min((automaton.shortest for automaton in automata), default=0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_before: dict[str, bool] = {}

        def likely(value: str) -> bool:
            if value not in known_before:
                if len(known_before) >= HELD_STRINGS:
                    known_before.clear()
                known_before[value] = any(automaton.accepts(value) for automaton in automata)
            return known_before[value]

        for batch in batches:
            counts, hashes, lists = [[], [], []], [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                known = find_known(text)
                base = [span[:3] for span in known]
                other = [(a, 3, b) for a, b in find_strings(text, known, least) if likely(text[a:b])] if automata else []
                for form, column in enumerate(counts):
                    column.append(sum(span[1] == form for span in base))
                hashes.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                lists.append(_listed(sorted(base + other)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(hashes, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return arrow_pass(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), score,
                      f"doc_id {documents.schema[id_col].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
                      "base_sha256 string, spans string")
