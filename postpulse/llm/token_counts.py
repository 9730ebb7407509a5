"""Token counts that follow edits without encoding a text again.

A text is split into words, signs and spaces that never share a token, and their counts are
kept in blocks under a tree of sums. An edit splits and encodes anew only what it touches
and a little around it, up to where old and new splits meet, and corrects the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass
from postpulse.llm.personal_data import with_matches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_PARTS = 64
CACHED_PARTS = 500_000
# Parts of a count table that a task holds before it hands them on; a single text may have more.
BATCH_PARTS = 200_000
TABLE_COLUMNS = "n_tokens long, parts array<string>, part_tokens array<int>"


class PartCounter:
    """Splits texts and knows how many tokens each part has."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.encoding = tiktoken.Encoding("parts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, int] = {}

    def counts(self, parts: list[str]) -> list[int]:
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        known = self.known
        for part in set(parts).difference(known):
            known[part] = len(self.encoding.encode_ordinary(part))
        return [known[part] for part in parts]


class TokenTree:
    """The parts of one text in blocks, under a tree that sums their characters and tokens."""

    def __init__(self, text: str, counter: PartCounter) -> None:
        self.counter, self.encoded = counter, 0
        parts = counter.split(text)
        self._build(parts, self._count(parts))

    @classmethod
    def of_parts(cls, parts: list[str], counts: list[int], counter: PartCounter) -> TokenTree:
        """The tree of a text that was split and counted before; nothing is encoded."""
        tree = cls.__new__(cls)
        tree.counter, tree.encoded = counter, 0
        tree._build(parts, counts)
        return tree

    def _build(self, parts: list[str], counts: list[int]) -> None:
        self.blocks = [(parts[k:k + BLOCK_PARTS], counts[k:k + BLOCK_PARTS]) for k in range(0, len(parts), BLOCK_PARTS)] or [([], [])]
        self.leaves = 1 << (len(self.blocks) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.leaves)
        for k in range(len(self.blocks)):
            self.sums[self.leaves + k] = self._sum(k)
        for k in range(self.leaves - 1, 0, -1):
            self._add_up(k)

    def _count(self, parts: list[str]) -> list[int]:
        self.encoded += len(parts)
        return self.counter.counts(parts)

    def _sum(self, block: int) -> tuple[int, int]:
        parts, counts = self.blocks[block]
        return sum(map(len, parts)), sum(counts)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def _find(self, position: int) -> tuple[int, int, int]:
        """Block, part and start of the part that holds a position, or of the last one."""
        node, start = 1, 0
        position = min(position, self.sums[1][0] - 1)
        while node < self.leaves:
            node *= 2
            if position >= start + self.sums[node][0]:
                start += self.sums[node][0]
                node += 1
        block = node - self.leaves
        for k, part in enumerate(self.blocks[block][0]):
            if position < start + len(part):
                return block, k, start
            start += len(part)
        return block, len(self.blocks[block][0]), start

    def _step(self, block: int, part: int, by: int) -> tuple[int, int] | None:
        """The neighbouring part, over empty blocks."""
        part += by
        while not 0 <= part < len(self.blocks[block][0]):
            block += by
            if not 0 <= block < len(self.blocks):
                return None
            part = 0 if by > 0 else len(self.blocks[block][0]) - 1
        return block, part

    def replace(self, start: int, end: int, text: str) -> None:
        """Puts ``text`` in place of the characters from ``start`` to ``end``."""
        if not self.sums[1][0]:
            self.__init__(text, self.counter)
            return
        block, part, at = self._find(max(0, start - 1))
        for _ in range(2):  # how a part ends can depend on what follows the next one's first character
            if before := self._step(block, part, -1):
                block, part = before
                at -= len(self.blocks[block][0][part])
        first = block, part
        old, place, reach = [], first, at
        ahead = 8
        while True:
            behind = 0
            while place and behind < ahead:
                old.append((place, reach))
                reach += len(self.blocks[place[0]][0][place[1]])
                behind += reach > end
                place = self._step(*place, 1)
            source = "".join(self.blocks[b][0][k] for (b, k), _ in old)
            fresh = source[:start - at] + text + source[end - at:]
            parts = self.counter.split(fresh)
            if not place:
                last = len(old)
                break
            # Old and new splits agree from the first common start behind the edit on. The last
            # few parts are not looked at: their text goes on beyond what was split here.
            shift, ends, n = len(fresh) - len(source), {}, at
            for k, one in enumerate(parts):
                ends[n] = k
                n += len(one)
            last = next((k for k, (_, s) in enumerate(old[:-4]) if s >= end and s + shift in ends and s + shift > start + len(text)), None)
            if last is not None:
                parts = parts[:ends[old[last][1] + shift]]
                break
            ahead *= 2
        self._put(first, [place for place, _ in old[:last]], parts)

    def _put(self, first: tuple[int, int], gone: list[tuple[int, int]], parts: list[str]) -> None:
        counts = self._count(parts)
        touched = {first[0]: [first[1], first[1]]}
        for block, part in gone:
            span = touched.setdefault(block, [part, part])
            span[1] = part + 1
        for block, (a, b) in touched.items():
            own, numbers = self.blocks[block]
            own[a:b], numbers[a:b] = (parts, counts) if block == first[0] else ([], [])
            node = self.leaves + block
            self.sums[node] = self._sum(block)
            while node := node // 2:
                self._add_up(node)


    def edit(self, edits: list[dict]) -> None:
        """Makes edits whose places refer to the text before all of them; of two that overlap, the later one counts."""
        limit = self.sums[1][0]
        for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
            if 0 <= edit["start"] <= edit["end"] <= limit:
                self.replace(edit["start"], edit["end"], edit["text"] or "")
                limit = edit["start"]


@cache
def _counter(ranks: bytes) -> PartCounter:
    return PartCounter(ranks)


def _read_ranks(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_counts(documents: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 edits_col: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_edited, n_parts, n_encoded_again) of every row.

    ``edits_col`` holds edits of the text as structs of start, end and text, in characters of the
    original; ``n_edited`` is the number of tokens after all of them. They must not overlap;
    of those that do, the earlier one is left out. ``n_encoded_again`` counts the parts that edits made
    necessary to encode again, of ``n_parts`` in the whole text. Null texts have no tokens. ``ranks_path``
    names a file of token ranks that the driver can read, by default ``byte_bpe_50k.tiktoken`` in
    the folder TOKENIZER_DIR.
    """
    ranks = _read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks)
        for batch in batches:
            out = []
            for text, edits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if not edits:  # no tree is needed
                    parts = counter.split(text or "")
                    tokens = sum(counter.counts(parts))
                    out.append((tokens, tokens, len(parts), 0))
                    continue
                tree = TokenTree(text or "", counter)
                before, n = tree.tokens, tree.encoded
                tree.edit(edits)
                out.append((before, tree.tokens, n, tree.encoded - n))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_tokens", "n_edited", "n_parts", "n_encoded_again"])

    edits = F.col(edits_col) if edits_col else F.expr("cast(null as array<struct<start: int, end: int, text: string>>)")
    return arrow_pass(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), edits.alias("edits")), run,
                      f"doc_id {documents.schema[id_col].dataType.simpleString()}, n_tokens long, n_edited long, n_parts long, "
                      "n_encoded_again long")


def counts_after_redaction(documents: DataFrame, pattern: str, mask: str, ranks_path: str | None = None,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``token_counts`` before and after every match of ``pattern`` is replaced by ``mask``."""
    table = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    edits = F.transform("__matches", lambda m: F.struct(m["start"], m["end"], F.lit(mask).alias("text")))
    found = with_matches(table, "text", {"__matches": pattern}).withColumn("__edits", edits)
    return token_counts(found, ranks_path, edits_col="__edits")


def count_table(documents: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, parts, part_tokens): the parts of every text and their counts, to be written and edited later.

    The parts joined are the text. Null and empty texts have no parts; repeated rows stay.
    """
    ranks = _read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks)
        for batch in batches:
            split = (counter.split(text.as_py() or "") for text in batch.column(1))
            yield from _table_batches(batch.column(0), ((parts, counter.counts(parts)) for parts in split))

    return arrow_pass(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run,
                      f"doc_id {documents.schema[id_col].dataType.simpleString()}, {TABLE_COLUMNS}")


def _table_batches(ids: pa.Array, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows of a count table, given as parts, their counts and perhaps n_encoded_again, a bounded number of parts at a time."""
    held, size, first = [], 0, 0
    for k, row in enumerate(rows, 1):
        held.append(row)
        size += len(row[0])
        if size >= BATCH_PARTS or k == len(ids):
            parts, counts, *more = zip(*held)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, k - first), pa.array(map(sum, counts), pa.int64()), pa.array(parts, pa.list_(pa.string())),
                 pa.array(counts, pa.list_(pa.int32())), *(pa.array(n, pa.int64()) for n in more)],
                ["doc_id", "n_tokens", "parts", "part_tokens", "n_encoded_again"][:4 + len(more)])
            held, size, first = [], 0, k


def edit_count_table(table: DataFrame, edits: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``count_table`` after edits, with n_encoded_again: how many parts had to be encoded for them.

    ``edits`` has the columns doc_id, start, end and text, one row for each edit, in characters of the text that the
    table holds. Edits of one text must not overlap; of those that do, the earlier one is left out, as are edits that
    reach beyond the text, have a null place or name no text of the table. Texts without edits pass as they are. Write
    the result, without its last column or with it, to make further edits later.
    """
    ranks = _read_ranks(ranks_path)
    kind = table.schema["doc_id"].dataType.simpleString()
    own = (edits.where("start is not null and end is not null").groupBy("doc_id")
           .agg(F.sort_array(F.collect_list(F.struct("start", "end", "text"))).alias("edits")))
    columns = ["doc_id", "n_tokens", "parts", "part_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks)

        def edited(parts: pa.Scalar, counts: pa.Scalar, changes: pa.Scalar) -> tuple[list[str], list[int], int]:
            tree = TokenTree.of_parts(parts.as_py(), counts.as_py(), counter)
            tree.edit(changes.as_py())
            return [part for own, _ in tree.blocks for part in own], [n for _, own in tree.blocks for n in own], tree.encoded

        for batch in batches:
            yield from _table_batches(batch.column(0), map(edited, *(batch.column(k) for k in (2, 3, 4))))

    joined = table.select(*columns).join(own, "doc_id", "left")
    changed = arrow_pass(joined.where("edits is not null"), run, f"doc_id {kind}, {TABLE_COLUMNS}, n_encoded_again long")
    return changed.unionByName(joined.where("edits is null").select(*columns, F.lit(0).cast("long").alias("n_encoded_again")))
