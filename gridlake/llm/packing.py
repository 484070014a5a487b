"""Documents packed into token sequences of fixed length.

Only documents longer than a sequence are cut.  What is left is spread over
groups of bounded size; each group starts from best fit and then improves by
local search: documents move, or are exchanged one for one or two for one,
from the emptiest bin into fuller ones until it is empty.  Bins that stay
underfull meet those of other groups in a further round.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.storage import Scratch

SEQUENCE_TOKENS = 2048
# Documents that one task packs together, and the fill below which a bin is packed again.
GROUP_ITEMS, FULL_ENOUGH = 4096, 0.97
# How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
_SPACES = re.compile(r"\s\s")


class TextEncoder:
    """Token ids of a text, as unsigned 32-bit little-endian bytes.

    ``added`` are tokens that stand for themselves wherever a text holds them.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int] | None = None):
        import tiktoken

        def encoding(spaces: str) -> tiktoken.Encoding:
            return tiktoken.Encoding("text", pat_str=WORDS + spaces, mergeable_ranks=ranks, special_tokens=added or {})

        # Looking ahead matters only where white space repeats, and is slow.
        self.spaced, self.plain = encoding(r"|\s+(?!\S)|\s+"), encoding(r"|\s+")

    def encode(self, text: str) -> bytes:
        encoding = self.spaced if _SPACES.search(text) else self.plain
        return encoding.encode_to_numpy(text, allowed_special="all").tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added_tokens(path: str) -> dict[str, int]:
    """The added tokens of a tokenizer's JSON file, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


_encoders: dict[str, TextEncoder] = {}


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", *,
                 end_id: int = 0, length: int = SEQUENCE_TOKENS, added: dict[str, int] | None = None) -> DataFrame:
    """Token ids of every document and ``end_id`` after them, cut where they exceed ``length``.

    Returns ``doc_id`` (named as ``id_col``), ``piece`` (from 0), ``start``,
    ``length`` and ``ids`` (unsigned 32-bit little-endian).  Of a document that
    is cut, the first piece takes what whole sequences leave.  Null and empty
    texts hold just the end.  ``added`` tokens are found as such in the texts.
    """
    key = hashlib.sha256(repr((sorted(ranks.items()), added)).encode()).hexdigest()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(key) or _encoders.setdefault(key, TextEncoder(ranks, added))
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                n = len(ids) // 4
                stops = list(range(n % length or length, n + 1, length))
                rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip([0, *stops], stops))]
                if len(rows) > 2000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["id", "piece", "start", "length", "ids"])


class _Bins:
    """Bins under local search, with their items' lengths and bins as arrays."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bin = np.zeros(len(lengths), np.int64)
        self.free: np.ndarray = np.zeros(0, np.int64)
        self._best_fit()

    def _best_fit(self) -> None:
        free: list[int] = []
        by_free: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        present = 0  # bit k is set while some bin has k tokens free
        for item in np.argsort(-self.lengths, kind="stable").tolist():
            size = int(self.lengths[item])
            fitting = present >> size
            if fitting:
                space = size + (fitting & -fitting).bit_length() - 1
                target = by_free[space].pop()
                if not by_free[space]:
                    present ^= 1 << space
            else:
                space, target = self.capacity, len(free)
                free.append(0)
            free[target] = space - size
            by_free[space - size].append(target)
            present |= 1 << (space - size)
            self.bin[item] = target
        self.free = np.array(free, np.int64)

    def _move(self, item: int, target: int) -> None:
        self.free[self.bin[item]] += self.lengths[item]
        self.free[target] -= self.lengths[item]
        self.bin[item] = target

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring items of one bin, by size."""
        order = np.lexsort((self.lengths, self.bin))
        same = self.bin[order[1:]] == self.bin[order[:-1]]
        return order[:-1][same], order[1:][same]

    def _improve(self, source: int) -> bool:
        """One step that takes tokens out of ``source``; the fuller bin's gain raises the squared fill."""
        own = np.flatnonzero(self.bin == source)
        own = own[np.argsort(-self.lengths[own], kind="stable")]
        space = np.where(self.free < self.capacity, self.free, -1)  # emptied bins stay empty
        space[source] = -1
        for x in own:  # move
            left = np.where(space >= self.lengths[x], space, self.capacity + 1)
            target = int(left.argmin())
            if left[target] <= self.capacity:
                self._move(x, target)
                return True
        best = (0, ())
        for x in own:  # one for one
            gain = self.lengths[x] - self.lengths
            gain[gain > space[self.bin]] = 0
            y = int(gain.argmax())
            best = max(best, (int(gain[y]), ((x,), (y,))), key=lambda b: b[0])
        first, second = self._pairs()
        for x in own if len(first) else ():  # one for two
            gain = self.lengths[x] - self.lengths[first] - self.lengths[second]
            gain[gain > space[self.bin[first]]] = 0
            y = int(gain.argmax())
            best = max(best, (int(gain[y]), ((x,), (first[y], second[y]))), key=lambda b: b[0])
        for a, b in zip(own[:-1], own[1:]):  # two for one
            gain = self.lengths[a] + self.lengths[b] - self.lengths
            gain[gain > space[self.bin]] = 0
            y = int(gain.argmax())
            best = max(best, (int(gain[y]), ((a, b), (y,))), key=lambda b: b[0])
        if best[0] <= 0:
            return False
        out, back = best[1]
        target = int(self.bin[back[0]])
        for y in back:
            self._move(y, source)
        for x in out:
            self._move(x, target)
        return True

    def search(self) -> None:
        """Empty bins, the emptiest first, until no fewer can hold the items or none can be emptied."""
        least = -(-int(self.lengths.sum()) // self.capacity)
        used, stuck = len(self.free), np.zeros(len(self.free), bool)
        while used > least:
            open_bins = np.flatnonzero(~stuck & (self.free < self.capacity) & (self.free > (1 - FULL_ENOUGH) * self.capacity))
            if not len(open_bins):
                break
            source = int(open_bins[self.free[open_bins].argmax()])
            while self.free[source] < self.capacity and self._improve(source):
                pass
            stuck[source] = True
            used -= bool(self.free[source] == self.capacity)


def pack_items(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of each item, its place there, and the tokens left free in the bin."""
    bins = _Bins(lengths.astype(np.int64), capacity)
    bins.search()
    order = np.argsort(bins.bin, kind="stable")
    ends = np.cumsum(bins.lengths[order])
    first = np.append(True, np.diff(bins.bin[order]) != 0)
    place = ends - bins.lengths[order]
    offset = np.empty(len(lengths), np.int64)
    offset[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return bins.bin, offset, bins.free[bins.bin]


def pack(pieces: DataFrame, *, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces (with a ``length`` column from 1 to ``length``) into few sequences.

    Returns all columns with ``sequence_id`` and ``offset`` added, in place of
    columns of these names if there are any; a sequence's
    pieces follow each other without gaps from offset 0.  Rows may repeat or
    hold nulls in other columns.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = scratch.keep(pieces.withColumn("__item", F.monotonically_increasing_id()))
    done = numbered.where(F.col("length") >= length).select(
        *names, (-1 - F.col("__item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, turn, before = numbered.where(F.col("length") < length), 0, None
    while True:
        n = rest.count()
        groups = -(-n // GROUP_ITEMS)
        last = groups <= 1 or (before is not None and n > before / 2)
        before = n

        def place(table: pa.Table) -> pa.Table:
            table = table.sort_by("__item")
            group = table["__group"][0].as_py()
            bins, offset, free = pack_items(table["length"].to_numpy(), length)
            again = (free > (1 - FULL_ENOUGH) * length) & (not last)
            return (table.drop_columns(["__group"])
                    .append_column("sequence_id", pa.array((turn << 56) + (group << 16) + bins, pa.int64()))
                    .append_column("offset", pa.array(offset)).append_column("__again", pa.array(again)))

        packed = scratch.keep(
            rest.withColumn("__group", F.pmod(F.xxhash64("__item", F.lit(turn)), F.lit(max(groups, 1))))
            .groupBy("__group").applyInArrow(
                place, f"{schema}, __item long, sequence_id long, offset long, __again boolean"))
        done = done.union(packed.where("not __again").select(*names, "sequence_id", "offset"))
        if last:
            return done
        rest, turn = packed.where("__again").select(*names, "__item"), turn + 1


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences: where each piece lies, and a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents (``doc_id``, ``text``) as packed pieces, with a checksum instead of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    added = read_added_tokens(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = token_pieces(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), added=added)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
