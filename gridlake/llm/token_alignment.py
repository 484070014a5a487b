"""How two tokenizers cut the same text, and which of their tokens go together.

Both tokenizers cut a text before every single space between two words, whatever
stands around them.  What lies between such places is aligned on its own, and
remembered for the next time it is met.

A text too long for one task is cut anywhere into chunks.  A chunk knows its
words but for the first and the last, which its neighbours may continue: it is a
fragment with an open start, a closed middle and an open end.  Two neighbouring
fragments make one again, in any order of joining, so fragments meet in a tree
whose levels are spread over tasks.

How many documents hold a pair of tokens is known only for the whole corpus.
Documents are kept in batches; each batch asks once for every pair it holds.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.packing import TextEncoder, read_ranks
from gridlake.llm.storage import Scratch

# Characters per chunk of a long text, per batch of documents, and remembered by a worker.
CHUNK_CHARS, BATCH_CHARS, MEMO_CHARS = 32_768, 2_000_000, 10_000_000
# Batches of documents, and chunks, that a task decodes at once.
BATCHES_AT_ONCE, CHUNKS_AT_ONCE = 4, 256
# Neighbouring fragments that one task joins.
FAN_IN = 16
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_NO_PAIRS = np.zeros(0, np.int64)


@dataclass
class Closed:
    """Aligned words: token counts, groups as text, and a number for each linked pair of tokens."""

    n_a: int = 0
    n_b: int = 0
    groups: bytes = b""
    pairs: np.ndarray = field(default_factory=lambda: _NO_PAIRS)
    sound: bool = True  # whether both tokenizers give the text's own bytes

    def __add__(self, other: Closed) -> Closed:
        return Closed(self.n_a + other.n_a, self.n_b + other.n_b, b";".join(g for g in (self.groups, other.groups) if g),
                      np.concatenate([self.pairs, other.pairs]), self.sound and other.sound)


class WordAligner:
    """Words, each with the space before it, aligned when first met and then remembered.

    A group ends wherever tokens of both A and B end; tokens are linked when they
    share a byte.  A link is numbered by its A token's id times 2**32 plus the B
    token's.
    """

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder, self.model = TextEncoder(ranks), SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.model.get_piece_size()) for piece in [self.model.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        # A token's id as text, within its side of a group, at the end of the A side, and at the end of the group.
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.texts = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.ids)]
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}  # of each word in what follows
        self.chars, self.groups, self.links = 0, [], _NO_PAIRS
        # Tokens of A and of B, links, and whether a tokenizer fails to give the word back.
        self.numbers = np.zeros((0, 4), np.int64)

    def learn(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Align words that neither begin nor end with white space, or a single word."""
        text = " ".join(words)
        raw = (" " + text).encode()
        a = np.frombuffer(self.encoder.encode(" " + text), "<u4").astype(np.int64)
        b = np.array(self.model.encode(text), np.int64)  # adds the first space itself
        if any(raw != b"".join(map(known.__getitem__, ids.tolist())) for known, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(words) > 1:
                half = len(words) // 2
                return self.learn(words[:half]) + self.learn(words[half:])
            self.places[words[0]] = len(self.places)
            self.groups.append(b"")
            return [(np.array([[0, 0, 0, 1]]), _NO_PAIRS)]
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        repeated = np.append(False, ends[1:] == ends[:-1])
        common, ends = ends[repeated], ends[~repeated]
        # Between two neighbouring ends lies exactly one token of each side.
        links = (a[np.searchsorted(ends_a, ends)] << 32) + b[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        shown = np.concatenate([a + self.ids * (common[group_a] == ends_a), b + 2 * self.ids * (common[group_b] == ends_b)])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        texts = list(map(self.texts.__getitem__, shown[order].tolist()))

        stops = np.cumsum([len(w.encode()) + 1 for w in words])
        upto = np.stack([np.searchsorted(e, stops, "right") for e in (ends_a, ends_b, ends, [])], 1)
        cuts = [0, *(upto[:, 0] + upto[:, 1]).tolist()]
        self.groups += [b"".join(texts[x:y])[:-1] for x, y in zip(cuts[:-1], cuts[1:])]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        return [(np.diff(upto, axis=0, prepend=0), links)]

    def align(self, stretches: list[list[str]]) -> list[Closed]:
        """The words of each stretch, aligned."""
        if self.chars > MEMO_CHARS:
            self.forget()
        new = {w for words in stretches for w in words if w not in self.places}
        self.chars += sum(map(len, new)) + 50 * len(new)
        ragged = [w for w in new if w != w.strip()]
        plain = list(new.difference(ragged))
        if learnt := [part for words in [plain] * bool(plain) + [[w] for w in ragged] for part in self.learn(words)]:
            self.numbers = np.concatenate([self.numbers, *(n for n, _ in learnt)])
            self.links = np.concatenate([self.links, *(links for _, links in learnt)])
        first = np.cumsum(self.numbers[:, 2]) - self.numbers[:, 2]
        out = []
        for words in stretches:
            places = list(map(self.places.__getitem__, words))
            n_a, n_b, n_links, broken = self.numbers[places].sum(0).tolist() if words else [0] * 4
            sizes = self.numbers[places, 2] if words else _NO_PAIRS
            links = np.arange(n_links) + np.repeat((first[places] if words else _NO_PAIRS) - np.cumsum(sizes) + sizes, sizes)
            out.append(Closed(n_a, n_b, b";".join(map(self.groups.__getitem__, places)), self.links[links], not broken))
        return out

    def align_texts(self, texts: list[str | None]) -> list[Closed]:
        return self.align([_BETWEEN_WORDS.split(t) if t else [] for t in texts])


@dataclass
class Fragment:
    """A stretch of text.  Its first and last word may go on outside; without a
    place between words in it, all of it is ``head`` and ``tail`` is None."""

    head: str = ""
    closed: Closed = field(default_factory=Closed)
    tail: str | None = None

    @classmethod
    def of(cls, text: str, aligner: WordAligner) -> Fragment:
        head, *words = _BETWEEN_WORDS.split(text)
        return cls(head, aligner.align([words[:-1]])[0], words[-1]) if words else cls(head)

    def joined(self, after: Fragment, aligner: WordAligner) -> Fragment:
        """This fragment and the one that follows it, as one."""
        if self.tail is None:
            return replace(after, head=self.head + after.head)
        if after.tail is None:
            return replace(self, tail=self.tail + after.head)
        between, = aligner.align_texts([self.tail + after.head])
        return Fragment(self.head, self.closed + between + after.closed, after.tail)

    def whole(self, aligner: WordAligner) -> Closed:
        """The alignment of a fragment that is a whole text."""
        head, tail = aligner.align_texts([self.head, self.tail])
        return head + self.closed + tail


_FRAGMENT = ("row long, doc long, place int, head string, tail string, n_a long, n_b long, groups binary, pairs binary, "
             "sound boolean")
_BATCH = ("batch long, docs array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>, "
          "sizes array<int>, links array<int>, times array<int>, pairs array<long>, holders array<int>")


class TokenizerPair:
    """The files of two tokenizers, opened once by each worker that needs them."""

    _opened: dict[str, WordAligner] = {}

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.ranks, self.model = ranks, model
        self.key = hashlib.sha256(repr(sorted(ranks.items())).encode() + model).hexdigest()

    def aligner(self) -> WordAligner:
        if self.key not in self._opened:
            self._opened[self.key] = WordAligner(self.ranks, self.model)
        return self._opened[self.key]

    @classmethod
    def close(cls) -> None:
        """Free the tokenizers of this worker, and the words it remembers."""
        cls._opened.clear()


def _record_batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = []
    for name, kind in (f.split() for f in schema.split(", ")):
        inner = kind.removeprefix("array<").removesuffix(">")
        fields.append((name, kinds[kind] if inner == kind else pa.list_(kinds[inner])))
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def _batch_row(number: int, docs: list[int], aligned: list[Closed]) -> dict:
    """One row for a batch of documents; ``links`` point into the batch's own list of pairs."""
    aligned = [c if c.sound else Closed() for c in aligned]
    own = [np.unique(c.pairs, return_counts=True) for c in aligned]
    sizes = np.array([len(pairs) for pairs, _ in own])
    pairs, links, holders = np.unique(np.concatenate([p for p, _ in own]), return_inverse=True, return_counts=True)
    return {"batch": (TaskContext.get().partitionId() << 32) + number, "docs": docs,
            "n_a": [c.n_a for c in aligned], "n_b": [c.n_b for c in aligned],
            "n_groups": [c.groups.count(b";") + bool(c.groups) for c in aligned],
            "digests": [hashlib.sha256(c.groups).hexdigest() if c.groups else "" for c in aligned],
            "sizes": sizes, "links": links, "times": np.concatenate([n for _, n in own]), "pairs": pairs, "holders": holders}


def _align_documents(tokenizers: TokenizerPair):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = tokenizers.aligner(), 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy())
            inner = np.searchsorted(ends, np.arange(BATCH_CHARS, ends[-1], BATCH_CHARS)) if len(batch) else []
            cuts = np.unique([0, *inner, len(batch)]).astype(int).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                ids, texts = (column.slice(a, b - a).to_pylist() for column in batch.columns)
                yield _record_batch([_batch_row(number, ids, aligner.align_texts(texts))], _BATCH)
                number += 1
        pa.default_memory_pool().release_unused()  # an idle worker needs none of it while others work
    return align


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield _record_batch([{"row": row, "doc": doc, "place": k, "text": text[a:a + CHUNK_CHARS]}
                                 for k, a in enumerate(range(0, len(text), CHUNK_CHARS))],
                                "row long, doc long, place int, text string")
            row += 1


def _fragment_row(row: dict, place: int, f: Fragment) -> dict:
    return {"row": row["row"], "doc": row["doc"], "place": place, "head": f.head, "tail": f.tail, "n_a": f.closed.n_a,
            "n_b": f.closed.n_b, "groups": f.closed.groups, "pairs": f.closed.pairs.tobytes(), "sound": f.closed.sound}


def _fragment(row: dict) -> Fragment:
    pairs = np.frombuffer(row["pairs"], np.int64)
    return Fragment(row["head"], Closed(row["n_a"], row["n_b"], row["groups"], pairs, row["sound"]), row["tail"])


def _open_chunks(tokenizers: TokenizerPair):
    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = tokenizers.aligner()
        for batch in batches:
            for row in batch.to_pylist():
                yield _record_batch([_fragment_row(row, row["place"], Fragment.of(row["text"], aligner))], _FRAGMENT)
    return fragments


def _join_neighbours(tokenizers: TokenizerPair):
    def join(table: pa.Table) -> pa.Table:
        first, *others = table.sort_by("place").to_pylist()
        joined = _fragment(first)
        for row in others:
            joined = joined.joined(_fragment(row), tokenizers.aligner())
        return pa.Table.from_batches([_record_batch([_fragment_row(first, first["place"] // FAN_IN, joined)], _FRAGMENT)])
    return join


def _close_documents(tokenizers: TokenizerPair, first_batch: int):
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = first_batch
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                yield _record_batch([_batch_row(number, [row["doc"]], [_fragment(row).whole(tokenizers.aligner())])], _BATCH)
                number += 1
    return close


def _count_links(batch: pa.Table, answers: pa.Table) -> pa.Table:
    """The numbers of a batch's documents, from what the corpus says of each pair that the batch holds."""
    TokenizerPair.close()  # this worker may have aligned words before, and needs the memory now
    order = np.argsort(answers["pairs"].to_numpy())  # a batch lists its pairs in ascending order
    held, best = (answers[c].to_numpy()[order] for c in ("held", "best"))
    row = {name: batch[name].combine_chunks()[0] for name in batch.column_names}
    links, times = (row[c].values.to_numpy() for c in ("links", "times"))
    ends = np.append(0, np.cumsum(row["sizes"].values.to_numpy()))

    def total(each: np.ndarray) -> pa.Array:
        sums = np.append(0, np.cumsum(each * times.astype(np.int64)))
        return pa.array(sums[ends[1:]] - sums[ends[:-1]])

    return pa.table(
        [row["docs"].values, *(row[c].values for c in ("n_a", "n_b", "n_groups")), total(np.ones(len(links), np.int64)),
         total(best[links]), total(held[links]), row["digests"].values],
        ["doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens that a byte-level (A) and a sentencepiece (B) tokenizer make of a space and each text.

    Returns per row its id (named as ``id_col``); ``n_a`` and ``n_b``, its
    tokens; ``n_groups``, the stretches between places where tokens of both end;
    ``n_links``, the pairs of an A and a B token that share a byte; ``n_best``,
    the links to a partner that no other one of the A token exceeds in number of
    documents; ``count_sum``, that number over all links; and ``groups_sha256``,
    a digest of all groups.  A text that is null or empty, or that one of the
    tokenizers doesn't give back byte for byte, has no tokens: its numbers are 0
    and its digest is empty.  Rows that repeat an id count as documents of their
    own.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "token-alignment")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    long_text = F.coalesce(F.length("text") > CHUNK_CHARS, F.lit(False))
    short = scratch.keep(texts.where(~long_text).mapInArrow(_align_documents(tokenizers), _BATCH), BATCHES_AT_ONCE)

    chunks = scratch.keep(texts.where(long_text).mapInArrow(_chunks, "row long, doc long, place int, text string"), CHUNKS_AT_ONCE)
    fragments = chunks.repartition("row", "place").mapInArrow(_open_chunks(tokenizers), _FRAGMENT)
    most = chunks.agg(F.max("place")).first()[0] or 0
    while most:
        fragments = fragments.groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInArrow(_join_neighbours(tokenizers), _FRAGMENT)
        most //= FAN_IN
    # Numbered apart from the other batches.
    long = scratch.keep(fragments.mapInArrow(_close_documents(tokenizers, 1 << 31), _BATCH), BATCHES_AT_ONCE)

    batches = short.union(long)
    asked = batches.select("batch", F.explode(F.arrays_zip("pairs", "holders")).alias("x")).select("batch", "x.*")
    of_token = Window.partitionBy(F.shiftright("pairs", 32))  # at most one row for each token of B
    counts = asked.groupBy("pairs").agg(F.sum("holders").alias("held")).withColumn(
        "best", F.col("held") == F.max("held").over(of_token))
    # A task holds the answers of one batch at a time, however many batches it has.
    answers = asked.join(counts, "pairs").select(F.col("batch").alias("asker"), "pairs", "held", "best")
    return batches.drop("pairs", "holders").groupBy("batch").cogroup(answers.groupBy("asker")).applyInArrow(_count_links, (
        "doc long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )).withColumnRenamed("doc", id_col)


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` under a byte-level and a sentencepiece tokenizer."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        tokenizers = TokenizerPair(read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), model.read())
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), tokenizers)
