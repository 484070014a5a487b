"""Katz backoff scores of all documents, from counts of word sequences over the corpus.

The corpus is read once into batches of texts.  Each batch asks the count
tables, which are partitioned by hash, for its words, then for its word pairs,
and so on up to the model's order, and gets their totals over the whole training
text back.  A batch asks for each sequence once, however often it holds it, so
frequent words crowd no partition; a context with a large share of the text is
spread over several.  A batch that is alone in holding a context counts what
follows it by itself.  Where it is alone only in holding a sequence's last words,
it reports its count without asking for a total.

A sequence seen r times in training counts as less by its Good-Turing discount.
What a context saves that way, it hands to the words not seen after it, in
proportion to their probabilities after the context without its first word; the
backoff weights make each context's probabilities add up to one.  Likewise the
words seen in training leave a share to unseen words, of which there are taken
to be as many as words seen once.

``store_model`` writes the count tables, and ``model_scores`` scores other text
with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.storage import Scratch
from gridlake.llm.words import hashed_words, mix

# Text per batch, and training tokens per partition of the count tables.
BATCH_BYTES, PARTITION_TOKENS = 5_000_000, 800_000
# Counts above this are not discounted.
DISCOUNTED = 5
# So much of a word's hash tells it apart from others after the same context.
WORD_BYTES = 6
# Stand-ins for the end of a text, and for its start as a context.
END, START = np.uint64(1), np.uint64(2)


def _packed(values: np.ndarray) -> bytes:
    """Compressed with all first bytes together, then all second ones, and so on."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Keys in rising order, as differences."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "u8"), dtype=np.uint64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row after the other, as each holds a batch of texts."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def discounts(types: list[int]) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED, from the number of types seen 1, 2, ... times.

    Good-Turing as Katz uses it.  Where the corpus is too small for a proper
    estimate, half a count is taken off instead.
    """
    n = [0, *types]
    out = np.array([0.0] + [(r - 0.5) / r for r in range(1, DISCOUNTED + 1)])
    if all(n[1:]):
        most = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        turing = [((r + 1) * n[r + 1] / n[r] / r - most) / (1 - most) if most != 1 else 0 for r in range(1, DISCOUNTED + 1)]
        out[1:] = [t if 0 < t < 1 else d for t, d in zip(turing, out[1:])]
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


class Words:
    """Probabilities of single words, given totals over the training text."""

    def __init__(self, tokens: int, types: int, docs: int, by_count: list[int]):
        self.tokens, self.types, self.docs = tokens, types, docs
        self.factors = discounts(by_count)
        saved = sum((1 - self.factors[r]) * r * by_count[r - 1] for r in range(1, DISCOUNTED + 1))
        # One further count keeps a share for unseen words in any corpus.
        self.unseen = (saved + 1) / (tokens + 1) / max(by_count[0], 1)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.factors) / (self.tokens + 1), self.unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + 1 * (self.types + 1)))


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of texts: its documents, its distinct words and its tokens."""
    part, n = TaskContext.get().partitionId(), 0
    for rows in batches:
        sizes = np.cumsum([0, *(len(t) if t else 0 for t in rows.column(1).to_pylist())])
        inner = np.searchsorted(sizes, np.arange(BATCH_BYTES, sizes[-1], BATCH_BYTES))
        cuts = np.unique([0, *inner.tolist(), len(rows)]).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            some = rows.slice(a, b - a)
            words, first = hashed_words(some.column(1))
            words = np.insert(words, first[1:], END)  # each text ends with one
            length = np.diff(first) + 1
            vocabulary, tokens = np.unique(words, return_inverse=True)
            training = np.asarray(some.column(2).to_pylist(), bool)
            counts = np.bincount(tokens[np.repeat(training, length)], minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + n]), pa.array([some.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([_packed(training)]), pa.array([_packed(length)]), pa.array([_packed_keys(vocabulary)]),
                 pa.array([_packed(counts)]), pa.array([_packed(tokens.astype(np.uint32))]), pa.array([int(counts.sum())]),
                 pa.array([int(training.sum())])],
                ["batch", "docs", "training", "length", "words", "counts", "tokens", "n_tokens", "n_docs"])
            n += 1


_BATCH = ("batch long, docs array<long>, training binary, length binary, words binary, counts binary, tokens binary, "
          "n_tokens long, n_docs long")


def _word_requests(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = _unpacked_keys(row["words"]), _unpacked(row["counts"], "i8")
            part = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(int)
            cut = np.searchsorted(part, np.arange(parts + 1))
            yield pa.RecordBatch.from_pylist([
                {"part": k, "batch": row["batch"], "words": words[a:b].tobytes(), "counts": _packed(counts[a:b])}
                for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a], pa.schema([
                    ("part", pa.int32()), ("batch", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]))
    return ask


def _by_count(totals: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()


def _word_totals(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct words, their total counts, and the places of each request's words among them."""
    asked = [np.frombuffer(w, np.uint64) for w in requests["words"].to_pylist()]
    words, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([_unpacked(c, "i8") for c in requests["counts"].to_pylist()])
    totals = np.zeros(len(words), np.int64)
    np.add.at(totals, place, counts)
    return words, totals, np.split(place, np.cumsum([len(a) for a in asked])[:-1])


def _marked(totals: np.ndarray, places: list[np.ndarray]) -> list[bytes]:
    """The totals at each request's places, doubled, and one more where no other request has the same place."""
    marked = 2 * totals + (np.bincount(np.concatenate(places), minlength=len(totals)) == 1)
    return [_packed(marked[p]) for p in places]


def _answer_words(requests: pa.Table) -> pa.Table:
    """The total count of every word asked for, in the order of each request."""
    _, totals, places = _word_totals(requests)
    return _replies(requests, {"totals": _marked(totals, places)}, [int((totals > 0).sum()), *_by_count(totals)])


def _merged_words(requests: pa.Table) -> pa.Table:
    """One row with the counts of all words seen in training."""
    words, totals, _ = _word_totals(requests)
    return pa.table({"part": requests["part"][:1], "batch": pa.nulls(1, pa.int64()),
                     "words": [words[totals > 0].tobytes()], "counts": [_packed(totals[totals > 0])]})


def _replies(requests: pa.Table, columns: dict[str, list[bytes]], stats: list[int]) -> pa.Table:
    """Answers to all requests but those rows that are a stored model's counts, and the partition's own figures once."""
    out = pa.table({"batch": requests["batch"], "part": requests["part"], **{k: pa.array(v, pa.binary()) for k, v in columns.items()},
                    "stats": pa.array([stats] + [None] * (len(requests) - 1), pa.list_(pa.int64()))})
    return out.filter(out["batch"].is_valid())


class Model:
    """What every task has to know of the training text: totals and discounts, but no counts of single sequences."""

    def __init__(self, words: Words, parts: int):
        self.words, self.parts = words, parts
        # Discounts of single words, of pairs, and so on.
        self.factors = [words.factors]


class _Grams:
    """The distinct word sequences of one length in a batch.

    ``place`` has the sequence that each token ends.  ``context`` and ``shorter``
    point to the sequences, shorter by one, without the last and the first word.
    ``counts`` are from the batch's own training text, ``totals`` from all of it;
    ``alone`` tells which sequences no other batch holds.
    One more entry, at the end of all but ``place``, is the start of a text.
    """

    def __init__(self, place, keys, last, context, shorter, counts, docs):
        self.place, self.docs = place, docs
        self.keys, self.last = np.append(keys, START), np.append(last, 0)
        self.context, self.shorter, self.counts = context, shorter, np.append(counts, docs)
        self.totals = self.alone = self.saved = self.covered = None

    def learn(self, asked, answers: list[dict], docs: int) -> None:
        """Take over the answers to what was asked; of all else the batch's own counts are the totals."""
        marked = np.concatenate([_unpacked(a["totals"], "i8") for a in answers])
        self.totals, self.alone = self.counts.copy(), np.ones(len(self.counts), bool)
        self.totals[asked], self.alone[asked] = marked // 2, marked % 2 == 1
        self.totals[-1], self.alone[-1] = docs, False

    def longer(self, words: np.ndarray, begin: np.ndarray, training: np.ndarray) -> _Grams:
        n = len(self.keys)
        before = np.roll(self.place, 1).astype(np.int64)
        before[begin] = n - 1
        grams, place = np.unique(before * n + self.place, return_inverse=True)
        context, shorter = grams // n, grams % n
        last = self.last[shorter]
        return _Grams(place.astype(np.uint32), mix(mix(self.keys[context]) + words[last]), last, context, np.append(shorter, n - 1),
                      np.bincount(place[training], minlength=len(grams)), self.docs)


class _Questions:
    """What a batch has to ask about its sequences of one length, in the order in which it asks."""

    def __init__(self, contexts: _Grams, grams: _Grams, words: np.ndarray, model: Model, everything: bool):
        parts, n = model.parts, len(contexts.keys)
        ask = (contexts.totals > 0) & (everything | ~contexts.alone)
        self.known = ~ask[grams.context]
        asked = np.flatnonzero(~self.known)
        context = grams.context[asked]
        # A context with a large share of the text asks in several partitions.
        spread = 1 + contexts.totals * parts // max(model.words.tokens, 1)
        used = np.unique(context)
        slot_context = np.repeat(used, spread[used])
        first = np.zeros(n, np.int64)
        first[used] = np.cumsum(spread[used]) - spread[used]
        share = np.arange(len(slot_context)) - first[slot_context]
        keys = mix(contexts.keys[slot_context] + mix(share.astype(np.uint64)))
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((keys, part))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        slot = rank[first[context] + (words[grams.last[asked]] % spread[context].astype(np.uint64)).astype(np.int64)]
        by_slot = np.argsort(slot, kind="stable")
        asked, slot = asked[by_slot], slot[by_slot]
        # No other batch can hold a sequence if none holds it without its first word.
        own = contexts.alone[grams.shorter[asked]] & (not everything)
        report = own & (grams.counts[asked] > 0)
        self.grams, self.reported = asked[~own], asked[report]
        self.slot_context, self.slot_key, self.slot_part = slot_context[order], keys[order], part[order]
        # Only what training may not have seen after its context needs the context's backoff weight.
        unsure = np.zeros(n, np.int64)
        unsure[grams.context[asked[grams.counts[asked] == 0]]] = 1
        # For each slot, the sequences with and without a question, and whether the weight is needed.
        self.per_slot = np.stack([np.bincount(slot[~own], minlength=len(order)), np.bincount(slot[report], minlength=len(order)),
                                  unsure[self.slot_context]], 1)


class _Batch:
    """A batch of texts with all that is known of its sequences so far."""

    def __init__(self, row: dict, model: Model, everything: bool = False):
        self.model, self.everything = model, everything
        self.words = _unpacked_keys(row["words"])
        self.length, self.training = _unpacked(row["length"], "i8"), _unpacked(row["training"], "?")
        self.begin = np.cumsum(self.length) - self.length
        self.learned = np.repeat(self.training, self.length)
        n = len(self.words)
        single = _Grams(_unpacked(row["tokens"], "u4"), self.words, np.arange(n), None, None,
                        _unpacked(row["counts"], "i8"), int(self.training.sum()))
        single.learn(np.arange(n), row["answers1"], model.words.docs)
        self.levels = [single]
        while f"answers{len(self.levels) + 1}" in row:
            self._learn(row[f"answers{len(self.levels) + 1}"])

    def next(self) -> tuple[_Grams, _Questions]:
        """The sequences longer by one word, and what to ask about them."""
        grams = self.levels[-1].longer(self.words, self.begin, self.learned)
        return grams, _Questions(self.levels[-1], grams, self.words, self.model, self.everything)

    def _learn(self, answers: list[dict]) -> None:
        grams, q = self.next()
        grams.learn(q.grams, answers, self.model.words.docs)
        totals = grams.totals[:-1]
        if "seen" in answers[0]:
            shorter, longer = self.model.factors[len(self.levels) - 1:len(self.levels) + 1]
            n, own = len(self.levels[-1].keys), np.flatnonzero(q.known & (totals > 0))
            context, found = grams.context[own], totals[own]
            seen = np.concatenate([_unpacked(a["seen"], "i4").reshape(-1, DISCOUNTED) for a in answers])
            grams.saved = np.bincount(context, found - discounted(found, longer), n) + np.bincount(
                q.slot_context, seen @ ((1 - longer[1:]) * np.arange(1, DISCOUNTED + 1)), n)
            grams.covered = np.bincount(context, discounted(self.levels[-1].totals[grams.shorter[own]], shorter), n) + np.bincount(
                q.slot_context, np.concatenate([_unpacked(a["covered"], "f8") for a in answers]), n)
        self.levels.append(grams)

    def chances(self) -> np.ndarray:
        """The probability of every token after the words before it, from the shortest context to the longest."""
        chance = self.model.words.probability(self.levels[0].totals)
        shorter_size = self.model.words.tokens + 1
        for contexts, grams, factors in zip(self.levels, self.levels[1:], self.model.factors[1:]):
            # Each context counts one follower more, so that it always has a share to hand down.
            size = contexts.totals + 1
            left = np.maximum(1 - grams.covered / shorter_size, 1e-12)
            backoff = np.where(contexts.totals > 0, (grams.saved + 1) / size / left, 1.0)
            found = grams.totals[:-1]
            chance = np.append(np.where(found > 0, discounted(found, factors) / size[grams.context],
                                        backoff[grams.context] * chance[grams.shorter[:-1]]), 1.0)
            shorter_size = size[grams.shorter]
        return chance[self.levels[-1].place]


_REQUEST = ("part int, batch long, slots binary, per_slot binary, followers binary, counts binary, shorter binary, own array<long>")


def _requests(model: Model, everything: bool):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Batch(row, model, everything)
            grams, q = b.next()
            keys = b.words[grams.last[q.grams]].view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
            counts, shorter = grams.counts.astype(np.int32), b.levels[-1].totals[grams.shorter]
            own, home = _by_count(grams.counts[:-1][q.known]), row["batch"] % model.parts
            ends = np.append([[0, 0]], np.cumsum(q.per_slot[:, :2], 0), 0)
            cut = np.searchsorted(q.slot_part, np.arange(model.parts + 1))
            for k, (first, last) in enumerate(zip(cut[:-1], cut[1:])):
                if last > first or k == home:
                    (a, c), (z, d) = ends[first], ends[last]
                    some = np.append(q.grams[a:z], q.reported[c:d])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k], pa.int32()), pa.array([row["batch"]]), pa.array([_packed_keys(q.slot_key[first:last])]),
                         pa.array([_packed(q.per_slot[first:last])]), pa.array([keys[a:z].tobytes()]),
                         pa.array([_packed(counts[some])]), pa.array([_packed(shorter[some])]),
                         pa.array([own if k == home else None], pa.list_(pa.int64()))],
                        ["part", "batch", "slots", "per_slot", "followers", "counts", "shorter", "own"])
    return ask


class _Counts:
    """All that was asked of or reported to one partition, with totals.

    Each context, and each sequence asked for, comes once; the reported ones follow.
    """

    def __init__(self, requests: pa.Table):
        slots = [_unpacked_keys(x) for x in requests["slots"].to_pylist()]
        self.slots, slot = np.unique(np.concatenate(slots), return_inverse=True)
        self.slots_of = np.split(slot, np.cumsum([len(x) for x in slots])[:-1])
        per_slot = [_unpacked(x, "i8").reshape(-1, 3) for x in requests["per_slot"].to_pylist()]
        asked = [np.repeat([True, False], x[:, :2].sum(0)) for x in per_slot]
        self.unsure = [x[:, 2:] for x in per_slot]
        per_slot, sizes = np.concatenate(per_slot), [int(x.sum()) for x in asked]
        asked = np.concatenate(asked)
        counts = np.concatenate([_unpacked(x, "i4") for x in requests["counts"].to_pylist()])
        shorter = np.concatenate([_unpacked(x, "i8") for x in requests["shorter"].to_pylist()])
        owner = np.repeat(slot, per_slot[:, 0])
        words = np.zeros((len(owner), 8), np.uint8)
        words[:, :WORD_BYTES] = np.frombuffer(b"".join(requests["followers"].to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
        _, first, place = np.unique(mix(self.slots[owner] + mix(words.view(np.uint64)[:, 0])), return_index=True, return_inverse=True)
        totals = np.zeros(len(first), np.int64)
        np.add.at(totals, place, counts[asked])
        self.followers = words[first, :WORD_BYTES]
        self.totals = np.append(totals, counts[~asked])
        self.shorter = np.append(shorter[asked][first], shorter[~asked])
        self.owner = np.append(owner[first], np.repeat(slot, per_slot[:, 1]))
        self.grams_of = np.split(place, np.cumsum(sizes)[:-1])


def _answer(factors: np.ndarray):
    def answer(requests: pa.Table) -> pa.Table:
        """Totals of all sequences asked for, and what was seen after each context."""
        c = _Counts(requests)
        seen = np.zeros((len(c.slots), DISCOUNTED), np.int32)
        low = (c.totals > 0) & (c.totals <= DISCOUNTED)
        np.add.at(seen, (c.owner[low], c.totals[low] - 1), 1)
        covered = np.bincount(c.owner, np.where(c.totals > 0, discounted(c.shorter, factors), 0), len(c.slots))
        own = np.sum([_by_count(c.totals), *(x for x in requests["own"].to_pylist() if x)], axis=0)
        return _replies(requests, {"totals": _marked(c.totals, c.grams_of), "seen": [_packed(seen[p] * u.astype(np.int32)) for p, u in zip(c.slots_of, c.unsure)],
                                   "covered": [_packed(covered[p] * u[:, 0]) for p, u in zip(c.slots_of, c.unsure)]}, own.tolist())
    return answer


def _merged(requests: pa.Table) -> pa.Table:
    """One row with the counts of all sequences seen in training."""
    c = _Counts(requests)
    order = np.argsort(c.owner, kind="stable")
    order = order[c.totals[order] > 0]
    per_slot = np.bincount(c.owner[order], minlength=len(c.slots))
    return pa.table({
        "part": requests["part"][:1], "batch": pa.nulls(1, pa.int64()), "slots": [_packed_keys(c.slots)],
        "per_slot": [_packed(np.stack([per_slot, 0 * per_slot, 0 * per_slot], 1))], "followers": [c.followers[order].tobytes()],
        "counts": [_packed(c.totals[order].astype(np.int32))], "shorter": [_packed(c.shorter[order])],
        "own": pa.nulls(1, pa.list_(pa.int64()))})


def _scorer(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Batch(row, model)
            known = b.levels[0].totals[b.levels[0].place]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["docs"], pa.int64()), pa.array(~b.training), pa.array(b.length),
                 pa.array(np.add.reduceat((known > 0).astype(np.int64), b.begin)),
                 pa.array(np.full(len(b.begin), model.words.tokens)), pa.array(np.add.reduceat(model.words.base(known), b.begin)),
                 pa.array(np.add.reduceat(np.log10(b.chances()), b.begin))],
                ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score


_SCORES = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_WORDS = "part int, batch long, words binary, counts binary"


@contextmanager
def _text_batches(texts: DataFrame, scratch: Scratch, files: int):
    """The texts in batches, stored by batch, so that joining the answers moves only these.

    Every step ends with a written table, so meanwhile Spark deletes a step's
    shuffle files as soon as it is done.
    """
    spark, setting = texts.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    name, before = f"text_batches_{uuid.uuid4().hex[:12]}", spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        texts.mapInArrow(_read_batches, _BATCH).write.bucketBy(files, "batch").option(
            "path", f"{scratch.root}/batches").saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.conf.set(setting, before)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _run(texts: DataFrame, order: int, stored: str | None = None, store: str | None = None) -> DataFrame | None:
    """Scores by a model of the training texts or a stored one; or, with ``store``, no scores but the model's tables."""
    if order < 2:
        raise ValueError("the order of a backoff model is at least 2")
    spark, scratch = texts.sparkSession, Scratch(texts.sparkSession, "language-model")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _text_batches(texts, scratch, files) as batches:
        if stored:
            about = spark.read.parquet(f"{stored}/about").first()
            model = Model(Words(about.tokens, about.types, about.docs, about.by_count[0]), about.parts)
            model.factors += [discounts(n) for n in about.by_count[1:]]
            parts, by_count = about.parts, about.by_count
        else:
            tokens, n_docs = batches.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
            parts = 1 + tokens // PARTITION_TOKENS

        def counted(requests: DataFrame, length: int, merge, answer, extra: str) -> DataFrame:
            if stored:
                requests = requests.unionByName(spark.read.parquet(f"{stored}/words={length}"))
            if store:
                requests.groupBy("part").applyInArrow(merge, requests.schema).write.parquet(f"{store}/words={length}")
            return scratch.keep(requests.groupBy("part").applyInArrow(answer, f"batch long, part int, totals binary, {extra}stats array<long>"))

        found = [counted(batches.select("batch", "words", "counts").mapInArrow(_word_requests(parts), _WORDS),
                         1, _merged_words, _answer_words, "")]
        if not stored:
            types, *first = _sums(found[0], DISCOUNTED + 2)
            model, by_count = Model(Words(tokens, types, n_docs, first), parts), [first]
        asking = batches.join(_answers(found[0], files, 1, "totals"), "batch")
        scoring = asking
        for length in range(2, order + 1):
            table = counted(asking.mapInArrow(_requests(model, store is not None), _REQUEST), length, _merged,
                            _answer(model.factors[length - 2]), "seen binary, covered binary, ")
            if not stored:
                by_count.append(_sums(table, DISCOUNTED + 1))
                model.factors.append(discounts(by_count[-1]))
            asking = asking.join(_answers(table, files, length, "totals"), "batch")
            scoring = scoring.join(_answers(table, files, length, "totals", "seen", "covered"), "batch")
        if store:
            w = model.words
            spark.createDataFrame([(order, w.tokens, w.types, w.docs, parts, by_count)], (
                "order int, tokens long, types long, docs long, parts long, by_count array<array<long>>")).write.parquet(f"{store}/about")
            return None
        return scratch.keep(scoring.mapInArrow(_scorer(model), _SCORES))


def _answers(table: DataFrame, files: int, length: int, *columns: str) -> DataFrame:
    """All partitions' answers to each batch, in the order of its questions."""
    return table.repartition(files, "batch").groupBy("batch").agg(
        F.sort_array(F.collect_list(F.struct("part", *columns))).alias(f"answers{length}"))


def _sums(table: DataFrame, n: int) -> list[int]:
    found = table.where("stats is not null").agg(*[F.sum(F.col("stats")[k]) for k in range(n)]).first()
    return [x or 0 for x in found]


def _texts(docs: DataFrame, training: Column, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), training.alias("training"))


def corpus_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 3) -> DataFrame:
    """Log10 probability of every text, learned from those that are not held out.

    A word's probability depends on the ``order - 1`` words before it.  Returns
    ``doc_id`` (named as ``id_col``), ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (single words,
    one added to each count) and ``score``.  A text is its words in lower case
    and one end; a null text is empty.  Where ``held_out`` is null, the text is
    held out.  An empty table gives no rows.
    """
    training = F.coalesce(~held_out, F.lit(False))
    return _run(_texts(docs, training, id_col, text_col), order).withColumnRenamed("id", id_col)


def store_model(docs: DataFrame, path: str, text_col: str = "text", order: int = 3) -> None:
    """Write the count tables of a model of all texts to a new folder.

    There is one table for each length of word sequences, partitioned by hash
    of the context, and ``about`` with the totals that the discounts need.
    """
    _run(_texts(docs.withColumn("__id", F.lit(0)), F.lit(True), "__id", text_col), order, store=path)


def model_scores(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts by the model stored at ``path``; columns as in ``corpus_scores``, with all texts held out."""
    order = docs.sparkSession.read.parquet(f"{path}/about").first().order
    return _run(_texts(docs, F.lit(False), id_col, text_col), order, stored=path).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return corpus_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
