"""Quality of a text by a small convolutional network over its bytes.

Filters slide over all bytes of a text and, at wider steps, over how far back
the last four bytes occurred before.  Each chunk keeps every filter's strongest
response; chunks overlap by the filters' reach.  The mean of the chunks feeds
one hidden layer and a single probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.words import text_bytes

FILTERS, HIDDEN = 16, 12
# Bytes a filter sees, and places where it sees the distance to the last repeat.
WIDTH, REPEATS, LONGEST_REPEAT = 4, (0, 8, 16, 24), 24
REACH = max(REPEATS) + WIDTH
CHUNK = 512
# The classifier is fitted on at most about this many documents of each label.
FIT_DOCS, FIT_CHUNKS, EPOCHS = 500, 3, 16
# A score from here on counts as good.
THRESHOLD = 0.3


def _inputs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and repeat distances (0: none near), padded so that filters fit at every byte."""
    padded = np.zeros(len(data) + REACH, np.uint8)
    padded[:len(data)] = data
    four = np.zeros(len(padded), np.uint32)
    for k in range(4):
        four[:len(padded) - k] |= padded[k:].astype(np.uint32) << np.uint32(8 * k)
    back = np.zeros(len(padded), np.uint8)
    size = max(len(data) - 3, 0)
    for d in range(min(LONGEST_REPEAT, size - 1), 1, -1):
        np.copyto(back[d:size], np.uint8(d), where=four[d:size] == four[:size - d])
    return padded, back


class ConvNet:
    """Weights of the network; ``score`` needs nothing else."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.w = {"byte": draw(WIDTH, 256, FILTERS), "back": draw(len(REPEATS), LONGEST_REPEAT + 1, FILTERS),
                  "bias": np.zeros(FILTERS, np.float32), "hidden": draw(FILTERS, HIDDEN) * 3,
                  "hidden_bias": np.zeros(HIDDEN, np.float32), "out": draw(HIDDEN) * 3, "out_bias": np.zeros(1, np.float32)}

    def _responses(self, padded: np.ndarray, back: np.ndarray) -> np.ndarray:
        n = len(padded) - REACH
        total = np.take(self.w["byte"][0], padded[:n], 0)
        for k in range(1, WIDTH):
            total += np.take(self.w["byte"][k], padded[k:k + n], 0)
        for k, at in enumerate(REPEATS):
            total += np.take(self.w["back"][k], back[at:at + n], 0)
        return total

    def _chunk_sum(self, padded: np.ndarray, back: np.ndarray) -> np.ndarray:
        best = np.maximum.reduceat(self._responses(padded, back), np.arange(0, len(padded) - REACH, CHUNK))
        return np.maximum(best + self.w["bias"], 0).sum(0)

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(pooled @ self.w["hidden"] + self.w["hidden_bias"], 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.w["out"] + self.w["out_bias"][0], -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is good; an empty or null text has no response of any filter."""
        data, begin = text_bytes(texts)
        pooled = np.zeros((len(texts), FILTERS), np.float32)
        step = 64 * CHUNK
        for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
            if a == b:
                continue
            for at in range(a, b, step):
                # Look past the end of a stretch, and back for repeats, as if it were not cut.
                early = min(LONGEST_REPEAT, at - a)
                padded, back = _inputs(data[at - early:min(at + step + REACH, b)])
                n = min(step, b - at)
                pooled[i] += self._chunk_sum(padded[early:early + n + REACH], back[early:early + n + REACH])
            pooled[i] /= -(-(b - a) // CHUNK)
        return self._probability(pooled)

    def fit(self, chunks: list[list[bytes]], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.02) -> "ConvNet":
        """Adam on the log loss, over a few chunks of each text."""
        rng = np.random.default_rng(11)
        owner = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        inputs = [_inputs(np.frombuffer(c, np.uint8)) for text in chunks for c in text]
        of_text = np.split(np.arange(len(inputs)), np.flatnonzero(np.diff(owner)) + 1) if len(inputs) else []
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.w.items()}
        turn = 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(chunks)), max(1, len(chunks) // 64)):
                turn += 1
                grads = self._gradients([of_text[i] for i in batch], inputs, labels[batch])
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.w[k] -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-6)
        return self

    def _gradients(self, texts: list[np.ndarray], inputs: list, labels: np.ndarray) -> dict[str, np.ndarray]:
        pooled = np.zeros((len(texts), FILTERS), np.float32)
        seen = []
        for i, parts in enumerate(texts):
            for p in parts:
                padded, back = inputs[p]
                responses = self._responses(padded, back)
                at = responses.argmax(0)
                best = responses[at, np.arange(FILTERS)] + self.w["bias"]
                pooled[i] += np.maximum(best, 0) / len(parts)
                seen.append((i, padded, back, at, (best > 0) / len(parts)))
        hidden = np.maximum(pooled @ self.w["hidden"] + self.w["hidden_bias"], 0)
        error = (self._probability(pooled) - labels) / len(texts)
        to_hidden = error[:, None] * self.w["out"] * (hidden > 0)
        to_pooled = to_hidden @ self.w["hidden"].T
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        grads["out"], grads["out_bias"][0] = hidden.T @ error, error.sum()
        grads["hidden"], grads["hidden_bias"] = pooled.T @ to_hidden, to_hidden.sum(0)
        each = np.arange(FILTERS)
        for i, padded, back, at, active in seen:
            g = to_pooled[i] * active
            grads["bias"] += g
            for k in range(WIDTH):
                grads["byte"][k, padded[at + k], each] += g
            for k, skip in enumerate(REPEATS):
                grads["back"][k, back[at + skip], each] += g
        return grads


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
          text_col: str = "text") -> ConvNet:
    """Fit on a sample of labelled documents, at most about FIT_DOCS of each label.

    Rows with a null id or label are left out.  The sample depends on a hash
    of the ids only, and holds FIT_CHUNKS evenly spread chunks of each text.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    counts = {r.label: r.n for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return ConvNet()
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, FIT_DOCS / n))])
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share[F.col("label")] * 1_000_003)
    last = f"greatest(length(text) - {CHUNK}, 0)"
    parts = F.array(*[F.expr(f"substring(text, 1 + cast({last} * {k / max(FIT_CHUNKS - 1, 1)} as int), {CHUNK})")
                      for k in range(FIT_CHUNKS)])
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text <> ''")
            .join(F.broadcast(chosen), "id")  # a bounded sample
            .select("id", "label", F.array_distinct(parts).alias("parts")).orderBy("id", "parts").collect())
    weight = {label: min(1.0, FIT_DOCS / n) for label, n in counts.items()}
    net = ConvNet().fit([[p.encode()[:CHUNK + REACH] for p in r.parts] for r in rows],
                        np.array([float(r.label > 0) for r in rows], np.float32))
    # The sample evens out the labels; shift the result back to how common they are.
    good, bad = (sum(counts[k] * weight[k] for k in counts if (k > 0) == side) for side in (True, False))
    all_good, all_bad = (sum(n for k, n in counts.items() if (k > 0) == side) for side in (True, False))
    if good and bad:
        net.w["out_bias"] += np.float32(np.log(all_good / all_bad) - np.log(good / bad))
    return net


def quality(text: Column, net: ConvNet) -> Column:
    """Probability from 0 to 1 that a text is good; null counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.score(texts).astype(np.float64))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(docs["text"], net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
