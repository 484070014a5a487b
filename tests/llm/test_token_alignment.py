"""Aligned tokens, held against alignments of whole texts made by their definition."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from gridlake.llm import packing, token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return token_alignment.TokenizerPair(packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), model.read())


def random_text(rng, n):
    words = ["the", "Über", "naïve", "x1", "12345", "a,b", "\n", " ", "\t", "日本", "don't", "½", "antidisestablishment", "<|endoftext|>"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "", "  "]) for _ in range(n))


def by_definition(tokenizers, text):
    """Groups and links from all byte ranges of both tokenizers' tokens."""
    words = tokenizers.aligner()
    a = [(i, words.a_bytes[i]) for i in memoryview(words.encoder.encode(" " + text)).cast("I")]
    b = [(i, words.b_bytes[i]) for i in words.model.encode(text)]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return None
    spans = []
    for side in (a, b):
        at, spans_of = 0, []
        for token, raw in side:
            spans_of.append((token, at, at + len(raw)))
            at += len(raw)
        spans.append(spans_of)
    common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = ["|".join(",".join(str(t) for t, _, e in side if begin < e <= end) for side in spans)
              for begin, end in zip([0, *common], common)]
    links = [(t, u) for t, s, e in spans[0] for u, v, w in spans[1] if s < w and v < e]
    return len(a), len(b), groups, links


def test_fragments_join_in_any_order(tokenizers):
    rng, aligner = random.Random(1), tokenizers.aligner()
    for _ in range(40):
        text = random_text(rng, 25)
        cuts = sorted(rng.randrange(len(text) + 1) for _ in range(6))
        parts = [token_alignment.Fragment.of(text[a:b], aligner) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k:k + 2] = [parts[k].joined(parts[k + 1], aligner)]
        whole, want = parts[0].whole(aligner), by_definition(tokenizers, text)
        assert (whole.n_a, whole.n_b, whole.groups.decode().split(";")) == want[:3]
        assert Counter(whole.pairs.tolist()) == Counter((t << 32) + u for t, u in want[3])


def test_counts_over_all_documents(spark, tokenizers):
    rng = random.Random(2)
    texts = [random_text(rng, 12) for _ in range(30)] + [None, "", " ", "\n", "a▁b", "same words", "same words"]
    texts += [random_text(rng, 40) * 200, "x" * 40_000, "no spaces," * 9000, "word " * 20_000]  # longer than a chunk
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokenizers(docs, tokenizers).collect()}
    # By definition every token would meet every other one: long texts are compared by what needs no such pairs.
    short = {k: by_definition(tokenizers, t or "") for k, t in enumerate(texts) if len(t or "") < 2000}
    assert found.keys() == set(range(len(texts)))
    for k, want in short.items():
        if want is None:
            assert found[k] == (0, 0, 0, 0, 0, 0, "")
        else:
            digest = hashlib.sha256(";".join(want[2]).encode()).hexdigest()
            assert (*found[k][:4], found[k][6]) == (want[0], want[1], len(want[2]), len(want[3]), digest)
    for k in range(len(texts) - 4, len(texts)):
        whole, = tokenizers.aligner().align_texts([texts[k]])
        assert found[k][:2] == (whole.n_a, whole.n_b) and found[k][6] == hashlib.sha256(whole.groups).hexdigest()

    linked = {k: tokenizers.aligner().align_texts([t])[0].pairs.tolist() for k, t in enumerate(texts) if t and "▁" not in t}
    held = Counter(p for pairs in linked.values() for p in set(pairs))
    best = {}
    for pair, n in held.items():
        best[pair >> 32] = max(best.get(pair >> 32, 0), n)
    for k, pairs in linked.items():
        assert found[k][4:6] == (sum(held[p] == best[p >> 32] for p in pairs), sum(held[p] for p in pairs))
    assert token_alignment.align_tokenizers(docs.limit(0), tokenizers).count() == 0
    without_tokens = docs.where("text IS NULL OR text = ''")
    assert [tuple(r)[1:] for r in token_alignment.align_tokenizers(without_tokens, tokenizers).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_counting_links_frees_the_remembered_words(tokenizers):
    tokenizers.aligner().align_texts(["some words"])
    one = {name: [[1]] for name in ("docs", "n_a", "n_b", "n_groups", "sizes")}
    batch = pa.table({**one, "digests": [["d"]], "links": [[0]], "times": [[2]]})
    found = token_alignment._count_links(batch, pa.table({"pairs": [5], "held": [3], "best": [True]}))
    assert list(found.to_pylist()[0].values()) == [1, 1, 1, 1, 2, 2, 6, "d"]
    assert not token_alignment.TokenizerPair._opened
