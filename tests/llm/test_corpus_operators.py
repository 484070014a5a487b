"""Operators over whole corpora, held against brute-force versions on rows made up for the tests."""

import hashlib
import io
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlake.llm import embedding_dedup, language_model, near_dedup, packing, token_counts, web_archive
from gridlake.llm.components import connected_components
from gridlake.llm.storage import Scratch


def reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (50, 51), (51, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    want = reachable({x for link in links for x in link}, links)
    assert {r.id: r.component for r in found.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test")).count() == 0


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(60)) for _ in range(6)]
    texts = [None, "", " \t", "one two", "ONE  two", "one", *base]
    for _ in range(90):  # copies with more and more edits
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, kept string, a int")
    sets = {k: shingle_set(t, 4) for k, t in enumerate(texts)}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = reachable(sets, linked)
    found = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(s), want[k], want[k] == k) for k, s in sets.items()}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_deduplicated_on_their_own(spark):
    copied, alone, equal = "a b c d e f g h", "one two three four five six", "u v w x y z"
    rows = [(1, copied), (2, copied), (2, alone), (3, equal), (3, equal), (None, copied), (None, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter([(1, copied), (2, alone), (3, equal), (None, ""), (4, None)])


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35)]
    vectors = [(k, v.tolist()) for k, v in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0])]
    short = [(906, [3.0, 4.0]), (907, [6.0, 8.0]), (908, [3.0, 4.0, 0.0])]  # vectors link with those of their length only
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(vectors + odd + short, "vec_id long, embedding array<double>"))
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = reachable(range(len(rows)), np.argwhere(near).tolist())
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert got == {k: (int(near[k].sum()) - 1, want[k], want[k] == k) for k in range(len(rows))} | {
        k: (0, k, True) for k, _ in odd} | {906: (1, 906, True), 907: (1, 906, False), 908: (0, 908, True)}


def test_many_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LIST_VECTORS", 50)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 70)
    rng = np.random.default_rng(11)
    spread = np.array([1.0, 0.8, 0.6] + [0.05] * 13)  # near vectors differ mostly in the directions that part the lists
    base = rng.normal(size=(1000, 16)) * spread
    rows = np.concatenate([base, base + rng.normal(size=base.shape) * spread * 0.15, base[:50]]).astype(np.float32)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(
        vectors, min_cosine=0.995).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.995
    group = reachable(range(len(rows)), np.argwhere(np.triu(near, 1)).tolist())
    assert found == {k: (int(near[k].sum()) - 1, group[k]) for k in range(len(rows))}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(7)
    texts = [None, "", "it's  two\n\n spaces ", "é ☃ 12", "long " * 5000] + ["word " * rng.randint(1, 1500) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = packing.pack(packing.token_pieces(docs, ranks)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.length for r in pieces[1:]] == [2048] * (len(pieces) - 1)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 2048) + 1


def test_local_search_empties_a_bin():
    lengths = np.array([6, 4, 4, 3, 3])  # best fit: 6+4, 4+3+3
    assert len(set(packing.pack_items(lengths, 10)[0])) == 2
    rng = np.random.default_rng(8)
    for _ in range(20):
        lengths = rng.integers(1, 100, 300)
        bins, offset, free = packing.pack_items(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100
        start = packing._Bins.__new__(packing._Bins)
        start.lengths, start.capacity, start.bin = lengths, 100, np.zeros(300, np.int64)
        start._best_fit()
        assert len(set(bins)) <= len(start.free)


def test_local_search_empties_several_bins():
    lengths = np.random.default_rng(0).integers(26, 50, 400)
    best_fit = len(packing._Bins(lengths, 100).free)
    assert len(set(packing.pack_items(lengths, 100)[0])) <= best_fit - 2


def test_texts_without_words_are_scored(spark):
    texts = spark.createDataFrame([(k, None if k % 2 else "") for k in range(6)], "doc_id long, text string").coalesce(1)
    found = language_model.corpus_scores(texts, F.col("doc_id") == 5).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(k, 1, 1, 5) for k in range(6)]


class PlainKatz:
    """The same model, written as the recursive definition says, with dictionaries."""

    def __init__(self, texts, order):
        self.order, self.single, self.after = order, Counter(), [defaultdict(Counter) for _ in range(order)]
        for t in texts:
            self.single.update(t)
            padded = ["start"] * (order - 1) + t
            for k in range(order - 1, len(padded)):
                for n in range(1, order):
                    self.after[n][tuple(padded[k - n:k])][padded[k]] += 1
        by_count = [sum(c == r for c in self.single.values()) for r in range(1, 7)]
        self.words = language_model.Words(sum(self.single.values()), len(self.single), len(texts), by_count)
        self.factors = [None] + [language_model.discounts([sum(c == r for x in table.values() for c in x.values()) for r in range(1, 7)])
                                 for table in self.after[1:]]

    def seen(self, history):
        found = self.after[len(history)][history]
        return {w: float(language_model.discounted(np.array([c]), self.factors[len(history)])[0]) / (sum(found.values()) + 1)
                for w, c in found.items()}

    def chance(self, history, word):
        if not history:
            return float(self.words.probability(np.array([self.single[word]]))[0])
        if history not in self.after[len(history)]:
            return self.chance(history[1:], word)
        seen = self.seen(history)
        if word in seen:
            return seen[word]
        return (1 - sum(seen.values())) / (1 - sum(self.chance(history[1:], w) for w in seen)) * self.chance(history[1:], word)

    def score(self, t):
        padded = ["start"] * (self.order - 1) + t
        return sum(math.log10(self.chance(tuple(padded[k:k + self.order - 1]), w)) for k, w in enumerate(t))


def _made_up_texts():
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(4000)]
    return {k: " ".join(words[k * 40:k * 40 + 40]) for k in range(100)} | {100: None, 101: "never seen", 102: "", 103: "w1 w2 " * 300}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_a_plain_katz_model(spark, monkeypatch, order):
    texts = _made_up_texts()
    monkeypatch.setattr(language_model, "PARTITION_TOKENS", 500)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in language_model.corpus_scores(docs, F.col("doc_id") % 5 == 1, order=order).collect()}

    tokens = {k: [*(t or "").split(), None] for k, t in texts.items()}
    plain = PlainKatz([t for k, t in tokens.items() if k % 5 != 1], order)
    single, n = plain.single, plain.words.tokens
    assert sum(plain.chance((), w) for w in single) + plain.words.unseen * max(sum(c == 1 for c in single.values()), 1) == pytest.approx(1)
    assert len(found) == len(texts)
    for k, t in tokens.items():
        assert found[k].score == pytest.approx(plain.score(t))
        assert found[k].base_score == pytest.approx(sum(math.log10((single[w] + 1) / (n + len(single) + 1)) for w in t))
        assert (found[k].n_tokens, found[k].n_known) == (len(t), sum(single[w] > 0 for w in t))


def test_a_stored_model_scores_new_text(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "PARTITION_TOKENS", 500)
    texts = _made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    language_model.store_model(docs, str(tmp_path / "model"))
    new = {1: texts[5], 2: "w1 w1 w2 never seen w1", 3: None, 4: "never seen w1", 5: "w1 w2 w1"}
    table = spark.createDataFrame(list(new.items()), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r.score for r in language_model.model_scores(table, str(tmp_path / "model")).collect()}
    plain = PlainKatz([[*(t or "").split(), None] for t in texts.values()], 3)
    assert found == pytest.approx({k: plain.score([*(t or "").split(), None]) for k, t in new.items()})


def test_token_counts_match_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    pieces = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -5.0), ("ba", -3.5), ("aba", -6.0), ("▁▁", -4.0)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *((f"<0x{k:02X}>", -99.0) for k in range(256))], 0, True))
    counter = token_counts.UnigramCounter([*pieces, ("\x00", -99.0)])
    rng = random.Random(10)
    for _ in range(400):
        text = "".join(rng.choice("aabb é\n") for _ in range(rng.randint(1, 14)))
        assert counter.count_text(text) == len(exact.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids)
    assert counter.count_text(None) == counter.count_text("") == 0


def test_vocabularies_are_told_apart(spark):
    common = [(f"w{k}", -9.0) for k in range(1000)]
    texts = spark.createDataFrame([("ab",)], "text string")
    counts = [texts.select(token_counts.token_count(texts["text"], [*common, ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", score)])).first()[0]
              for score in (-0.5, -5.0)]
    assert counts == [2, 3]


def test_archives_round_trip(spark):
    same = "<p>" + "é" * 100
    pages = {1: None, 2: same, 3: "short", 4: same, 5: "short", 6: "x\r\n\r\ny" * 50, 7: same}
    table = spark.createDataFrame([(k, f"http://a/{k}", h) for k, h in pages.items()], "page_id long, url string, html string")
    folder = Scratch(spark, "test").root
    names = spark.createDataFrame(web_archive.write_archives(table, folder).collect(), "archive string")
    found = {r.page_id: r for r in web_archive.read_archives(names, folder).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: None, 3: None, 4: 2, 5: None, 6: None, 7: 2}
    for k, html in pages.items():
        assert found[k].payload_bytes == len((html or "").encode())
        assert found[k].record_type == "revisit" or found[k].payload == (html or "").encode()


def test_archives_are_read_from_slow_sources():
    class Slow(io.BytesIO):
        def read(self, size=-1):
            return super().read(min(size, 3))

    pages = [web_archive.record(k, "u", f"page {k}".encode() * 50, hashlib.sha256(f"page {k}".encode() * 50).hexdigest(), None, False)
             for k in range(3)]
    assert [r["page_id"] for r in web_archive.read_records(Slow(b"".join(pages)))] == [0, 1, 2]


def test_a_damaged_archive_is_noticed():
    good = web_archive.record(1, "u", b"payload", "0" * 64, None, False)
    with pytest.raises(ValueError, match="digest"):
        list(web_archive.read_records(io.BytesIO(good)))
    with pytest.raises((ValueError, zlib.error)):
        list(web_archive.read_records(io.BytesIO(good[:-20])))
