"""Language of a text by compression.

Each language has a dictionary: raw text of that language that zstandard may
refer back to.  A text is cut into chunks that together hold all of it, every
chunk is compressed with every dictionary, and the language with the smallest
total wins.  The margin to the second best says how sure that is.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Training text per language, taken from at most about this many documents.
DICTIONARY_BYTES, DICTIONARY_DOCS = 30_000, 100
CHUNK = 2000
# A lead below this share of the smallest size is too narrow to decide.
MIN_MARGIN = 0.004
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")
_RESULT = "struct<lang string, score double, accepted boolean>"


def _letters(text: str) -> str:
    return _OTHER.sub(" ", text.lower()).strip()


def _chunks(text: str):
    """Stretches of equal length, so that no short rest is left at the end."""
    n = -(-len(text) // CHUNK)
    return (text[len(text) * k // n:len(text) * (k + 1) // n].encode() for k in range(n))


class CompressionClassifier:
    """Dictionaries by language, in order of preference for ties."""

    def __init__(self, samples: dict[str, str]):
        self.languages = list(samples)
        self.samples = [_letters(s).encode()[-DICTIONARY_BYTES:] for s in samples.values()]
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def _ready(self):
        if self._compressors is None:
            options = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=3, hash_log=15, chain_log=15, window_log=16,
                write_content_size=0, write_checksum=0, write_dict_id=0)
            self._compressors = []
            for sample in self.samples:
                words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(compression_params=options)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=options))
        return self._compressors

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        letters = _letters(text or "")
        if not any(map(str.isalpha, letters)) or not self.languages:
            return UNKNOWN, 0.0, False
        sizes = [0] * len(self.languages)
        for chunk in _chunks(letters):
            for k, compressor in enumerate(self._ready()):
                sizes[k] += len(compressor.compress(chunk))
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for k, s in enumerate(sizes) if k != best), default=2 * sizes[best])
        margin = (second - sizes[best]) / sizes[best]
        return self.languages[best], min(1.0, 0.5 + 2 * margin), margin >= MIN_MARGIN


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", key_col: str = "doc_id") -> CompressionClassifier:
    """Dictionaries from a sample of labelled texts, at most about DICTIONARY_DOCS a language.

    Rows with a null text or language are left out.  Which texts are taken
    depends on a hash of their key and text only.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(key_col, text_col).alias("place")).dropna()
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return CompressionClassifier({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, DICTIONARY_DOCS / n))])
    # A window from inside each text, so that a few long ones don't fill the dictionary.
    some = rows.where(F.pmod("place", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).select(
        "lang", "place", F.expr(f"substring(text, 1 + pmod(place, greatest(length(text) - {CHUNK}, 1)), {CHUNK})").alias("text"))
    texts: dict[str, list[str]] = {}
    for r in some.orderBy("place", "text").collect():
        texts.setdefault(r.lang, []).append(r.text)
    order = sorted(texts, key=lambda lang: (-counts[lang], lang))
    return CompressionClassifier({lang: "\n".join(texts[lang]) for lang in order})


def language(text: Column, model: CompressionClassifier) -> Column:
    """``lang``, ``score`` (0 to 1) and ``accepted`` (false if the margin is narrow) of a text.

    A text that is null or has no letter is ``und`` with score 0 and not accepted.
    """
    def classify(texts: pa.Array) -> pa.Array:
        found = list(map(model.classify, texts.to_pylist()))
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
             pa.array([f[2] for f in found], pa.bool_())], ["lang", "score", "accepted"])

    return F.arrow_udf(classify, _RESULT).asNondeterministic()(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(docs["text"], model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
