"""Number of tokens under a unigram vocabulary, without building the tokens.

Aho-Corasick enumerates the vocabulary's pieces in a text, and a Viterbi pass
keeps for each position the best score and its number of pieces.  Pieces never
span a line feed, or a space that follows another character, so each distinct
word is worked out once per worker and then looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = re.compile(" *[^ \n]+| +|\n")
# A character that no piece covers scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
# Distinct words that a worker remembers before it starts afresh, and the longest of them.
MEMO_WORDS, MEMO_CHARS = 300_000, 64


class UnigramCounter(dict):
    """Token count of a word (with the spaces before it), worked out when first asked for.

    Of equally good ways to reach a position, the one whose last piece is the
    longest wins, as in unigram tokenizers.  A character without a piece costs
    one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.characters = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        n = self.count(word.replace(" ", "▁"))
        if len(word) <= MEMO_CHARS:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        best, pieces = [0.0] + [-inf] * len(text), [0] * (len(text) + 1)
        if self.characters.issuperset(text):
            for end, (size, score) in self.pieces.iter(text):
                start = end + 1 - size
                score += best[start]
                if score > best[end + 1]:
                    best[end + 1], pieces[end + 1] = score, pieces[start] + 1
            return pieces[-1]
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.pieces.iter(text):
            ending[end].append(piece)
        for end, char in enumerate(text):
            if char not in self.characters:
                ending[end].append((1, self.unknown))
            for size, score in ending[end]:
                start = end + 1 - size
                if best[start] + score > best[end + 1]:
                    best[end + 1] = best[start] + score
                    pieces[end + 1] = pieces[start] + (len(char.encode()) if score == self.unknown else 1)
        return pieces[-1]

    def count_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, _WORD.findall(" " + text))) if text else 0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


_counters: dict[str, UnigramCounter] = {}


def token_count(text: Column, pieces: list[tuple[str, float]]) -> Column:
    """Tokens in a text; 0 if it is null or empty.  ``pieces`` is a vocabulary with log scores."""
    if any("\n" in piece or "▁" in piece.lstrip("▁") for piece, _ in pieces):
        raise ValueError("a piece spans a line feed, or a space that follows another character")
    key = hashlib.sha256(repr(pieces).encode()).hexdigest()

    def count(texts: pa.Array) -> pa.Array:
        if key not in _counters:
            _counters[key] = UnigramCounter(pieces)
        return pa.array(map(_counters[key].count_text, texts.to_pylist()), pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = read_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    return docs.select("doc_id", token_count(docs["text"], pieces).alias("n_tokens"))
