"""Token counts under a unigram model, with prefixes shared in a trie.

The best score of a word's first characters does not depend on what follows.
So the distinct words go into a trie whose nodes hold that score and the number
of tokens it takes; words with a common start share the work, and a word's
count is read off its last node."""

from __future__ import annotations

import gc
import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import ship_package

#: Mark of a word's start in the vocabulary.
START = "▁"
#: Trie nodes and words kept per worker before they are built anew.
MOST_NODES, MOST_WORDS = 600_000, 300_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a merge-ranked vocabulary's pieces by Zipf's law: the
    piece at rank r has a probability in proportion to 1 / (r + 1)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ranked = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
    return {piece: -math.log(r + 1) - total for r, piece in enumerate(ranked)}


class TrieCounter:
    """Counts the tokens of each word's most probable segmentation.  A character
    outside the vocabulary costs one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        self.pieces: dict = {}
        for piece, score in scores.items():
            node = self.pieces
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = score
        self.rare = min(scores.values(), default=0.0) - 10
        self._clear()

    def _clear(self) -> None:
        self.root = ({}, 0.0, 0, [(self.pieces, 0.0, 0)])
        self.nodes = 0
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        found = self.counts.get(word)
        if found is None:
            if self.nodes > MOST_NODES or len(self.counts) > MOST_WORDS:
                self._clear()
            found = self._insert(START + word)
            if len(word) <= 64:
                self.counts[word] = found
        return found

    def _insert(self, text: str) -> int:
        """Walk down the trie, adding the nodes that are not there yet.

        A node holds its children, the best score and token count up to it, and
        the pieces that have begun but may go on, latest start first."""
        node = self.root
        for depth, char in enumerate(text):
            after = node[0].get(char)
            if after is None:
                size = len(char.encode())
                score, count = node[1] + self.rare * size, node[2] + size
                going = []
                for piece, before, tokens in node[3]:
                    piece = piece.get(char)
                    if piece is not None:
                        going.append((piece, before, tokens))
                        own = piece.get("")
                        if own is not None and before + own > score:
                            score, count = before + own, tokens + 1
                after = ({}, score, count, [(self.pieces, score, count), *going])
                if depth <= 64:  # a longer word's tail is not kept
                    node[0][char] = after
                    self.nodes += 1
            node = after
        return node[2]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs``.  Words are
    split at white space; null, empty and blank texts have none."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(piece_scores(model_file))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TrieCounter(shared.value)
        gc.disable()  # the trie has no cycles, and searching it for some takes half of the time
        try:
            for frame in frames:
                words, tokens = [], []
                for text in frame["text"]:
                    found = text.split()
                    words.append(len(found))
                    tokens.append(sum(map(counter.count, found)))
                yield pd.DataFrame({"doc_id": frame["doc_id"].array, "n_words": words, "n_tokens": tokens})
        finally:
            gc.enable()

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(count, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, n_tokens long")


def default_model_file() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
