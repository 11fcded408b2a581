"""Byte-pair encoding as a bounded-lookahead transducer, and its inverse.

Merging text from left to right, a token is final as soon as no merge further
right can still reach it.  How far that reach goes follows from the merge list
alone (:func:`sufficient_lookahead`), so a word of any length is encoded
through a window of constant size.  Decoding feeds token ids to a small state
machine that turns bytes into text as soon as a character is complete."""

from __future__ import annotations

import codecs
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.frames import slices
from loomkit.session import ship_package

END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Characters that str.split() takes for white space although they are not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
#: Words, and parts of words, remembered per worker before the memory is emptied; each takes
#: some 150 bytes.
REMEMBERED = 200_000
#: A pair of token ids, or a merge's rank and result, in one integer.
BITS = 20
MASK = (1 << BITS) - 1
NEVER = 1 << 60
#: Longest word that is remembered; longer ones are streamed.
SHORT = 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    itself where printable, otherwise the next free one from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols beyond a token's end that can still decide whether it lasts.

    A token is lost only to an earlier-ranked merge with what follows it, and
    that neighbour must itself last until then; its own last part must have
    lasted before that.  Both are known from the merges ranked earlier, so one
    pass in rank order finds the longest such chain."""
    taken: dict[str, int] = {}
    formed: dict[str, int] = {}

    def reach(token: str) -> int:
        return max(taken.get(token, 0), formed.get(token, 0))

    for left, right in merges:
        beyond = reach(right)
        size = len(right.removesuffix(END))
        whole = left + right
        formed[whole] = max(formed.get(whole, 0), beyond, reach(left) - size)
        taken[left] = max(taken.get(left, 0), size + beyond)
    return max([0, *taken.values(), *formed.values()])


def packed(ids: Iterable[int]) -> bytes:
    """Token ids as the bytes of an int32 array."""
    return array("i", ids).tobytes()


class Remembered(dict):
    """Packed token ids of short texts, found by ``find`` on first use."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, text: str) -> bytes:
        ids = self.find(text)
        if len(text) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = ids
        return ids


class WordBpe:
    """Encoder and decoder of a lower-casing word-level BPE vocabulary, read from a
    tokenizer JSON file: NFC, white space dropped, byte-level letters, word ends marked."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        self.merges = {self.ids[a] << BITS | self.ids[b]: i << BITS | self.ids[a + b]
                       for i, (a, b) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 4 * (self.lookahead + max(len(t) for t in self.ids))
        self._setup()

    def _setup(self) -> None:
        self.letters = byte_letters()
        self.bytes = {c: b for b, c in enumerate(self.letters)}
        self.inner = [self.ids[c] for c in self.letters]
        self.final = [self.ids[c + END] for c in self.letters]
        self.sizes = {i: len(t.removesuffix(END)) for t, i in self.ids.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words, self.parts = Remembered(self._word), Remembered(self._piece)

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in
                ("ids", "special", "tokens", "merges", "lookahead", "window")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._setup()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        if "<|" not in text:
            return np.frombuffer(self._plain(text), np.int32)
        return np.frombuffer(b"".join(
            packed([self.special[part]]) if part in self.special else self._plain(part)
            for part in self.split_special.split(text)), np.int32)

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        odd = any(c in text for c in NOT_SPACE)
        return b"".join(map(self.words.__getitem__, SPACE.split(text) if odd else text.split()))

    def _word(self, word: str) -> bytes:
        lower = word.replace("Σ", "σ").lower()
        return self.parts[lower] if lower.isalpha() else b"".join(map(self.parts.__getitem__, PIECES.findall(lower)))

    def _piece(self, piece: str) -> bytes:
        if len(piece) > SHORT:
            return packed(self.stream(self._symbols(piece)))
        raw = piece.encode()
        return packed(self._merged_short([*map(self.inner.__getitem__, raw[:-1]), self.final[raw[-1]]]))

    def _symbols(self, piece: str) -> Iterator[int]:
        last = len(piece) - 1
        for i, char in enumerate(piece):
            raw = char.encode()
            yield from map(self.inner.__getitem__, raw[:-1])
            yield (self.final if i == last else self.inner)[raw[-1]]

    def stream(self, symbols: Iterator[int]) -> Iterator[int]:
        """Ids of one word given as the ids of its bytes, through a window of
        fixed size."""
        held: list[int] = []
        while True:
            held += islice(symbols, self.window - len(held))
            ended = len(held) < self.window
            stable = len(held) if ended else len(held) - self.lookahead
            done = 0
            for token in self._merged(held):
                if done + self.sizes[token] > stable:
                    break
                done += self.sizes[token]
                yield token
            held = held[done:]
            if ended:
                return

    def _merged_short(self, parts: list[int]) -> list[int]:
        """Apply the merges to a few ``parts``, lowest rank first and left to right."""
        merge, never = self.merges.get, NEVER
        found = [merge(a << BITS | b, never) for a, b in zip(parts, parts[1:])]
        while found and (low := min(found)) < never:
            i = found.index(low)
            parts[i] = token = low & MASK
            del parts[i + 1], found[i]
            if i:
                found[i - 1] = merge(parts[i - 1] << BITS | token, never)
            if i < len(found):
                found[i] = merge(token << BITS | parts[i + 1], never)
        return parts

    def _merged(self, symbols: list[int]) -> list[int]:
        """The same for many parts, with the next merge kept in a queue."""
        parts, merges, n = list(symbols), self.merges, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int]] = []

        def consider(i: int, j: int) -> None:
            pair = parts[i] << BITS | parts[j]
            if pair in merges:
                heapq.heappush(queue, (merges[pair], i, pair))

        for i in range(n - 1):
            consider(i, i + 1)
        while queue:
            found, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or parts[i] < 0 or parts[i] << BITS | parts[j] != pair:
                continue
            parts[i], parts[j] = found & MASK, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                consider(i, k)
            if before[i] >= 0:
                consider(before[i], i)
        return [p for p in parts if p >= 0]

    def listed(self, ids: Iterable[int]) -> str:
        """The tokens' own strings joined by one space: what a vocabulary file
        without a decoder decodes to."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, piece by piece: bytes become characters once complete,
        a word end becomes a space."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.tokens[i]
            if token in self.special:
                yield utf8.decode(b"", True) + token
                utf8.reset()
                continue
            ends = token.endswith(END)
            yield utf8.decode(bytes(self.bytes[c] for c in token.removesuffix(END))) + " " * ends


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (token ids of the whole text) and ``decoded`` (the
    tokens read back as :meth:`WordBpe.listed` gives them), one row per row of
    ``docs``.  Null and empty texts give no ids and an empty string.

    The vocabulary file is read on the driver and broadcast; its size is fixed."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(WordBpe(tokenizer_file))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = shared.value
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in slices(texts, 1_000_000):
                ids = [bpe.encode(t) for t in texts[start:end]]
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[start:end].array, "ids": ids,
                                    "decoded": [bpe.listed(x.tolist()) for x in ids]})

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInPandas(encode, f"doc_id {kind}, ids array<int>, decoded string")


def default_tokenizer_file() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
