"""Exact token counts at every prefix of a text, by dynamic programming over prefixes.

A tokenizer that merges pairs by rank (byte-pair encoding) has a useful property: a
row of tokens is the encoding of its text exactly if each neighbouring pair is the
encoding of the two together. So the encoding of a prefix ends with one certain token,
which fits the last token of a shorter prefix, and needs one token more than that one.
Each word is solved this way, prefix by prefix, and counts of words add up.

The counts are stored beside the text. How many tokens the first n characters have, or
how much of a text fits a budget, is then read from the array: nothing is encoded again.

Supported are word tokenizers as the ``tokenizers`` library stores them: the
pre-tokenizer separates runs of letters, digits and symbols and drops white space, and
the last token of a word is marked by a suffix.
"""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Tokenizer

from salesmart.llm.common import read_table, text_or_empty

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

# Counts of this many strings are remembered per process before the memory starts afresh.
REMEMBERED = 1_500_000
# Texts are counted together up to this many characters.
BLOCK_CHARACTERS = 2_000_000

# Where a run of letters starts anew, whatever stands before it.
_BEFORE_LETTERS = regex.compile(r"(?V1)(?<=[^\p{L}\p{M}'])(?=\p{L})")

# Visible characters that stay one character in small letters and when composed.
_PLAIN = re.compile("[!-~\xa1-\u012f\u0131-\u024f]+")

_OTHER_SPACES = re.compile(r"[\t\n\v\f\r]")


class MergeRules:
    """Which tokens may stand side by side, from the ranks of a tokenizer's merges."""

    def __init__(self, vocabulary: list[str], merges: list[tuple[str, str]]) -> None:
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        if len(self.parts) < len(merges):
            raise ValueError("two merges give the same token")
        made = {a + b: rank for rank, (a, b) in enumerate(merges)}
        if any(made.get(part, -1) >= rank for rank, pair in enumerate(merges) for part in pair):
            raise ValueError("a merge comes before the merges of its parts")
        self.made = made
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        # A token whose own text is encoded otherwise never occurs.
        self.tokens = [t for t in vocabulary if t not in self.parts or not self._joined(*self.parts[t], made[t])]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens at one side of ``token`` while it was merged, each with the rank that used it up."""
        edge = [(token, math.inf)]
        while token in self.parts:
            edge.append((self.parts[token][side], self.made[token]))
            token = self.parts[token][side]
        return edge

    def _joined(self, left: str, right: str, before: float) -> bool:
        """Whether a merge of a rank under ``before`` joins the end of ``left`` to the start of ``right``."""
        for x, x_gone in self._edge(left, 1):
            for y, y_gone in self._edge(right, 0):
                rank = self.rank.get((x, y), math.inf)
                # Merges of one rank run from left to right.
                if rank < before and rank < x_gone and rank <= y_gone:
                    return True
        return False

    def _fits(self, left: str, right: str) -> bool:
        return not self._joined(left, right, math.inf)


class PrefixCounter:
    """Counts tokens at every prefix of texts, as the tokenizer in ``path`` makes them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end:
            raise ValueError(f"{path} is not a tokenizer of words with marked ends")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        steps = settings["pre_tokenizer"].get("pretokenizers", [])
        self.plain_pieces = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")).findall
        self.symbols: dict[str, str] = {}
        whole = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.whole_tokens = re.compile("|".join(whole) or r"(?!)")
        self.rules = MergeRules(list(model["vocab"]), [tuple(m) for m in model["merges"]])
        # Every ending of a token, with the token inside a word and the one that closes a word, if it is one itself.
        self.endings: dict[str, list[str | None]] = {}
        for token in self.rules.tokens:
            text = token.removesuffix(self.end)
            for start in range(len(text)):
                self.endings.setdefault(text[start:], [None, None])
            self.endings[text][text != token] = token
        # The word solved last: per prefix its tokens and last token if more follows, and its tokens if it ends there.
        self.solved, self.tokens, self.ends, self.counts = "", [0], [""], []
        self.words: dict[str, tuple[int, ...]] = {}
        self.strings = _Strings(self)

    def word(self, symbols: str) -> tuple[int, ...]:
        """Tokens of each prefix of one word, given as the byte symbols of the tokenizer."""
        known = self.words.get(symbols)
        if known is not None:
            return known
        # Prefixes shared with the word before are solved already.
        shared = 0
        for a, b in zip(symbols, self.solved):
            if a != b:
                break
            shared += 1
        tokens, ends, counts, endings, fits = self.tokens, self.ends, self.counts, self.endings, self.rules.fits
        del tokens[shared + 1 :], ends[shared + 1 :], counts[shared:]
        for end in range(shared + 1, len(symbols) + 1):
            inner = last = None
            start = end
            while start and (inner is None or last is None):
                start -= 1
                token = endings.get(symbols[start:end])
                if token is None:
                    break
                if inner is None and token[0] is not None and (start == 0 or fits(ends[start], token[0])):
                    inner, inner_start = token[0], start
                if last is None and token[1] is not None and (start == 0 or fits(ends[start], token[1])):
                    last = start
            tokens.append(tokens[inner_start] + 1)
            ends.append(inner)
            counts.append(tokens[last] + 1)
        self.solved = symbols
        known = self.words[symbols] = tuple(counts)
        return known

    def _plain_word(self, word: str) -> tuple[int, ...] | list[int]:
        """Tokens of each prefix of a word in small letters, by characters."""
        if word.isascii():
            return self.word(word)
        symbols = []
        for character in word:
            if character not in self.symbols:
                self.symbols[character] = self.splitter.pre_tokenize_str(character)[0][0]
            symbols.append(self.symbols[character])
        own = self.word("".join(symbols))
        return [own[end - 1] for end in accumulate(map(len, symbols))]

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """The words of a text in byte symbols, with their places in the text."""
        pieces = PreTokenizedString(text)
        pieces.normalize(self.normalizer.normalize)
        self.splitter.pre_tokenize(pieces)
        return [(symbols, place) for symbols, place, _ in pieces.get_splits("original", "char")]

    def _total(self, text: str) -> int:
        return sum(self.word(symbols)[-1] for symbols, _ in self._pieces(text))

    def _ordinary(self, text: str, before: int) -> list[int]:
        """Tokens at each prefix of a text without whole tokens, on top of ``before``."""
        counts: list[int] = []
        if _PLAIN.fullmatch(text):
            for piece in self.plain_pieces(text.lower()):
                counts += [before + n for n in self._plain_word(piece)]
                if piece[0] == "'" and piece[1:].isalpha():
                    # A short form such as 're is several words until it is complete.
                    counts[-len(piece) :] = [before + self._total(piece[:n]) for n in range(1, len(piece) + 1)]
                before = counts[-1]
            return counts
        if not (unicodedata.is_normalized("NFC", text) and all(len(c.lower()) == 1 for c in text)):
            # Cut short, a letter may lack its accent: each prefix is other words.
            for part in _BEFORE_LETTERS.split(text):
                counts += [before + self._total(part[:n]) for n in range(1, len(part) + 1)]
                before = counts[-1] if counts else before
            return counts
        for symbols, (start, end) in self._pieces(text):
            counts += [before] * (start - len(counts))
            own, piece = self.word(symbols), text[start:end]
            if piece[0] == "'" and piece[1:].isalpha():
                counts += [before + self._total(piece[:n]) for n in range(1, len(piece) + 1)]
            elif piece.isascii():
                counts += [before + n for n in own]
            else:
                at = -1
                for character in piece.lower():
                    at += len(character.encode())
                    counts.append(before + own[at])
            before += own[-1]
        return counts + [before] * (len(text) - len(counts))

    def string(self, text: str) -> list[int]:
        """Tokens at each prefix of a string without spaces."""
        counts: list[int] = []
        at = 0
        for found in self.whole_tokens.finditer(text):
            before = counts[-1] if counts else 0
            counts += self._ordinary(text[at : found.start()], before)
            after = counts[-1] if counts else 0
            # Until it is complete, the name of a whole token is ordinary text.
            counts += [before + self._total(text[at:cut]) for cut in range(found.start() + 1, found.end())]
            counts.append(after + 1)
            at = found.end()
        return counts + self._ordinary(text[at:], counts[-1] if counts else 0)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens at each prefix of each text, one after another, and where each text starts among them."""
        split = [_OTHER_SPACES.sub(" ", text).split(" ") for text in texts]
        if len(self.strings) + len(self.words) > REMEMBERED:
            self.strings, self.words = _Strings(self), {}
        # In this order, neighbours share most of their prefixes.
        for new in sorted(set(chain.from_iterable(split)).difference(self.strings), key=str.lower):
            self.strings[new]
        # A space adds no token.
        steps = [_NO_STEP.join(map(self.strings.__getitem__, strings)) for strings in split]
        starts = np.cumsum([0, *map(len, texts)])
        totals = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(steps), dtype=np.int16), dtype=np.int64)])
        return (totals[1:] - np.repeat(totals[starts[:-1]], np.diff(starts))).astype(np.int32), starts


_NO_STEP = array("h", [0]).tobytes()


class _Strings(dict):
    """Strings without spaces, each with the steps from one prefix's count to the next, as 16-bit numbers."""

    def __init__(self, counter: PrefixCounter) -> None:
        super().__init__()
        self.counter = counter

    def __missing__(self, text: str) -> bytes:
        counts = self.counter.string(text)
        steps = self[text] = array("h", map(sub, counts, [0, *counts])).tobytes()
        return steps


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of this process, which remembers strings from one task to the next."""
    return PrefixCounter(path)


def prefix_tokens(text: Column, path: str) -> Column:
    """``array<int>``: element n is the number of tokens that the first n characters of ``text`` have.

    ``path`` names the tokenizer's file, which every executor must see. No special tokens
    are added; their names inside a text count as one token, as the library reads them.
    NULL counts as the empty text, which has an empty array.
    """

    @F.arrow_udf("array<int>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(path)
        for batch in batches:
            blocks = np.cumsum(pc.utf8_length(batch).to_numpy(zero_copy_only=False)) // BLOCK_CHARACTERS
            edges = [0, *np.flatnonzero(np.diff(blocks)) + 1, len(batch)] if len(batch) else []
            for start, end in zip(edges, edges[1:]):
                values, starts = counter.texts(batch[start:end].to_pylist())
                yield pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))

    return counts(F.coalesce(text, F.lit("")))


def tokens_within(counts: Column, characters: Column | int) -> Column:
    """Tokens of the first ``characters`` characters, from the stored ``counts`` (the whole text if it is shorter)."""
    place = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(counts))
    return F.when(place > 0, F.get(counts, place - 1)).otherwise(0)


def characters_within(counts: Column, budget: int) -> Column:
    """The most characters that a text may keep from its start to have at most ``budget`` tokens."""
    fitting = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fitting), F.lit(0))


def token_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document in ``folder``, and whether it exceeds ``TOKEN_LIMIT`` tokens.

    ``tokenizers``: the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        prefix_tokens(F.col("text"), path).alias("counts"),
    )
    tokens = tokens_within(F.col("counts"), F.size("counts")).cast("long")
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > TOKEN_LIMIT).alias("over_limit"))
