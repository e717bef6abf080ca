"""Byte-pair encoding with a tokenization automaton.

The automaton accepts exactly the token sequences that the merge list produces.
It has one state per token, entered by that token's arcs. It starts with the
base symbols, every one of which may follow every other, and each merge (u, v)
adds one gadget:

* the state after u loses its arc v, since u and v must now be merged;
* a new token uv gets an arc wherever u had one;
* its state starts as a copy of the state after v, as it was before the merge.

A copy is kept as a reference to the copied state and the merge it was made at,
so the automaton grows by a constant per merge. :meth:`WordBpe.follows` resolves
an arc through these references, and a transition table keeps the answer. A word
has one accepted path; its arcs are the word's tokens, and their labels joined
again are the decoded text.

The vocabulary file is a ``tokenizers`` JSON file whose model ends words with a
suffix, and whose text is composed (NFC), lower-cased and split into words,
single digits and runs of other marks.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillroll.llm.frames import map_batches, with_columns

# The encoder remembers the words it saw last, from this many to twice as many.
REMEMBERED_WORDS = 400_000
# Stands for the end of a word; no byte letter is written like this.
_END = "\0"
_PREFIX = 3
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_CHUNKS = regex.compile(r"\P{White_Space}+")
# Separators to str.split() that are no white space in the vocabulary's patterns.
_ODD_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str, special: dict[str, int]
    ) -> None:
        self.tokens: dict[str, int] = {}
        # The longest token with each beginning of three letters; other tokens are shorter.
        self.reach: dict[str, int] = {}
        for token, number in vocabulary.items():
            if token.endswith(suffix):
                token = token.removesuffix(suffix) + _END
            self.tokens[token] = number
            if len(token) >= _PREFIX:
                start = token[:_PREFIX]
                self.reach[start] = max(self.reach.get(start, 0), len(token))
        self.size = max([*vocabulary.values(), *special.values()], default=0) + 1
        self.left = [-1] * self.size
        self.right = [-1] * self.size
        self.born = [0] * self.size
        self.cut: dict[int, int] = {}
        for time, (left, right) in enumerate(merges, 1):
            self._add_gadget(vocabulary[left], vocabulary[right], vocabulary[left + right], time)
        self.labels = [""] * self.size
        for token, number in [*vocabulary.items(), *special.items()]:
            self.labels[number] = token
        self.special = special
        self.special_pattern = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.letters = {b: c for b, c in enumerate(_byte_letters())}
        self.table: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordBpe:
        """Compile the automaton from a vocabulary file."""
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        model = file["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        return cls(model["vocab"], merges, model["end_of_word_suffix"], special)

    def _add_gadget(self, left: int, right: int, merged: int, time: int) -> None:
        self.cut[left * self.size + right] = time
        self.left[merged], self.right[merged], self.born[merged] = left, right, time

    def follows(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc ``token`` once all merges are in."""
        key = before * self.size + token
        answer = self.table.get(key)
        if answer is None:
            answer = self.table[key] = self._resolve(before, token)
        return answer

    def _resolve(self, before: int, token: int) -> bool:
        born, until = self.born, len(self.cut) + 1
        while True:
            cut = self.cut.get(before * self.size + token)
            if cut is not None and cut < until:
                return False
            if born[token] >= born[before]:
                if not born[token]:
                    return True
                # The arc was added beside that of its left part, after the merge's own cut.
                until, token = born[token] + 1, self.left[token]
            else:
                until, before = born[before], self.right[before]

    def encode_word(self, word: str) -> list[int]:
        """The one accepted path over a pre-split word, given in byte letters."""
        word += _END
        tokens, reach, follows = self.tokens, self.reach, self.follows
        path: list[tuple[int, int, int]] = []
        dead: set[tuple[int, int]] = set()
        at, before, end = 0, -1, len(word)
        size = reach.get(word[:_PREFIX], _PREFIX - 1)
        while at < end:
            size = min(size, end - at)
            while size:
                token = tokens.get(word[at : at + size])
                if (
                    token is not None
                    and (before < 0 or follows(before, token))
                    and (not dead or (at + size, token) not in dead)
                ):
                    break
                size -= 1
            if size:
                path.append((at, before, size))
                at, before = at + size, token
                size = reach.get(word[at : at + _PREFIX], _PREFIX - 1)
            elif path:
                dead.add((at, before))
                at, before, size = path.pop()
                size -= 1
            else:
                raise ValueError("the vocabulary lacks a base symbol")
        return [*[before for _, before, _ in path[1:]], before]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Tokens of a text without white space."""
        if chunk.isascii():
            # Visible ASCII characters are their own byte letters, and most chunks are one word.
            text = chunk.lower()
            pieces = [text] if text.isalpha() else _PIECES.findall(text)
            if not text.isprintable():
                pieces = map(self._in_byte_letters, pieces)
        else:
            text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            pieces = map(self._in_byte_letters, _PIECES.findall(text))
        tokens = [token for piece in pieces for token in self.encode_word(piece)]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _in_byte_letters(self, piece: str) -> str:
        return "".join(map(self.letters.__getitem__, piece.encode()))

    def _encode_plain(self, text: str) -> bytes:
        known = self.known
        odd = any(mark in text for mark in _ODD_SEPARATORS)
        out = []
        for chunk in _CHUNKS.findall(text) if odd else text.split():
            tokens = known.get(chunk)
            if tokens is None:
                tokens = self.known_before.get(chunk) or self._encode_chunk(chunk)
                if len(chunk) <= 64:
                    if len(known) >= REMEMBERED_WORDS:
                        self.known_before, self.known = known, {}
                        known = self.known
                    known[chunk] = tokens
            out.append(tokens)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """The token numbers of a whole text; special tokens written in it are kept as such."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return np.frombuffer(self._encode_plain(text), dtype="<u4")
        out, at = [], 0
        for match in self.special_pattern.finditer(text):
            out.append(self._encode_plain(text[at : match.start()]))
            out.append(np.array([self.special[match[0]]], dtype="<u4").tobytes())
            at = match.end()
        out.append(self._encode_plain(text[at:]))
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, tokens: np.ndarray) -> str:
        """The labels of the tokens' arcs, with a space between two."""
        return " ".join(map(self.labels.__getitem__, tokens.tolist()))


def encode_texts(texts: DataFrame, vocabulary_file: str, column: str = "text") -> DataFrame:
    """``texts`` with a column ``token_ids``; a null text has no tokens.

    A column of that name in ``texts`` is replaced. The vocabulary has a fixed
    size and is sent to every executor once.
    """
    kept = texts.drop("token_ids")
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(WordBpe.load(vocabulary_file))

    def change(batch: pa.RecordBatch):
        coder = shared.value
        at = batch.schema.get_field_index(column)
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            tokens = [coder.encode(text or "") for text in part.column(at).to_pylist()]
            offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            values = pa.array(np.concatenate(tokens).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), values)],
                [*part.schema.names, "token_ids"],
            )

    return map_batches(kept, change, with_columns(kept, "token_ids array<int>"))
