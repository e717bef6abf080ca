"""Token counts of texts that are being edited, without counting them anew.

A text is split into pre-tokens, which byte-pair merges never cross. They are the
leaves of a segment tree, some to a leaf, whose nodes hold sums of characters and
tokens. An edit splits again only from the leaf before it up to the first old
boundary that comes up again, and the sums above the changed leaves are updated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tillroll.llm.frames import map_batches, with_columns

SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPLIT = regex.compile(SPLIT)
LEAF_PIECES = 32
REMEMBERED_PIECES = 300_000
# A pre-token depends on this many characters from its end on.
_LOOKED_AT = 2


class PieceCounter:
    """Tokens of single pre-tokens under a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.encoding: tiktoken.Encoding | None = None
        self.known: dict[str, int] = {}

    @classmethod
    def load(cls, path: str) -> PieceCounter:
        lines = Path(path).read_bytes().splitlines()
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def count(self, piece: str) -> int:
        found = self.known.get(piece)
        if found is None:
            if self.encoding is None:
                # Pieces are split already; this pattern takes any as a whole, without backtracking.
                self.encoding = tiktoken.Encoding("ranked", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
            if len(self.known) >= REMEMBERED_PIECES:
                self.known.clear()
            found = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return found


class TokenTree:
    """The pre-tokens of one text with their sums; ``counted`` tells how many were counted so far."""

    def __init__(self, text: str, counter: PieceCounter) -> None:
        self.counter = counter
        self.counted = 0
        self._build(_SPLIT.findall(text), None)

    def _build(self, pieces: list[str], tokens: list[int] | None) -> None:
        if tokens is None:
            tokens = self._count(pieces)
        cuts = range(0, max(len(pieces), 1), LEAF_PIECES)
        self.leaves = [(pieces[i : i + LEAF_PIECES], tokens[i : i + LEAF_PIECES]) for i in cuts]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars = [0] * (2 * self.width)
        self.tokens = [0] * (2 * self.width)
        for i, (own, counts) in enumerate(self.leaves):
            self.chars[self.width + i] = sum(map(len, own))
            self.tokens[self.width + i] = sum(counts)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _count(self, pieces: list[str]) -> list[int]:
        self.counted += len(pieces)
        return list(map(self.counter.count, pieces))

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, leaf: int, pieces: list[str], tokens: list[int]) -> None:
        self.leaves[leaf] = (pieces, tokens)
        node = self.width + leaf
        self.chars[node], self.tokens[node] = sum(map(len, pieces)), sum(tokens)
        while node := node // 2:
            self._sum(node)

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def length(self) -> int:
        return self.chars[1]

    def text(self) -> str:
        return "".join(piece for pieces, _ in self.leaves for piece in pieces)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character place, and where that leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and start + self.chars[node] < self.length:
                start += self.chars[node]
                node += 1
        return min(node - self.width, len(self.leaves) - 1), start

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on; places beyond the end mean the end."""
        start = min(max(start, 0), self.length)
        stop = min(start + max(removed, 0), self.length)
        first, begin = self._leaf_at(max(start - _LOOKED_AT, 0))
        last, after = self._leaf_at(stop)
        old = "".join(piece for pieces, _ in self.leaves[first : last + 1] for piece in pieces)
        changed = old[: start - begin] + inserted + old[stop - begin :]
        # Boundaries at or behind the edit, as places in the changed text.
        shift = len(inserted) - (stop - start) - begin
        bounds: dict[int, tuple[int, int]] = {}
        place = after
        for at, piece in enumerate(self.leaves[last][0]):
            if place >= stop:
                bounds[place + shift] = (last, at)
            place += len(piece)
        while True:
            pieces, end, meeting = [], 0, None
            for match in _SPLIT.finditer(changed):
                if match.end() + _LOOKED_AT > len(changed) and last + 1 < len(self.leaves):
                    break
                pieces.append(match[0])
                end = match.end()
                if end in bounds:
                    meeting = bounds[end]
                    break
            if meeting or last + 1 >= len(self.leaves):
                break
            last += 1
            place = len(changed)
            for at, piece in enumerate(self.leaves[last][0]):
                bounds[place] = (last, at)
                place += len(piece)
            changed += "".join(self.leaves[last][0])
        tokens = self._count(pieces)
        kept = ([], [])
        if meeting:
            last = meeting[0]
            kept = tuple(part[meeting[1] :] for part in self.leaves[last])
        for leaf in range(first + 1, last + 1):
            self._set(leaf, [], [])
        self._set(first, pieces + kept[0], tokens + kept[1])
        if len(self.leaves[first][0]) > 8 * LEAF_PIECES:
            every = [sum((leaf[i] for leaf in self.leaves), []) for i in (0, 1)]
            self._build(*every)


def count_edited(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``documents`` (text, edits) with token counts before and after the edits.

    ``edits`` is an array of (start, removed, inserted), made one after another, each on
    the text that the one before left. A null text is empty, null edits are none, and a
    null field of an edit is 0 or empty. Added are ``n_tokens``, ``n_tokens_edited`` and
    ``n_recounted``, the pre-tokens that the edits made it count again; ``edits`` goes.
    Columns of these names are replaced.
    """
    added = "n_tokens bigint, n_tokens_edited bigint, n_recounted bigint"
    documents = documents.drop("n_tokens", "n_tokens_edited", "n_recounted")
    shared = documents.sparkSession.sparkContext.broadcast(PieceCounter.load(vocabulary_file))

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = batch.schema.get_field_index
        told = []
        for text, edits in zip(batch.column(at("text")), batch.column(at("edits")), strict=True):
            tree = TokenTree(text.as_py() or "", shared.value)
            before, counted = tree.total, tree.counted
            for edit in edits.as_py() or ():
                if edit:
                    tree.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
            told.append((before, tree.total, tree.counted - counted))
        kept = batch.drop_columns(["edits"])
        columns = [pa.array(c, pa.int64()) for c in zip(*told, strict=True)]
        names = ["n_tokens", "n_tokens_edited", "n_recounted"]
        yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, *names])

    return map_batches(documents, change, with_columns(documents.drop("edits"), added))
