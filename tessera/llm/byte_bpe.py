"""Byte-level byte-pair encoding of whole batches of text, and decoding.

Texts are cut into words, and all distinct words of a batch are encoded together: an inverted
index leads from each token pair to the places where it occurs, and merges are applied to all
those places in rank order. Only the neighbours of a merged place are looked at again.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tessera.llm.batches import encoded, gather, map_texts

#: How texts are cut before encoding; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NO_RULE = np.int32(2**31 - 1)


class ByteVocabulary:
    """Token ranks read from a rank file: one base64 token and its rank on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.cut = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def pieces(self, word: str) -> list[str]:
        """What ``word`` is cut into. Beyond ASCII, what counts as a letter changes with every Unicode version."""
        return self.find(word) if word.isascii() else [piece for piece, _ in self.cut(word)]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or ``_NO_RULE``."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], _NO_RULE)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and the offsets of each piece in it."""
        packed = pa.array(pieces, pa.string())
        ends = np.frombuffer(packed.buffers()[1], np.int32, len(pieces) + 1)
        n = int(ends[-1])
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(pieces) + 1, np.int64)
        symbols = np.full(n + 1, -1, np.int32)  # one more place, where every list ends
        symbols[:n] = self.bytes[np.frombuffer(packed.buffers()[2], np.uint8, n)]
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(ends))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        edge = np.flatnonzero(piece[1:] != piece[:-1])
        after[edge], before[edge + 1], before[0] = n, n, n
        alive = np.ones(n, bool)

        by_bytes = self.ranks(np.repeat(self.bytes, 256), np.tile(self.bytes, 256)).reshape(256, 256)
        data = np.frombuffer(packed.buffers()[2], np.uint8, n)
        rank = np.full(n + 1, _NO_RULE, np.int32)
        rank[: n - 1] = by_bytes[data[:-1], data[1:]]
        rank[edge] = _NO_RULE

        # The inverted index: rank of a pair to the places where it starts.
        starts = np.flatnonzero(rank != _NO_RULE).astype(np.int32)
        starts = starts[np.argsort(rank[starts], kind="stable")]
        found, first = np.unique(rank[starts], return_index=True)
        index = dict(zip(found.tolist(), np.split(starts, first[1:]), strict=True)) if len(found) else {}
        more: dict[int, list[int]] = defaultdict(list)
        queue = list(index)
        heapify(queue)
        while queue:
            r = heappop(queue)
            at = index.pop(r, None)
            if late := more.pop(r, None):
                at = np.array(late, np.int32) if at is None else np.concatenate([at, np.array(late, np.int32)])
            if at is None:
                continue
            at = np.unique(at[rank[at] == r])
            if not len(at):
                continue
            # Of places that overlap, as in a run of equal letters, every second one is merged. All
            # others can be merged at once: as learned merges turn every token's own bytes into that
            # token, no pair that comes about belongs before this one.
            overlaps = np.concatenate([[False], after[at[:-1]] == at[1:]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]
            gone = after[at]
            right = after[gone]
            symbols[at], after[at], before[right] = r, right, at
            alive[gone], rank[gone] = False, _NO_RULE
            left = before[at]
            rank[at], rank[left] = self.ranks(symbols[at], symbols[right]), self.ranks(symbols[left], symbols[at])
            rank[n] = _NO_RULE
            touched = np.concatenate([at, left])
            ranks = rank[touched]
            held = ranks != _NO_RULE
            for p, q in zip(touched[held].tolist(), ranks[held].tolist(), strict=True):
                if q not in more:
                    heappush(queue, q)
                more[q].append(p)
        kept = np.concatenate([np.zeros(1, np.int64), np.cumsum(alive)])
        return symbols[:n][alive], kept[ends]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of every text."""
        offsets, codes, words = spaced_words(texts)
        cut = [self.pieces(word) for word in words.to_pylist()]
        ids, ends = self.encode_pieces([piece for pieces in cut for piece in pieces])
        starts = ends[np.concatenate([[0], np.cumsum([len(pieces) for pieces in cut], dtype=np.int64)])]
        lengths = np.concatenate([[0], np.cumsum(np.diff(starts)[codes])])
        return pa.ListArray.from_arrays(pa.array(lengths[offsets].astype(np.int32)), pa.array(gather(ids, starts, codes)))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Bytes of every list of token ids."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), b"")


def spaced_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Cut texts before every single space into (offsets, codes, distinct words with their space).

    A space between two other characters that are not white space always starts a new piece of
    ``SPLIT_PATTERN``, so words can be encoded apart. Other runs of white space stay in one word.
    """
    words = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, f"{_SPACES} | {_SPACES}").to_numpy(zero_copy_only=False))
    if len(odd):
        own = pa.array([re.split(r"(?<!\s) (?!\s)", text) for text in texts.take(pa.array(odd)).to_pylist()], words.type)
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(len(odd))
        words = pa.concat_arrays([words, own]).take(pa.array(order))
    offsets, codes, distinct = encoded(words)
    # The first word of a text has no space before it.
    first = codes[offsets[:-1]]
    codes = codes.copy()
    codes[offsets[:-1]] = len(distinct) + np.arange(len(first))
    spaced = pc.binary_join_element_wise("", distinct, " ")
    return offsets, codes, pa.concat_arrays([spaced, distinct.take(pa.array(first))])


def encode_documents(df: DataFrame, rank_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``df`` with an array column of the token ids of every text; a NULL text gives an empty array.

    Rows and other columns stay as they are, except that a column named ``ids_col`` is replaced.
    ``rank_path`` must exist on every executor.
    """
    kept = df.drop(ids_col)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{ids_col}` array<int>"])
    vocabulary: list[ByteVocabulary] = []

    def work(rows: pa.RecordBatch, texts: pa.StringArray) -> pa.RecordBatch:
        if not vocabulary:
            vocabulary.append(ByteVocabulary(rank_path))
        return pa.RecordBatch.from_arrays([*rows.columns, vocabulary[0].encode(texts)], [*rows.schema.names, ids_col])

    return map_texts(kept, text_col, work, schema)
