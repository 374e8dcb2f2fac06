"""Token counts of word-level byte-pair encoding, without building the tokens.

A text's count is the number of symbols it starts with minus the merges that apply. Merges are
found word by word with a heap of adjacent pairs over a linked list of symbols.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tessera.llm.batches import map_identified, sums, white_space_words


def byte_characters() -> dict[int, str]:
    """How tokenizer files write each byte: printable ones as themselves, the others from U+0100 on."""
    shown = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    return shown | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in shown)}


class WordMerges:
    """Merge rules and text rules of a ``tokenizers`` JSON file whose words end in a suffix.

    Supports files that normalise by NFC, white-space folding and lower case, cut words with one
    pattern and encode them as bytes. Special strings in a text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids = model["vocab"]
        self.width = len(ids)
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left] * self.width + ids[right]] = (rank, ids[left + right])
        shown = byte_characters()
        self.first = [ids[shown[b]] for b in range(256)]
        self.last = [ids[shown[b] + model["end_of_word_suffix"]] for b in range(256)]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall
        # Unicode rules change with every version, so other words than ASCII follow the library's.
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.cut = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        specials = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Tokens of a string without white space."""
        parts = self.special.split(word) if self.special and "<" in word else [word]
        total = len(parts) - 1
        for part in parts:
            pieces = self.pieces(part.lower()) if part.isascii() else [piece for piece, _ in self.cut(self.normalize(part))]
            for piece in pieces:
                n = self.known.get(piece)
                if n is None:
                    n = self.known[piece] = self.merged_length(piece.encode())
                total += n
        return total

    def merged_length(self, data: bytes) -> int:
        """Symbols left of one piece once no adjacent pair has a merge rule."""
        n = len(data)
        if n == 1:
            return 1
        merges, width, first = self.merges, self.width, self.first
        symbols = [first[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            if rule := merges.get(symbols[i] * width + symbols[i + 1]):
                heap.append((rule[0], i, rule[1], symbols[i], symbols[i + 1]))
        heapify(heap)
        left = n
        while heap:
            _, i, merged, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            k = after[i] = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if rule := merges.get(merged * width + symbols[k]):
                    heappush(heap, (rule[0], i, rule[1], merged, symbols[k]))
            h = before[i]
            if h >= 0 and (rule := merges.get(symbols[h] * width + merged)):
                heappush(heap, (rule[0], h, rule[1], symbols[h], merged))
        return left


def count_tokens(df: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row; ``over_limit`` means more than ``limit`` tokens.

    A NULL text counts as empty: 0 bytes, 0 tokens. Repeated rows each give a row, a NULL id stays
    NULL, and other columns are not read. ``tokenizer_path`` must exist on every executor.
    """
    merges: list[WordMerges] = []

    def work(texts: pa.StringArray) -> list[pa.Array]:
        if not merges:
            merges.append(WordMerges(tokenizer_path))
        offsets, codes, words = white_space_words(texts)
        counts = np.fromiter(map(merges[0].count, words.to_pylist()), np.int64, len(words))
        merges[0].known.clear()
        n_tokens = sums(counts[codes], offsets)
        lengths = pc.binary_length(texts).cast(pa.int64())
        return [lengths, pa.array(n_tokens), pa.array(n_tokens > limit)]

    return map_identified(df, id_col, text_col, work, "n_bytes long, n_tokens long, over_limit boolean")
