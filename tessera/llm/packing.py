"""Pack tokenised documents into sequences of one length, with little padding.

Documents are cut at multiples of the sequence length. The pieces are dealt at random to groups
of bounded size, and each group is packed by first-fit decreasing: largest piece first, into the
first sequence with room. A tournament tree over the room left finds that sequence.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import gather, map_texts, white_space_words
from tessera.llm.token_count import byte_characters
from tessera.session import checkpoint_root

#: Pieces that one task packs together, on average.
GROUP_PIECES = 20_000

#: Stands between words that are encoded in one call. Words that hold it are encoded alone.
_BETWEEN = "\x01"
#: A word of plain letters with marks around it. The tokenizer cuts such a word into these three
#: parts, unless it starts with an apostrophe, which may belong to a short form such as 's.
_MARKED_WORD = r"^(?P<before>[!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*|)(?P<letters>[a-zß-öø-ÿ]+)(?P<after>[!-/:-@\[-`{-~]*)$"


def word_ids(tokenizer: Tokenizer, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words without white space, in one array, and the offsets of each word in it.

    Words that differ only in capitals and in the marks around them share their letters' ids.
    """
    parts = pc.extract_regex(pc.utf8_lower(words), pattern=_MARKED_WORD)
    # What looks like a special string stays whole, and so do capitals beyond those of the pattern.
    plain = pc.and_(parts.is_valid(), pc.invert(pc.match_substring(words, "<|")))
    plain = pc.and_(plain, pc.match_substring_regex(words, "^[!-~À-ÖØ-öø-ÿß]+$"))
    before, letters, after = (pc.if_else(plain, part, "") for part in parts.flatten())
    n = len(words)
    other = pa.concat_arrays([before, pc.if_else(plain, "", words), after]).dictionary_encode()
    ids, starts = _encoded(tokenizer, other.dictionary.to_pylist())
    letters = letters.dictionary_encode()
    more, more_starts = _letter_ids(tokenizer, letters.dictionary.to_pylist())
    ids, starts = np.concatenate([ids, more]), np.concatenate([starts, starts[-1] + more_starts[1:]])
    first, whole, last = other.indices.to_numpy().reshape(3, n)
    codes = np.stack([first, whole, letters.indices.to_numpy() + len(other.dictionary), last], axis=1)
    lengths = np.diff(starts)[codes].sum(axis=1)
    return gather(ids, starts, codes.ravel()), np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])


def _letter_ids(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words of small letters, which need no preparation, and the offsets of each."""
    shown = {byte: char for byte, char in byte_characters().items() if byte > 127}
    tokenize = tokenizer.model.tokenize
    found = [[token.id for token in tokenize(word)] for word in "\n".join(words).encode().decode("latin-1").translate(shown).split("\n")]
    lengths = np.fromiter(map(len, found), np.int64, len(found))[: len(words)]
    return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])


def _encoded(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of different strings without white space, and the offsets of each."""
    between = tokenizer.encode(_BETWEEN, add_special_tokens=False).ids[0]
    encode = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
    ids, lengths = [], []
    for start in range(0, len(words), 20_000):
        some = words[start : start + 20_000]
        joined = encode(f" {_BETWEEN} ".join("" if _BETWEEN in word else word for word in some))
        cuts = np.flatnonzero(joined == between)
        runs = np.diff(np.concatenate([[-1], cuts, [len(joined)]])) - 1
        joined = np.delete(joined, cuts)
        if alone := [i for i, word in enumerate(some) if _BETWEEN in word]:
            parts = np.split(joined, np.cumsum(runs)[:-1])
            for i in alone:
                parts[i] = encode(some[i])
            joined, runs = np.concatenate(parts), np.array([len(part) for part in parts])
        ids.append(joined)
        lengths.append(runs)
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([np.zeros(1, np.int64), *lengths]).cumsum()


def token_pieces(df: DataFrame, tokenizer_path: str, length: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: (id, start, length, ids_crc32, doc_tokens, lot).

    A document is its token ids followed by ``end_id``; a NULL or empty text is ``end_id`` alone.
    ``lot`` is the row's place in its batch, so that repeated rows are dealt apart later.
    """
    kind = df.schema[id_col].dataType.simpleString()
    loaded: list[Tokenizer] = []

    def work(rows: pa.RecordBatch, texts: pa.StringArray) -> pa.RecordBatch:
        if not loaded:
            loaded.append(Tokenizer.from_file(tokenizer_path))
        offsets, codes, words = white_space_words(texts)
        ids, starts = word_ids(loaded[0], words)
        # One more word, the end id, closes every document.
        ids, starts = np.append(ids, np.uint32(end_id)), np.append(starts, starts[-1] + 1)
        codes = np.insert(codes.astype(np.int64), offsets[1:], len(words))
        ends = np.concatenate([[0], np.cumsum(np.diff(starts)[codes])])[offsets + np.arange(len(offsets))]
        data = memoryview(gather(ids, starts, codes).astype("<u4")).cast("B")
        totals = np.diff(ends)
        pieces = -(-totals // length)
        row = np.repeat(np.arange(len(totals)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
        size = np.minimum(length, totals[row] - start)
        at = (ends[row] + start) * 4
        crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + size * 4).tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(row)), *map(pa.array, (start, size, np.array(crc, np.int64), totals[row], row))],
            ["id", "start", "length", "ids_crc32", "doc_tokens", "lot"],
        )

    return map_texts(
        df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", work,
        f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, lot long",
    )


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every size, largest first into the first bin with room.

    The tree's leaves hold the room left in each bin and every parent the larger of its two
    children, so the leftmost bin with room is found and updated in one walk each.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack_documents(df: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every piece of every document goes in sequences of ``length`` tokens.

    Returns (id, start, length, ids_crc32, doc_tokens, sequence_id, offset), one row per piece.
    Each row of ``df`` is a document of its own, also when rows or ids repeat or ids are NULL; a
    NULL text counts as empty and an empty table gives no rows. Other columns are not read.
    """
    checkpoint_root(df.sparkSession)
    pieces = token_pieces(df, tokenizer_path, length, end_id, id_col, text_col).checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    kind = pieces.schema["id"].dataType.simpleString()

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        sequence = (group["lot"][0].as_py() << 32) + bins
        return group.drop_columns(["lot"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("lot", "start", "ids_crc32", "id"), F.lit(groups)))
    packed = dealt.groupBy("lot").applyInArrow(
        pack, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_col)
