"""The document operators on small made-up texts with odd rows, against plain Python."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, exact_dedup, joins, language_id, packing, quality_rules, simhash, token_count

TEXTS = [
    (1, "The cat, the dog and the bird."), (2, "the cat, the dog and the bird."), (3, None), (4, ""), (5, "It's 12  o'clock\n\n now!"),
    (5, "It's 12  o'clock\n\n now!"), (None, "Façade ΣΑΣ <|endoftext|> 東京 x y"), (8, "word " * 5000), (9, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 7) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, lot int").repartition(3)


@pytest.fixture(scope="module")
def words_json():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ordered(rows):
    return sorted(rows, key=repr)


def test_token_ids_equal_the_library_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.ByteVocabulary(path)
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.encode_documents(docs.select("doc_id", "text"), path).collect()
    assert ordered((r.doc_id, r.token_ids) for r in got) == ordered((i, library.encode_ordinary(t or "")) for i, t in TEXTS)
    assert all(b"".join(vocabulary.tokens[i].as_py() for i in r.token_ids).decode() == (r.text or "") for r in got)


@pytest.fixture(scope="module")
def odd_words():
    """Every character of the first two planes and of the tags, next to letters and marks."""
    chars = [chr(i) for i in [*range(1, 0xD800), *range(0xE000, 0x20000), *range(0xE0000, 0xE0200)]]
    return [word for c in chars for word in (f"a{c}1", f"É{c}\u0301") if word.split() == [word]]


def test_every_character_is_cut_as_the_libraries_cut_it(words_json, odd_words):
    vocabulary = byte_bpe.ByteVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert vocabulary.encode(pa.array(odd_words)).to_pylist() == library.encode_ordinary_batch(odd_words)
    for word in ("a" * 1_000_000, "ab" * 50_000 + "aab" * 50_000):  # long words take time in proportion
        assert vocabulary.encode(pa.array([word])).to_pylist() == [library.encode_ordinary(word)]

    library = Tokenizer.from_file(words_json)
    encoded = [e.ids for e in library.encode_batch_fast(odd_words, add_special_tokens=False)]
    assert list(map(token_count.WordMerges(words_json).count, odd_words)) == list(map(len, encoded))
    ids, starts = packing.word_ids(library, pa.array(odd_words))
    assert [part.tolist() for part in np.split(ids, starts[1:-1])] == encoded


def test_token_counts_equal_the_library(docs, words_json):
    library = Tokenizer.from_file(words_json)
    got = token_count.count_tokens(docs, words_json, 100).collect()
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 100) for i, t in TEXTS]
    assert ordered(map(tuple, got)) == ordered(expected)


def test_packing_cuts_documents_and_fits_them_as_plain_python_does(spark, docs, words_json):
    library = Tokenizer.from_file(words_json)
    expected = []
    for i, text in TEXTS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 64):
            part = ids[start : start + 64]
            expected.append((i, start, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)), len(ids)))
    rows = packing.pack_documents(docs, words_json, length=64).collect()
    assert ordered((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == ordered(expected)
    assert packing.pack_documents(docs.limit(0), words_json).collect() == []

    sizes = np.random.default_rng(0).integers(1, 65, 500)
    room, plain = [], {}
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((b for b, left in enumerate(room) if left >= sizes[item]), len(room))
        room += [64] * (at == len(room))
        plain[item] = (at, 64 - room[at])
        room[at] -= sizes[item]
    bins, offsets = packing.first_fit_decreasing(sizes, 64)
    assert [plain[i] for i in range(len(sizes))] == list(zip(bins.tolist(), offsets.tolist(), strict=True))


def test_packing_places_every_token_once_without_gaps(docs, words_json):
    library = Tokenizer.from_file(words_json)
    rows = packing.pack_documents(docs, words_json, length=64).collect()
    assert sum(r.length for r in rows) == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in TEXTS)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("task_rows", [joins.TASK_ROWS, 1])
@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: exact_dedup.F.lit(b"same")])
def test_exact_copies_are_found_even_if_all_digests_clash(docs, digest, task_rows, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", task_rows)
    got = exact_dedup.exact_duplicates(docs, digest=digest).collect()
    groups = {}
    for i, text in TEXTS:
        groups.setdefault((text or "").lower() if (text or "").isascii() else text, []).append(i)
    expected = [(i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids]
    assert ordered((r.doc_id, r.keep_id, r.group_size) for r in got) == ordered(expected)


def test_fingerprints_link_all_pairs_within_three_bits(spark):
    near = [0, 1, 7, 15, 255, (1 << 63) - 1, -1, -2, 1 << 40, (1 << 40) + 3, 12345678901]
    got = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(x,) for x in near], "fp long")).collect()}
    bits = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert got == {(a, b) for a in near for b in near if a < b and bits(a, b) <= 3}


def test_word_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    potentials, moves, offsets = rng.random((9, 3)) + 0.1, rng.random((3, 3)) + 0.1, np.array([0, 5, 5, 6, 9])
    expected = np.zeros((9, 3))
    for start, end in itertools.pairwise(offsets):
        for labels in itertools.product(range(3), repeat=end - start):
            weight = np.prod([potentials[start + i, k] for i, k in enumerate(labels)]) * np.prod([moves[pair] for pair in itertools.pairwise(labels)])
            for i, k in enumerate(labels):
                expected[start + i, k] += weight
    assert np.allclose(language_id.marginals(potentials, offsets, moves)[0], expected / expected.sum(axis=1, keepdims=True))


def test_training_passages_cover_every_word_once():
    text, start, words = language_id._passages(np.array([0, 0, 64, 65, 300]))
    assert [*itertools.chain(*(range(a, a + n) for a, n in zip(start, words, strict=True)))] == list(range(300))
    assert text.tolist() == [1, 2, 3, 3, 3, 3] and words.max() == 64


def test_near_copies_equal_comparing_all_fingerprints(spark, docs):
    rng = random.Random(3)
    texts = dict(enumerate([None, "", " ", "one", "One", "a b c"], 100))
    for i in range(40):  # made-up texts, each with a copy in which one word of many is changed
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 200, 400]))]
        texts |= {2 * i: " ".join(words), 2 * i + 1: " ".join([*words[:-1], "changed"])}
    rows = [*texts.items(), (7, texts[7])]
    found = simhash.near_duplicates(spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, fp string")).collect()

    def fingerprint(text):
        words = (text or "").lower().split()
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))

    bits = {i: fingerprint(text) for i, text in rows}
    least = {i: i for i in bits}
    for _ in bits:
        least = {i: min(least[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert ordered(map(tuple, found)) == ordered((i, f"{bits[i]:016x}", least[i]) for i, _ in rows)
    assert len(set(least.values())) < len(least)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_languages_of_words_in_a_mixed_text(spark):
    spanish, english = "los perros corren por la calle con niños", "the dogs are running through this street with"
    rows = [(i, " ".join((words.split() * 8)[i % 7 :]), lang) for i, (words, lang) in enumerate([(spanish, "es"), (english, "en")] * 30)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, f"{english} {english} {english} {spanish} {spanish}"), (2, None), (3, "12 - 34!"), (4, "")]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [(r.lang, r.words) for r in got[1].runs] == [("en", 24), ("es", 16)] and got[1].lang_pred == "en"
    assert all((got[i].lang_pred, got[i].score, got[i].runs) == ("und", 0.0, []) for i in (2, 3, 4))


def test_quality_rules_tell_held_out_junk_from_prose(spark):
    text = lambda i, good: " ".join(f"w{(i * 7 + k) % 97}y" for k in range(40)) if good else f"BUY{i % 5}!! " * 30
    rows = spark.createDataFrame([(i, text(i, i % 3 > 0), int(i % 3 > 0)) for i in range(300)], "doc_id long, text string, quality int")
    model = quality_rules.fit_quality_rules(rows.where("doc_id < 200"))
    got = quality_rules.score_quality(rows, model).join(rows, "doc_id").where("doc_id >= 200")
    assert got.where("predicted <> quality").count() == 0
    assert quality_rules.score_quality(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().score is not None
    assert quality_rules.fit_quality_rules(rows.limit(0)).rules == []
