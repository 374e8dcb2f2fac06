"""Places of license texts, against a plain search through each text's words."""

import re

from tessera.llm.license_scan import LICENSE_NOTICES, LICENSE_PHRASES, find_templates

NOTICE = LICENSE_NOTICES[0][1]
# Made-up texts: phrases with marks and capitals, repeated, cut, and a notice with changed words.
TEXTS = [
    (1, "Released under the MIT License. Under-the-mit,license!"), (2, None), (3, ""), (4, "under the mit"),
    (5, "CC BY-NC cc by nc 4.0, Apache License, Version 2.0"), (5, "CC BY-NC cc by nc 4.0, Apache License, Version 2.0"),
    (None, "ünder the mit license"), (None, "cc by nc"), (7, "word " * 30_000 + "cc by nc"), (8, NOTICE.replace(" free of charge ", " freely ").upper()),
    (9, NOTICE.replace("granted", "granted to you")), (10, "under the the mit license"), (11, " ... "), (12, "cc by nc " * 50),
]


def places(text):
    """(n_words, [(label, first word)]) of the phrases that stand in a text word for word."""
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(label, i) for label, phrase in LICENSE_PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_verbatim_phrases_equal_a_plain_search(spark):
    rows = spark.createDataFrame([(i, text, "clash", 3) for i, text in TEXTS], "doc_id long, text string, id string, place int").repartition(3)
    got = find_templates(rows, LICENSE_PHRASES).collect()
    assert all(span.share == 1 for row in got for span in row.spans)
    found = [(r.doc_id, r.n_words, sorted((s.label, s.first_word) for s in r.spans)) for r in got]
    assert sorted(found, key=repr) == sorted(((i, *places(text)) for i, text in TEXTS), key=repr)


def test_notices_are_found_with_words_added_or_left_out(spark):
    got = {r.doc_id: r.spans for r in find_templates(spark.createDataFrame(TEXTS, "doc_id long, text string"), LICENSE_NOTICES).collect()}
    assert [(s.label, s.first_word) for s in got[9]] == [("mit", 0)] and 0.9 <= got[9][0].share < 1
    assert got[9][0].words == len(NOTICE.split()) + 2
    assert got[8] == [] and got[10] == []  # too many words changed


def test_no_rows(spark):
    assert find_templates(spark.createDataFrame([], "doc_id long, text string"), LICENSE_PHRASES).collect() == []
