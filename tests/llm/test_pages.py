"""Web archives and host reputations on made-up pages."""

import hashlib

import pytest

from tessera.llm import host_reputation, joins, queries, warc

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("block", "net/es/")]


@pytest.fixture(autouse=True, params=[joins.TASK_ROWS, 2], ids=["small groups", "large groups"])
def task_rows(request, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", request.param)


def test_archives_return_every_payload_and_refer_copies_to_one(spark, tmp_path):
    long = "é" * 700
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "x\r\ny", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    pages = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "page_id long, url string, html string, holder string, content string")
    warc.write_archives(warc.with_revisits(pages), f"{tmp_path}/w", "2026-01-01T00:00:00Z")
    got = warc.read_archives(spark, f"{tmp_path}/w").collect()
    assert len(got) == 6 and all(r.intact for r in got)
    by_id = {r.record_id: r for r in got}
    for page, _, html in rows:
        record, payload = by_id[warc.record_id(page)], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.refers_to == (warc.record_id(2) if html == long and page != 2 else None)


def test_a_cut_or_altered_archive_is_noticed():
    member = warc.record_bytes(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert len(list(warc.members(member * 3 + warc._EMPTY_MEMBER))) == 3
    with pytest.raises(ValueError):
        list(warc.members(member[:-9]))


def test_rules_decide_first_and_hosts_known_to_be_bad_are_blocked(spark):
    rows = [(i, "http://bad.x.org/p", 0) for i in range(30)] + [(i, f"http://h{i % 5}.y.org/p", 1) for i in range(60)]
    rows += [(100, "http://A.Example.com/en/1?q", None), (101, "https://b.net/es/#t", None), (102, None, None), (103, "no scheme", None), (104, "http://c.com", None)]
    got = host_reputation.judge_pages(spark.createDataFrame(rows, "page_id long, url string, good int"), RULES).collect()
    assert len(got) == len(rows)
    assert {r.verdict for r in got if r.host == "bad.x.org"} == {"block"} and {r.verdict for r in got if r.host.endswith("y.org")} == {"allow"}
    odd = {r.page_id: (r.host, r.path, r.rule) for r in got if r.page_id >= 100}
    assert odd == {100: ("a.example.com", "/en/1", "example.com/en/"), 101: ("b.net", "/es/", "net/es/"), 102: ("", "", None), 103: ("", "", None), 104: ("c.com", "", None)}


def test_every_form_of_a_page_address_leads_to_its_outcome(spark, tmp_path):
    forms = ["/7", "/7/", "/7.html", "/7?x", "/7#x", "/en/7/?x", "/7/about", "/"]
    pages = [(i, f"http://h{i}.example.org{form}") for i, form in enumerate(forms)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(7, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.page_id: r.outcomes for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(forms))] == [1, 1, 1, 1, 1, 1, 0, 0]


def test_sites_below_a_shared_suffix_of_two_labels_are_judged_apart(spark, tmp_path):
    hosts = ["www.bad.co.uk"] * 40 + ["www.good.co.uk"] * 40 + ["new.bad.co.uk", "new.good.co.uk"]
    pages = [(i, f"http://{host}/{i}") for i, host in enumerate(hosts)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(i, int(i >= 40)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    share = {r.host: r.good_share for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert share["new.bad.co.uk"] < 0.3 and share["new.good.co.uk"] > 0.7


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, good int")
    assert host_reputation.judge_pages(pages, RULES).collect() == []
    warc.write_archives(warc.with_revisits(pages), f"{tmp_path}/w", "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{tmp_path}/w").collect() == []


def test_the_posterior_of_one_level_follows_from_the_one_above(spark):
    """Shares of hosts with a prior worth 2 outcomes, as no level has two groups whose outcomes differ."""
    rows = [("a.x.org", 1)] * 3 + [("a.x.org", 0)] + [("a.x.org", None)]
    got = host_reputation.reputations(spark.createDataFrame(rows, "host string, good int")).first()
    share = (3 + 1) / (4 + 2)
    for _ in ("suffix", "domain", "host"):
        share = (3 + 2 * share) / (4 + 2)
    assert (got.pages, got.outcomes) == (5, 4) and got.good_share == pytest.approx(share)
    assert got.deviation == pytest.approx((share * (1 - share) / 7) ** 0.5)
