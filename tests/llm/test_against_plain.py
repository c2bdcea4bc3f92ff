"""Every operation against its plain statement, on whole tables and on odd rows."""

import functools
import os

import pytest

import plain
from amplicount.llm import personal_data, queries, repeated_passages, secret_scan


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """A folder of tables with rows made up for the test: nulls, long and empty texts, near misses."""
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    run = " ".join(f"w{i}" for i in range(120))
    texts = [
        None, "", " \n\t", "a", base, base.upper(), base + ".", run, "x " + run + " y\n" + run, run[200:] + " z",
        "der " * 3000, "9" * 40_000, "a" * 60_000 + "@b", "1 2 " * 4000, "q " * 200_000,
        "mail a@b.c_d@e.f, x..y%+@h-.i.j. or @b.c a@b a@.c é@b.cd", "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1 1.2.3",
        "4111 1111 1111 1111 4111-1111-1111-1112 0000000000000 4111  1111", "+1 (555) 010-9999 +1234 +12345678 9 +1--(.) 5",
        # Invented secrets.
        "token=secret:abcdefgh1 TOKEN = 'abcdefgh' api_key:\"a.b-c_d=\" apikey=short passwd  =  12345678",
        "AKIAAKIA0000 AKIA0123456789AB AKIA0123456789A aKIA0123456789AB", "f" * 32 + " " + "e" * 31 + "G" + "0" * 64,
        "Ünïcode\u2003space ok\u00a0x İstanbul 😀 a@b.cd 😀 1.2.3.4", "dup\ndup\n\ndup x\n \n \ndup", "| # | <a> | *b* | $5 & 6% |",
    ]
    docs = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("odd"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    save(docs, "doc_id long, text string, source string, start string", "documents")
    save([(1, base), (2, "Two, three!"), (3, None), (4, "..."), (5, base), (6, run), (7, "w5")], "item_id long, text string", "benchmark")
    save([(1, None, None), (2, 1, 0)], "doc_id long, quality int, toxic int", "labels")
    urls = [None, "", "x", "http://", "HTTP://A.Example.ORG/es/1?x#y", "http://example.org/en/1", "http://org/en", "http://org",
            "http://notorg/", "a://b://c.com/fr/é", "http://com:80/fr/", "http://u@x.com/de/?://z.org/", "://?a", "http://x.net#/a\n"]
    save([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, path string", "pages")
    return folder


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root, odd):
    return odd if request.param == "odd" else os.path.join(data_root, request.param)


def rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def test_personal_data(spark, folder):
    got = {r.doc_id: r for r in queries.find_personal_data(spark, folder).collect()}
    for doc, text in rows(spark, folder, "documents", "doc_id", "text"):
        want = plain.personal_spans(text)
        r = got[doc]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(v) for v in want.values()], (doc, text)
        assert r.base_sha256 == plain.sha(plain.span_report(want))
        assert set(filter(None, plain.span_report(want).split(","))) <= set(r.spans.split(","))


def test_local_phones_and_spelled_addresses(spark):
    # Invented numbers and addresses, in far too few texts to learn from.
    texts = ["call 555-123-4567", "write to name (at) site (dot) com", "order 555-123-4567", "+1 (555) 123-4567", "+1--2--3--4--5--6--7--8--9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.report(personal_data.find_personal_data(docs)).collect()}
    assert got == {0: "local_phone:5:17", 1: "spelled_email:9:33", 2: "", 3: "phone:0:17", 4: "phone:0:26"}


def test_secrets(spark, folder):
    got = {r.doc_id: r for r in queries.find_secrets(spark, folder).collect()}
    for doc, text in rows(spark, folder, "documents", "doc_id", "text"):
        want = plain.secret_spans(text)
        r = got[doc]
        assert [r.n_assign, r.n_access, r.n_hex] == [len(v) for v in want.values()], (doc, text)
        assert r.base_sha256 == plain.sha(plain.span_report(want))


def test_logins_in_addresses_of_any_length(spark):
    # Invented names and passwords.
    logins = ["me:abc", "me:" + "t0k" * 31, "n" * 200 + ":" + "p" * 5000]
    texts = [f"see https://{login}@host/x" for login in logins] + ["https://me:ab@host/", "https://host:80/a@b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.match for s in r.host_login] for r in secret_scan.find_secrets(docs).select("row.doc_id", "host_login").collect()}
    assert got == {i: [f"://{logins[i]}@"] if i < len(logins) else [] for i in range(len(texts))}


def test_repeated_passages(spark, folder):
    want = plain.without_repeats(rows(spark, folder, "documents", "doc_id", "text"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.remove_repeats(spark, folder).collect()}
    assert got == {d: (n, gone, plain.sha(kept)) for d, (n, gone, kept) in want.items()}
    assert any(gone for _, gone, _ in want.values())


def test_a_phrase_repeated_in_long_documents_is_dealt_out(spark, monkeypatch):
    docs = [(i, "one two three " * (700 + i) + f"end {i}") for i in range(4)]  # few strings, many windows
    crowded, first_documents = [], repeated_passages._first_documents
    monkeypatch.setattr(repeated_passages, "_first_documents",
                        lambda strings, of, window: crowded.append(of.count()) or first_documents(strings, of, window))
    monkeypatch.setattr(repeated_passages, "repeated_ranges", functools.partial(repeated_passages.repeated_ranges, max_bucket=5_000))
    out = repeated_passages.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.select("row.doc_id", "n_words", "n_removed", "text").collect()}
    assert got == plain.without_repeats(docs)
    assert crowded[0] > 0


def test_line_rules(spark, folder):
    got = {r.doc_id: tuple(r)[1:7] for r in queries.clean_lines(spark, folder).collect()}
    assert got == {d: plain.line_figures(t) for d, t in rows(spark, folder, "documents", "doc_id", "text")}


def test_benchmark_passages(spark, folder):
    docs = rows(spark, folder, "documents", "doc_id", "text")
    want = plain.benchmark_figures(docs, rows(spark, folder, "benchmark", "item_id", "text"))
    got = {r[0]: tuple(r)[1:] for r in queries.find_benchmark_passages(spark, folder).collect()}
    assert got == {d: (n, hit, k, plain.sha(ids), hit > 0 and 20 * hit >= n) for d, (n, hit, k, ids) in want.items()}
    assert any(hit for _, hit, _, _ in want.values())


def test_near_duplicates(spark, folder):
    want = plain.near_groups(rows(spark, folder, "documents", "doc_id", "text"))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in queries.link_near_duplicates(spark, folder).collect()}
    assert got == want


def test_urls(spark, folder):
    rules = [(r.host, r.path, r.verdict) for r in queries.URL_RULES]
    pages = rows(spark, folder, "pages", "page_id", "url")
    got = {r.page_id: r for r in queries.judge_urls(spark, folder).collect()}
    assert len(got) == len(pages)
    for page, url in pages:
        host, path = plain.host_path(url)
        rule, verdict = plain.longest_rule(host, path, rules)
        assert (got[page].host, got[page].path, got[page].rule) == (host, path, rule), url
        assert got[page].verdict in ((verdict,) if verdict else ("allow", "block"))
