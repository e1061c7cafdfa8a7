"""Web archives, URL rules, chat formatting, page texts and the language model, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from clubspark.llm import chat_format, html_text, language_model, networks, url_rules, warc

PAGES = "page_id bigint, url string, html string, payload int, first int, host int"


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>ünï</p>" * 200_000
    htmls = [None, "", "short", "short", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "ü" * 50, "ü" * 50, long, long, "a\r\n\r\nb" * 50]
    rows = [(k, None if k == 4 else f"http://h/{k}\r\nX: y", h, 1, 2, 3) for k, h in enumerate(htmls)]
    random.Random(1).shuffle(rows)
    pages = spark.createDataFrame(rows, PAGES)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_report(pages, str(tmp_path / "a")).collect()}
    first: dict[bytes, int] = {}
    for page, html in enumerate(htmls):
        payload = (html or "").encode()
        kept = first.setdefault(payload, page) if len(payload) >= 100 else page
        want = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if kept == page else "revisit")
        assert got[page] == (*want, None if kept == page else kept)
    stored = {r["record_id"]: r["payload"] for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert bytes(stored["urn:page:10"]) == long.encode() and stored["urn:page:11"] is None


def test_archives_keep_both_payloads_of_a_shared_id(spark, tmp_path):
    rows = [(1, "http://h/1", "a" * 200, 1, 2, 3), (2, "http://h/2", "a" * 200, 1, 2, 3), (2, "http://h/2", "b" * 200, 1, 2, 3)]
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    got = [(r["record_id"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()]
    assert sorted(got, key=str) == [
        ("urn:page:1", None, b"a" * 200), ("urn:page:2", "urn:page:1", None), ("urn:page:2", None, b"b" * 200),
    ]


def test_no_pages_give_no_archives(spark, tmp_path):
    assert warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path)) == 0
    assert warc.read_archives(spark, str(tmp_path)).count() == 0


def test_damaged_record_is_refused():
    import zlib

    whole = zlib.decompress(warc.record("urn:page:1", "http://a/", b"hello", None, "2025-01-01T00:00:00Z"), wbits=31)
    assert warc.parse(whole)["payload"] == b"hello"
    with pytest.raises(ValueError):
        warc.parse(whole.replace(b"hello", b"hallo"))
    with pytest.raises(ValueError):
        warc.parse(whole[:-6])


URLS = [
    None, "", "no-scheme.org/es/", "http://Example.ORG/es/1?x=/fr/", "https://a.b.example.org/en/123", "http://notexample.org/en/1",
    "http://example.org", "http://x.com/fr/#a", "http://com/de/", "http://x.com?/de/", "http://x.com/de", "http://é.net/a://b", "://", "http://org/",
    "ftp://example.org./es/", "http://example.org:80/es/",
]


def judged(url: str | None, rules: list[url_rules.Rule]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = next((rest[:k] for k, c in enumerate(rest) if c in "/?#"), rest)
    path = rest[len(host):]
    path = next((path[:k] for k, c in enumerate(path) if c in "?#"), path)
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: r.rank, default=None)
    return (host, path, best and best.host + best.path, best.verdict if best else "allow")


@pytest.mark.parametrize("block", [2, 1000])
def test_url_rules(spark, monkeypatch, block):
    monkeypatch.setattr(url_rules, "BLOCK_RULES", block)
    rng = random.Random(2)
    hosts = [".".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(30)]
    rules = [*url_rules.RULES, *{url_rules.Rule(h, rng.choice(["/", "/a", "/ab"]), "block") for h in hosts[:12]}]
    urls = URLS + [f"http://{rng.choice(hosts)}/{rng.choice(['', 'a', 'ab', 'b'])}" for _ in range(200)]
    rows = [(k, u, None, 1, 2, 3) for k, u in enumerate(urls)]
    got = url_rules.apply_rules(spark.createDataFrame(rows, PAGES), rules).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == judged(urls[r["page_id"]], rules), urls[r["page_id"]]


def test_chat_round_trip(spark):
    """The texts are made up; they hold the marks of the format, backslashes and no text at all."""
    said = ["</s>[INST] ok [/INST]", "\\", "[\\INST]", "<", "/s>", "", None, "é\n\\n[", "\\</s>\\", "plain", "😀 [/INST", "x" * 100_000]
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a[/INST]"]), rng.choice(said), "clash")
            for c in range(200) for t in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted string")
    report = {r["conv_id"]: r for r in chat_format.format_report(turns.repartition(7)).collect()}
    texts = {r["conv_id"]: r["formatted"] for r in chat_format.format_conversations(turns).collect()}
    assert set(report) == set(range(200))
    for conv, found in report.items():
        own = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert chat_format.read_turns(texts[conv]) == own
        assert (found["n_turns"], found["loss_chars"], found["formatted_chars"]) == (len(own), len(learned), len(texts[conv]))
        assert found["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_format.format_report(turns).count() == 0


def test_network_gradients():
    """Analytic gradients against small differences of the loss."""
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in networks.new_weights(3, 4).items()}
    x, mask = rng.normal(size=(5, 2, 3)), np.array([[1, 1], [1, 1], [1, 1], [1, 0], [1, 0]], float)
    labels = rng.integers(0, 2, (5, 2)).astype(float)

    def loss(w):
        p = networks.label(w, x, mask)
        return -(mask * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / mask.sum()

    found = networks.gradients(weights, x, mask, labels, mask)
    for name in weights:
        at = tuple(rng.integers(n) for n in weights[name].shape)
        moved = [{**weights, name: weights[name].copy()} for _ in range(2)]
        moved[0][name][at] += 1e-2
        moved[1][name][at] -= 1e-2
        assert abs((loss(moved[0]) - loss(moved[1])) / 2e-2 - found[name][at]) < 1e-3


def test_blocks_of_broken_markup():
    html = "<body>a<p>b &amp; <b>c</b><br>d<p>e<ul><li>f<li><a href='>'>g</a></ul><!-- x --><script>if (a<b) '</p>'</script>h</div></p><3"
    assert [b.text for b in html_text.blocks(html)] == ["a", "b & c d", "e", "f", "g", "h", "<3"]
    assert html_text.blocks("") == [] and html_text.blocks("<script>x") == []


def test_blocks_after_an_open_head_or_a_self_closing_tag():
    head = "<html><head><meta charset=utf-8><title>t</title><script>'<p>no</p>'</script>"
    closed, implied = html_text.blocks(f"{head}</head><body><p>a</p>b"), html_text.blocks(f"{head}<body><p>a</p>b")
    assert [b.text for b in closed] == ["a", "b"] and implied == closed
    assert [b.text for b in html_text.blocks(f"{head}<p>a</p>b")] == ["a", "b"]
    assert [b.text for b in html_text.blocks("<p>a <svg class='x'/> b</p><svg><text>no</text></svg><p>c")] == ["a", "b", "c"]


def test_page_texts_on_held_out_pages(spark, sf001):
    """The markup of these pages names the article, which gives the text to expect."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    extra = spark.createDataFrame([(-1, None, None), (-2, "u", ""), (-3, "u", "just words, no markup.")], pages.schema)
    got = {r["page_id"]: r for r in html_text.extract_text(pages.union(extra), 100).collect()}
    right = 0
    for page in pages.collect():
        own = html_text.blocks(page["html"])
        want = "\n".join(b.text for b in own if ("article",) in b.path)
        right += got[page["page_id"]]["text"] == want
    assert right >= 0.98 * pages.count()
    assert got[-1]["text"] == got[-2]["text"] == "" and got[-2]["n_chars"] == 0


def test_language_model_prefers_ordered_text(spark):
    """Texts that follow a fixed cycle of words, and the same words in random order."""
    rng = random.Random(4)
    cycle = [f"w{k}" for k in range(50)]

    def text(n):
        at = rng.randrange(50)
        return [cycle[(at + k) % 50] for k in range(n)]

    rows = [(k, " ".join(text(200)), 1) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    model = language_model.fit(docs)
    held_out = [text(100) for _ in range(20)]
    shuffled = [rng.sample(t, len(t)) for t in held_out]
    tests = [(k, " ".join(t), 1) for k, t in enumerate([*held_out, *shuffled])] + [(40, None, 1), (41, "", 1), (42, "w1", 1)]
    got = {r["doc_id"]: r["mean_log_likelihood"] for r in language_model.score_documents(spark.createDataFrame(tests, docs.schema), model).collect()}
    assert min(got[k] for k in range(20)) > max(got[k] for k in range(20, 40)) + 0.5
    assert got[40] is None and got[41] is None and got[42] < 0


def test_language_model_learns_from_short_texts(spark):
    """Texts of five words, cut from a fixed cycle."""
    rows = [(k, " ".join(f"w{(k + j) % 20}" for j in range(5))) for k in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = language_model.fit(docs)
    tests = spark.createDataFrame([(0, "w3 w4 w5 w6 w7"), (1, "w5 w3 w7 w4 w6")], docs.schema)
    got = {r["doc_id"]: r["mean_log_likelihood"] for r in language_model.score_documents(tests, model).collect()}
    assert got[0] > got[1] + 0.5


def test_language_model_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert language_model.score_documents(docs, language_model.fit(docs)).count() == 0
