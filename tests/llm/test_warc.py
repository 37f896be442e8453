import hashlib
import random
from collections import Counter

from tessera.llm import warc


def expected(rows):
    by_payload = {}
    for i, _, html in rows:
        by_payload.setdefault(html or "", []).append(i)
    out = []
    for i, _, html in rows:
        raw = (html or "").encode()
        known = [j for j in by_payload[html or ""] if j is not None]
        revisit = len(raw) >= 1000 and len(by_payload[html or ""]) > 1 and bool(known) and i != max(known)
        out.append((i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", max(known) if revisit else None))
    return Counter(out)


def test_archives_read_back_through_the_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    rng = random.Random(1)
    texts = ["", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "é" * 500, "é" * 499, "x" * 1000 + "\r\n\r\n", "long " * 50_000]
    rows = [(i, f"http://{rng.choice('abc')}.Example.com/{i % 40}", rng.choice(texts)) for i in range(90)]
    rows += [(7, "https://www.a.example.com/7", texts[2]), (None, None, texts[4]), (200, "bad url\r\nX: 1", None), (201, "http://[", "y")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{tmp_path}/warc", archive_bytes=100_000)
    warc.build_index(spark, f"{tmp_path}/warc", f"{tmp_path}/index")
    got = warc.read_captures(spark, f"{tmp_path}/warc", f"{tmp_path}/index").collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected(rows)
    asked = [rows[5][1], rows[7][1], "http://nowhere.example.com/", "http://[", "bad url\r\nX: 1", None]
    found = warc.read_captures(spark, f"{tmp_path}/warc", f"{tmp_path}/index", spark.createDataFrame([(u,) for u in asked], "u string"))
    clean = lambda u: warc.url_key((u or "").replace(" ", "%20").replace("\r", "%20").replace("\n", "%20"))
    assert sorted(str(r.page_id) for r in found.collect()) == sorted(str(i) for i, u, _ in rows if clean(u) in set(map(clean, asked)))


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc")
    warc.build_index(spark, f"{tmp_path}/warc", f"{tmp_path}/index")
    assert warc.read_captures(spark, f"{tmp_path}/warc", f"{tmp_path}/index").count() == 0


def test_keys_sort_by_reversed_host():
    assert warc.url_key("HTTPS://www.News.example.com:443/A?b=1#top") == "com,example,news)/a?b=1"
    assert warc.url_key("http://example.com:8080") == "com,example:8080)/"
