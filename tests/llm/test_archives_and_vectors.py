"""Archives read back as written, and nearest vectors against all products."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest

from streamlens.llm import capture_index
from streamlens.llm.capture_index import build_index, find_captures, parse_record, read_records, url_key, warc_record, write_archives
from streamlens.llm.vector_graph import beam_search, build_graph, nearest_vectors


def test_keys_keep_sites_together():
    assert url_key("https://User@Blog.Example.com:443/a?b#c") == "com,example,blog)/a?b"
    assert url_key("http://example.com:8080") == "com,example:8080)/"
    assert url_key("http://[::1]/x") == "[::1])/x"
    assert url_key(None) == "" and url_key("no address") == "no address"


def test_record_round_trip():
    page = "<p>é</p>\r\n\r\nrest".encode()
    r = parse_record(warc_record("7", "http://a/\r\nx", page, len(page), "D", None))
    assert (r.payload, r.fields["warc-type"], r.fields["warc-target-uri"]) == (page, "response", "http://a/%0D%0Ax")
    r = parse_record(warc_record("8", None, None, len(page), "D", "7"))
    assert (r.payload, r.fields["warc-refers-to"], r.http["content-length"]) == (b"", "<urn:capture:7>", str(len(page)))
    assert gzip.decompress(warc_record("8", None, b"", 0, "D", None)).startswith(b"WARC/1.1\r\n")


def test_archives_and_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(capture_index, "BLOCK_LINES", 3)
    monkeypatch.setattr(capture_index, "ARCHIVE_BYTES", 2000)
    pages = [(i, f"http://s{i % 7}.example.org/{i % 11}", f"page {i % 23}") for i in range(60)]
    pages += [(60 + i, "http://busy.example.org/", f"busy {i}") for i in range(20)] + [(90, None, None), (91, "", ""), (92, "http://a.b/", None)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, key string").repartition(4)
    folder = str(tmp_path / "archive")
    shards = build_index(write_archives(df, folder), folder)
    got = {int(r.record_id): r for r in read_records(find_captures(df.select("url"), shards, folder), folder).collect()}
    first: dict[str, int] = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    assert len(got) == len(pages)
    for i, url, html in pages:
        data, r = (html or "").encode(), got[i]
        keeper = first[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == i else ("revisit", str(keeper)))
        assert r.url == url and (keeper != i or bytes(r.payload) == data)
    one = find_captures(spark.createDataFrame([("https://busy.example.org",), ("http://nowhere/",)], "url string"), shards, folder)
    assert {int(r.record_id) for r in one.collect()} == set(range(60, 80))
    empty = str(tmp_path / "empty")
    assert find_captures(df.select("url"), build_index(write_archives(df.limit(0), empty), empty), empty).count() == 0


def test_graph_recall():
    points = np.random.default_rng(0).normal(size=(3000, 24)).astype(np.float32)
    edges, entry = build_graph(points)
    found, _ = beam_search(points, edges, entry, points[:200] + 0.01, 100)
    exact = ((points[:200, None] + 0.01 - points[None]) ** 2).sum(2).argsort(1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(found, exact)]) > 0.95


def test_nearest_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (v * s).tolist()) for i, (v, s) in enumerate(zip(rng.normal(size=(60, 4)), rng.uniform(0.2, 5, 60)))]
    rows += [(100 + i, rows[3][1]) for i in range(40)]  # many copies of one vector
    usable = dict(rows)
    rows += [(200, None), (201, [0.0] * 4), (202, [1.0, None, 0.0, 0.0]), (203, [float("nan")] * 4), (204, [float("inf"), 0.0, 0.0, 0.0]), (None, [1.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_vectors(df, df.filter("vec_id % 3 = 0 OR vec_id > 199"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in usable if i % 3 == 0}
    for i, found in got.items():
        exact = sorted(((-float(np.dot(usable[i], v)), j) for j, v in usable.items() if j != i))[:5]
        assert [j for j, _ in found] == [j for _, j in exact]
        assert [s for _, s in found] == pytest.approx([-s for s, _ in exact])
    assert nearest_vectors(df.limit(0), df).count() == 0
