"""Archives: what is read back, and that every run writes the same files."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, warc


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# made-up pages: copies, empty and null bodies, odd addresses, a repeated and a null id
PAGES = [(i, f"https://a.example.org/{i}", f"<p>{i % 40}</p>" * (i % 7)) for i in range(300)] + [
    (400, None, None), (401, "https://a.example.org/x y\r\nWARC-Type: é", "é\r\n\r\nWARC/1.1\r\n"), (402, "", "z" * 300_000),
    (403, "https://b.example.org/", "same"), (403, "https://b.example.org/", "same"), (404, None, "same"), (404, None, "same"), (404, None, "other"),
    (None, "https://c.example.org/", "same"), (None, None, None),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))


@pytest.mark.parametrize("revisit_from", [0, 20])
def test_archives_give_the_pages_back(spark, pages, scratch, revisit_from):
    manifest = warc.write_warc(pages, f"{scratch}/a", revisit_from=revisit_from, range_bytes=20_000, file_bytes=3_000).collect()
    rows = warc.read_warc(spark, f"{scratch}/a", payload=True).collect()
    assert len({r.range for r in manifest}) > 3 and len(manifest) > len({r.range for r in manifest})
    assert sum(r.records for r in manifest) == len(rows) == len(PAGES)
    keep = {}
    for i, _, html in PAGES:
        data = (html or "").encode()
        if i is not None and len(data) >= revisit_from:
            keep[data] = max(i, keep.get(data, i))
    expected, written = [], set()
    for i, _, html in PAGES:
        data = (html or "").encode()
        full = i is None or data not in keep or (i == keep[data] and data not in written)
        if i is not None and full:
            written.add(data)
        expected.append((i, digest(data), len(data), "response" if full else "revisit", None if full else keep[data], data if full else None))
    got = [(r.id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in rows]
    assert sorted(map(str, got)) == sorted(map(str, [(*e[:5], e[5] or (b"" if e[5] is not None else None)) for e in expected]))


def test_every_run_writes_the_same_files(spark, pages, scratch):
    first = warc.write_warc(pages.repartition(7), f"{scratch}/a", range_bytes=20_000, file_bytes=3_000)
    again = warc.write_warc(pages.repartition(2, "url"), f"{scratch}/b", range_bytes=20_000, file_bytes=3_000)
    assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, f"{scratch}/a")


def test_damage_is_found(spark, pages, scratch):
    name = warc.write_warc(pages, f"{scratch}/a").first().file
    with open(f"{scratch}/a/{name}", "rb") as f:
        records = list(warc.read_records(f))
    assert records[0][0]["WARC-Type"] == "warcinfo" and len({r["WARC-Record-ID"] for r, _ in records}) == len(records)
    referred = {r["WARC-Refers-To"] for r, _ in records if r["WARC-Type"] == "revisit"}
    assert referred <= {r["WARC-Record-ID"] for r, _ in records if r["WARC-Type"] == "response"}
    fields, block = records[1]
    with open(f"{scratch}/a/{name}", "wb") as f:
        f.write(warc.record("response", [(k, v) for k, v in fields.items() if k.startswith("WARC-") and "Block" not in k and k != "WARC-Type"], block + b"!"))
    with pytest.raises(Exception, match="is damaged"):
        warc.read_warc(spark, f"{scratch}/a").count()


def test_empty_and_stored_tables(spark, pages, odd, scratch):
    assert warc.write_warc(pages.limit(0), f"{scratch}/a").count() == 0
    assert warc.read_warc(spark, f"{scratch}/a").count() == 0
    stored = {r.page_id: r for r in jobs.archived_pages(spark, odd).collect()}
    for r in jobs.read(spark, odd, "pages").collect():
        data = (r.html or "").encode()
        assert (stored[r.page_id].payload_digest, stored[r.page_id].payload_bytes) == (digest(data), len(data))
