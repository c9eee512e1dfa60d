"""Web archives: what was written comes back, and the ZIP directory is read as zipfile writes it."""

from __future__ import annotations

import hashlib
import io
import zipfile

from rewardlens.llm.web_archives import members, read_archives, write_archives


def test_pages_come_back(spark):
    # Made-up pages: equal long and short payloads, missing ones, and a URL with a line break.
    rows = [(1, "http://a", "x" * 1200), (2, "http://b", "x" * 1200), (3, None, "x" * 1200), (4, "http://c\nd", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é" * 600), (8, "u", "é\r\n\r\n" * 300)]
    got = {row["page_id"]: tuple(row)[1:] for row in read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        kept = ("revisit", 3) if page_id in (1, 2) else ("response", None)
        assert got.pop(page_id) == (len(payload), hashlib.sha1(payload).hexdigest(), *kept)
    assert not got


def test_no_pages(spark):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []


def test_zip64_directory():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for number in range(66_000):
            package.writestr(f"{number}", str(number))
    found = members(file)
    assert len(found) == 66_000
    place = found["65999"]
    assert file.getvalue()[place.start : place.start + place.size] == b"65999"
