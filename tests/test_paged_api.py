"""Paged JSON API reader: retries, bad payloads, end detection, parallel read."""

import json

import pytest

from gradeline.sources import paged_api
from gradeline.sources.paged_api import PageError, PageRequest, fetch_page


def _answers(*responses):
    """A fetch function that gives these made-up responses in turn."""
    left = iter(responses)
    return lambda page, offset, limit: next(left)


def test_retries_then_succeeds_or_fails():
    ok = (200, json.dumps([{"camis": "1"}]))
    third = _answers((503, ""), (500, ""), (200, "[1,"), ok)
    assert fetch_page(third, PageRequest("0", 0, 10), attempts=4, backoff=0) == [{"camis": "1"}]
    late = _answers(*[(503, "")] * 4, ok)
    with pytest.raises(PageError, match="after 4 attempts"):
        fetch_page(late, PageRequest("0", 0, 10), attempts=4, backoff=0)


def test_object_body_fails_without_retry():
    fetch = _answers((200, '{"error": "bad query"}'), (200, "[]"))
    with pytest.raises(PageError, match="not a JSON array"):
        fetch_page(fetch, PageRequest("0", 0, 10), attempts=4, backoff=0)


def test_probes_find_the_row_count(monkeypatch):
    total = 37

    def fake(url, timeout):
        def fetch(page, offset, limit):
            return 200, json.dumps([{"i": i} for i in range(offset, min(offset + limit, total))])
        return fetch

    monkeypatch.setattr(paged_api, "http_fetch", fake)
    assert paged_api.count_rows({"source": "http://api.invalid/x", "backoff": "0"}) == total
    planned = paged_api.PagedJsonReader({"source": "http://api.invalid/x", "pageSize": "10",
                                         "backoff": "0"}).partitions()
    assert [p.offset for p in planned] == [0, 10, 20, 30]


def test_parallel_read_reports_failed_pages(spark, monkeypatch):
    def fake(url, timeout):
        def fetch(page, offset, limit):
            if offset == 4:
                return 404, ""
            return 200, json.dumps([{"camis": str(i + 1)} for i in range(offset, min(offset + limit, 3))])
        return fetch

    monkeypatch.setattr(paged_api, "http_fetch", fake)
    df = paged_api.read_pages(spark, "http://api.invalid/x", rows=6, pageSize=2, backoff=0, onPageFailure="report")
    rows = sorted((r.page, r.record_pos, r.record, r.error is not None) for r in df.collect())
    assert rows == [("0", 0, '{"camis": "1"}', False), ("0", 1, '{"camis": "2"}', False),
                    ("2", 0, '{"camis": "3"}', False), ("4", None, None, True)]
