"""The airport feed ends at the first page that is not an object with a non-empty data array."""

from __future__ import annotations

import pytest
from helpers import pages, rows_of

from tagtrail.operators import airports as A

RECORD = '{"iata_code": "AAA", "airport_name": "A", "latitude": "1", "longitude": "2"}'
FULL = '{"data": [%s]}' % RECORD


@pytest.mark.parametrize(
    "ending",
    [
        '{"pagination": {"offset": 100}}',          # no data key
        '{"data": null}',                           # null data
        '{"data": {"iata_code": "AAA"}}',           # data not an array
        '{"data": []}',                             # empty data
        '[{"data": []}]',                           # not an object
        '{"error": {"code": 104}}',                 # an error response
        'not json',                                 # not JSON at all
        FULL + ' trailing',                         # text after the object
    ],
)
def test_each_kind_of_end(spark, ending):
    # Made-up feed pages: one full page, the page under test, then one more full page.
    parsed = A.parse_pages(pages(spark, [FULL, ending, FULL]))
    assert rows_of(A.page_record_counts(parsed)) == [(0, 1)]
    assert A.feed_end(parsed).first()["end_page_offset"] == 100
    assert A.flatten_airports(parsed).count() == 1


def test_short_pages_do_not_end_the_feed(spark):
    short = '{"data": [%s, %s]}' % (RECORD, RECORD.replace("AAA", "BBB"))
    parsed = A.parse_pages(pages(spark, [FULL, short, FULL]))
    assert rows_of(A.page_record_counts(parsed)) == [(0, 1), (100, 2), (200, 1)]
    assert A.feed_end(parsed).first()["end_page_offset"] is None
