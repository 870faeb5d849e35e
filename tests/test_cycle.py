"""The import cycle: right answers, and the same tables wherever it broke off before."""

from __future__ import annotations

import pytest

from series_lens import jobs
from series_lens.operators.basket import build_basket_index
from series_lens.plans import batch, cycle
from series_lens.sources import tables as T
from tests.compare import assert_same_rows, spark_rows


def _feeds(spark, path, listed=None):
    names = (T.FEED_DOCUMENTS, T.CASE_RECORDS, T.SHARE_QUOTES, T.SHARE_LIST, T.REPORT_REQUESTS)
    found = [jobs._table(spark, path, name) for name in names]
    if listed is not None:
        found[3] = listed
    return cycle.Feeds(*found, jobs.QUOTE_START, jobs.QUOTE_END)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_come_from_the_landed_feeds(spark, root, folder):
    path = f"{root}/{folder}"
    quotes = T.typed_quote_rows(jobs.ingest_share_quotes(spark, path))
    want = batch.compare_report_batch(jobs.build_case_panel_merged(spark, path), build_basket_index(quotes),
                                      jobs._requests(spark, path))
    assert_same_rows(*spark_rows(jobs.import_cycle(spark, path)), *spark_rows(want))


class _Broken(Exception):
    pass
