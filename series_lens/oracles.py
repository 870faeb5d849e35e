"""Reference SQL (DuckDB dialect) stating what each query returns, for testing.

Each ``<query>.sql`` file sits beside the code of its query (in ``sources``, ``operators`` or
``plans``). It reads the landed tables registered as views under their table names and computes
the result independently of the Spark code: the previous day as a self-join rather than a
window, the Sunday week with ``strftime('%U')``, deduplication with ``row_number``.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("series_lens.sources", "series_lens.operators", "series_lens.plans",
             "series_lens.streaming")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, one per ``.sql`` file beside the query code."""
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
