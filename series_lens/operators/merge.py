"""Merging later feed fetches into the landed case history.

One row per (date, country) wins: any update beats the landed row; among updates the latest ``fetched_at``
wins, then the larger ``doc_id``, then the later record of the document; among landed rows the most cases,
then the most deaths. The merge gives the same table in any arrival order and when documents are applied twice.

Landed rows and updates are ranked apart, so the many landed rows are sorted without the updates' columns. Both
are then laid out by (date, country) already, and their join shuffles nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lens.functions.dates import parse_day_first
from series_lens.operators.panel import one_row_per_key
from series_lens.workspace import cut_lineage

MERGED_COLUMNS = ["date", "country", "continent", "cases", "deaths", "doc_id"]
# A stored history keeps the winner's priority too, so later documents merge correctly.
HISTORY_COLUMNS = [*MERGED_COLUMNS, "fetched_at", "record_pos"]

_CARRY = ["continent", "cases", "deaths", "doc_id", "fetched_at", "record_pos"]
_PRIORITY = ["fetched_at", "doc_id", "record_pos"]


def case_updates(records: DataFrame) -> DataFrame:
    """Landed feed-document records usable as updates: a readable date and a territory name.

    ``records`` must carry ``record_pos`` (see ``document_records(with_position=True)``).
    """
    return (records
            .select(parse_day_first("dateRep").alias("date"),
                    F.col("countriesAndTerritories").alias("country"),
                    F.col("continentExp").alias("continent"), "cases", "deaths", "doc_id",
                    "fetched_at", "record_pos")
            .where(F.col("date").isNotNull() & F.col("country").isNotNull()))


def base_history(typed: DataFrame) -> DataFrame:
    """The landed rows as a stored history before any document: one row per key."""
    usable = typed.where(F.col("date").isNotNull() & F.col("country").isNotNull())
    best = one_row_per_key(usable, ["date", "country"], ["cases", "deaths"], ["continent"])
    none = {"doc_id": "long", "fetched_at": "timestamp", "record_pos": "long"}
    return best.withColumns({c: F.lit(None).cast(t) for c, t in none.items()}).select(*HISTORY_COLUMNS)


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per (date, country) the winning update alone, with its document's ``fetched_at``."""
    return one_row_per_key(updates, ["date", "country"], _PRIORITY, ["continent", "cases", "deaths"]).select(
        "date", "country", *_CARRY)


def merge_into_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to a stored history (``HISTORY_COLUMNS``, one row per key); same rules as the full merge,
    so applying documents in several steps, in any order, gives the same table."""
    keys = ["date", "country"]
    stored = history.select(*keys, F.struct(*_CARRY).alias("stored"))
    won = winning_updates(updates).select(*keys, F.struct(*_CARRY).alias("won"))
    stored_at, won_at = (F.struct(*(F.col(f"{side}.{c}") for c in _PRIORITY)) for side in ("stored", "won"))
    latest = F.when(F.col("won").isNotNull() & (won_at >= stored_at), F.col("won")).otherwise(F.coalesce("stored", "won"))
    return stored.join(won, keys, "full").select(*keys, latest.alias("_w")).select(
        *keys, *(F.col(f"_w.{c}").alias(c) for c in _CARRY)).select(*HISTORY_COLUMNS)


def merge_case_updates(typed: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per (date, country): the winning update, or the best landed row if none.

    ``doc_id`` names the winning document and is NULL where the landed row stands. An update's
    NULL count stays NULL.
    """
    return merge_into_history(base_history(typed), updates).select(*MERGED_COLUMNS)


def feed_revisions(typed: DataFrame, updates: DataFrame) -> DataFrame:
    """Landed day counts that a winning later fetch changed, with old and new values.

    A NULL differs from any number; two NULLs are equal. Days only present in updates are new
    days, not revisions, and are not listed.
    """
    won = cut_lineage(winning_updates(updates))
    # Only landed rows of updated days are ranked.
    updated = typed.join(won.select("date", "country"), ["date", "country"], "left_semi")
    base = base_history(updated).select(
        "date", "country", F.col("cases").alias("landed_cases"),
        F.col("deaths").alias("landed_deaths"))
    joined = base.join(won, ["date", "country"], "inner")
    same = (joined["landed_cases"].eqNullSafe(joined["cases"])
            & joined["landed_deaths"].eqNullSafe(joined["deaths"]))
    return joined.where(~same).select("date", "country", "landed_cases", "landed_deaths",
                                      "cases", "deaths", "doc_id", "fetched_at")
