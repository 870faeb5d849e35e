"""The served case panel: one row per territory and day with the previous calendar day's counts.

Plan shape: rows are shuffled by (date, country) and sorted there once to remove repeated reports,
so no task sorts a whole file, then one shuffle by country
feeds a window that reads the previous row. A territory holds at most one row per calendar day,
so each window partition is bounded by the number of days in the feed, however many territories
or repeats there are. ``lag`` is only taken when the previous row is exactly one day earlier,
which gives the calendar-day semantics of a self-join without a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.functions.columns import relative_change
from series_lens.functions.dates import previous_date
from series_lens.operators.filters import filter_region

PANEL_COLUMNS = [
    "date", "cases", "deaths", "country", "continent", "cases_prev", "dead_prev",
    "cases_rel_diff", "deaths_rel_diff",
]
PANEL_TYPES = {
    "date": "date", "cases": "long", "deaths": "long", "country": "string",
    "continent": "string", "cases_prev": "long", "dead_prev": "long",
    "cases_rel_diff": "double", "deaths_rel_diff": "double",
}
FILLED_COLUMNS = ["cases", "deaths", "cases_prev", "dead_prev", "cases_rel_diff",
                  "deaths_rel_diff"]


def one_row_per_key(rows: DataFrame, keys: list[str], rank: list[str],
                    carry: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``rank`` columns in order, NULL lowest.

    Implemented as ``max(struct(rank..., carry...))``: struct ordering compares field by field
    with NULL below any value. Such a maximum needs sorted rows. They are shuffled first, as keys seldom
    repeat: sorting before the shuffle would take memory for all rows of a file and save little of it.
    """
    best = F.max(F.struct(*rank, *carry)).alias("_best")
    return rows.repartition(*keys).groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in rank + carry])


def daily_case_rows(typed: DataFrame) -> DataFrame:
    """One row per (date, country) of typed case rows with both keys present.

    Of repeated reports the one with the most cases, then the most deaths, stays. Rows without
    a key are grouped too and their groups dropped afterwards, so the parsed date is computed
    once per row instead of once for a filter and again for the grouping.
    """
    daily = one_row_per_key(typed, ["date", "country"], ["cases", "deaths"], ["continent"])
    return daily.where(F.col("date").isNotNull() & F.col("country").isNotNull())


def with_previous_day(daily: DataFrame, key: str = "country",
                      measures: dict[str, str] | None = None) -> DataFrame:
    """Add each measure's value from the same key's row on the previous calendar day.

    ``daily`` must hold at most one row per (key, date). A gap of more than one day gives NULL.
    """
    measures = measures or {"cases": "cases_prev", "deaths": "dead_prev"}
    w = Window.partitionBy(key).orderBy("date")
    follows = F.datediff(F.col("date"), F.lag("date").over(w)) == 1
    return daily.select("*", *[F.when(follows, F.lag(m).over(w)).alias(alias)
                               for m, alias in measures.items()])


def case_panel_from_daily(daily: DataFrame, continent: str = "Europe") -> DataFrame:
    """Panel rules over rows already unique per (date, country).

    Keep the continent (exact match), pair each day with the previous calendar day, compute the
    relative changes, and only then set unknown counts and changes to 0.
    """
    region = filter_region(daily, continent)
    paired = with_previous_day(region)
    ratios = paired.select(
        "date", "cases", "deaths", "country", "continent", "cases_prev", "dead_prev",
        relative_change("cases", "cases_prev").alias("cases_rel_diff"),
        relative_change("deaths", "dead_prev").alias("deaths_rel_diff"),
    )
    return fill_unknown(ratios)


def fill_unknown(panel: DataFrame) -> DataFrame:
    """NULL counts and changes become 0, so an unknown change reads as no change."""
    cols = []
    for name in PANEL_COLUMNS:
        if name in FILLED_COLUMNS:
            zero = F.lit(0.0) if PANEL_TYPES[name] == "double" else F.lit(0)
            cols.append(F.coalesce(F.col(name), zero).cast(PANEL_TYPES[name]).alias(name))
        else:
            cols.append(F.col(name))
    return panel.select(*cols)


def build_case_panel(typed: DataFrame, continent: str = "Europe") -> DataFrame:
    """The served case panel from typed case rows.

    The continent filter is applied before deduplication so it reaches the Parquet scan.
    """
    region = filter_region(typed, continent)
    return case_panel_from_daily(daily_case_rows(region), continent)


# Repeated rows are re-expanded in place up to this many output rows per distinct pair; larger
# multiplicities are cut into chunks of this size and spread over tasks first.
EXPAND_CHUNK_ROWS = 100_000


def expand_counts(df: DataFrame, count: str, chunk_rows: int = EXPAND_CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count`` times (then drop ``count``).

    Rows with a small count are repeated where they are. A row whose count exceeds
    ``chunk_rows`` is first split into chunks of at most ``chunk_rows`` repetitions, and the
    chunks are spread over tasks before being expanded, so no single task writes a huge group.
    """
    cols = [c for c in df.columns if c != count]
    small = df.where(F.col(count) <= chunk_rows).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col(count).cast("int"))).alias("_r"))
    big = df.where(F.col(count) > chunk_rows)
    chunks = big.select(*cols, F.col(count), F.explode(F.sequence(
        F.lit(0).cast("long"), ((F.col(count) - 1) / chunk_rows).cast("long"))).alias("_chunk"))
    size = F.least(F.lit(chunk_rows).cast("long"),
                   F.col(count) - F.col("_chunk") * chunk_rows).cast("int")
    spread = chunks.repartition(*cols[:2], "_chunk").select(
        *cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_r"))
    return small.unionByName(spread).drop("_r")


def previous_day_join(typed: DataFrame, continent: str = "Europe") -> DataFrame:
    """Pair every row of a continent with every row of the same territory one day earlier.

    Repeated rows are kept on both sides, so a (date, country) held twice yields two rows for
    each row of the next day; a row without a partner appears once with NULL previous values.
    Nothing is filled with 0.

    Copies never cross a shuffle: identical rows are first counted (a partial aggregation that
    collapses them where they are read), distinct rows are joined on (country, date), and each
    result is then repeated ``copies x partner copies`` times (see ``expand_counts``).
    """
    rows = typed.where((F.col("continent") == F.lit(continent))
                       & F.col("date").isNotNull() & F.col("country").isNotNull())
    counted = rows.groupBy("date", "country", "cases", "deaths").agg(F.count("*").alias("_n"))
    cur = counted.select("date", "country", "cases", "deaths", "_n",
                         previous_date("date").alias("_prev_date"))
    prev = counted.select(F.col("date").alias("_p_date"), F.col("country").alias("_p_country"),
                          F.col("cases").alias("cases_prev"), F.col("deaths").alias("dead_prev"),
                          F.col("_n").alias("_m"))
    joined = cur.join(prev, (cur["country"] == prev["_p_country"])
                      & (cur["_prev_date"] == prev["_p_date"]), "left")
    pairs = joined.select(
        "date", "country", "cases", "deaths", "cases_prev", "dead_prev",
        relative_change("cases", "cases_prev").alias("cases_rel_diff"),
        relative_change("deaths", "dead_prev").alias("deaths_rel_diff"),
        (F.col("_n") * F.coalesce(F.col("_m"), F.lit(1))).alias("_copies"))
    return expand_counts(pairs, "_copies")
