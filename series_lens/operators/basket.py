"""The served basket index: unweighted daily sums of every share's open and close price.

Plan shape: a distinct over (date, share, open, close) drops repeated quotes (shuffled on all
four columns, so no single day or share concentrates the work), then a grouped sum by date.
The second aggregation combines partially on each task, so its shuffle carries at most one row
per date and task. Prices are exact decimals, so sums do not depend on addition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.functions.columns import intraday_move
from series_lens.functions.dates import sunday_week
from series_lens.operators.joins import large_side, small_side

INDEX_COLUMNS = ["date", "open", "close", "diff"]
INDEX_TYPES = {"date": "date", "open": "decimal(28,4)", "close": "decimal(28,4)",
               "diff": "decimal(29,4)"}


def distinct_quotes(typed_quotes: DataFrame) -> DataFrame:
    """Quotes with a date, each (date, share, open, close) once."""
    return (typed_quotes.where(F.col("date").isNotNull())
            .select("date", "share", "open", "close").distinct())


def daily_sums(quotes: DataFrame) -> DataFrame:
    """``date, open, close, diff`` from quote rows that are already unique.

    Open and close each skip NULLs independently, so a share without an open still adds its
    close; ``diff`` is the difference of the sums, never a sum of per-row differences.
    """
    sums = quotes.groupBy("date").agg(F.sum("open").alias("open_sum"), F.sum("close").alias("close_sum"))
    return to_serving_names(sums.withColumn("abs_diff", intraday_move("open_sum", "close_sum")))


def to_serving_names(index: DataFrame) -> DataFrame:
    """The daily sums under the names of the serving table."""
    return index.withColumnsRenamed({"open_sum": "open", "close_sum": "close", "abs_diff": "diff"})


def build_basket_index(typed_quotes: DataFrame) -> DataFrame:
    """The served daily index from typed quote rows; every date with a quote, Saturdays too."""
    return daily_sums(distinct_quotes(typed_quotes))


def share_contributions(typed_quotes: DataFrame) -> DataFrame:
    """Per share, calendar year and Sunday week: how much the share moved the basket.

    ``contribution`` is the share's sum of closes minus its sum of opens over the week's
    distinct quotes (NULL prices skipped), so contributions of all shares add up to the basket's
    weekly ``sum(close) - sum(open)``; ``weight`` is the contribution's fraction of that weekly
    total (NULL when the total is 0). The weekly total comes from the per-share rows with one
    more aggregation and a join on (year, week), a table of at most 54 rows per year.
    """
    q = distinct_quotes(typed_quotes)
    per_share = q.groupBy("share", F.year("date").alias("year"),
                          sunday_week("date").alias("week")).agg(
        F.count("*").alias("quotes"),
        (F.coalesce(F.sum("close"), F.lit(0)) - F.coalesce(F.sum("open"), F.lit(0)))
        .alias("contribution"))
    weekly = per_share.groupBy("year", "week").agg(F.sum("contribution").alias("_total"))
    joined = per_share.join(small_side(weekly), ["year", "week"])
    return joined.select(
        "share", F.col("year").cast("int"), F.col("week").cast("int"),
        F.col("quotes").cast("long"), F.col("contribution").cast("decimal(38,4)"),
        F.try_divide(F.col("contribution").cast("double"), F.col("_total").cast("double"))
        .alias("weight"))


def weighted_basket_index(typed_quotes: DataFrame, share_weights: DataFrame) -> DataFrame:
    """``date, shares, move, level`` of a weighted index that doesn't jump when a share joins, leaves or misses a day.

    A share's return compares its close with that on its latest earlier day among days with weights. A day's
    move is the weighted mean of the returns, and the level chains the moves from 100. Of repeated quotes the greatest
    close counts; copies of a weight count once.
    """
    weights = (share_weights.where(F.col("Weight") > 0).groupBy(F.col("Date").alias("date"), F.col("Share").alias("share"))
               .agg(F.max("Weight").alias("weight")))
    days = share_weights.select(F.col("Date").alias("date")).distinct()
    closes = (typed_quotes.where((F.col("close") > 0) & F.col("date").isNotNull()).join(small_side(days), "date", "left_semi")
              .groupBy("date", "share").agg(F.max("close").cast("double").alias("close")))
    # One row per share and day at most.
    before = F.lag("close").over(Window.partitionBy("share").orderBy("date"))
    returns = closes.select("date", "share", (F.col("close") / before - 1).alias("gain")).where(F.col("gain").isNotNull())
    moves = returns.join(large_side(weights), ["date", "share"]).groupBy("date").agg(
        F.count("*").alias("shares"), (F.sum(F.col("weight") * F.col("gain")) / F.sum("weight")).alias("move"))
    # One row per day: the running product as a sum of logarithms.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.select("date", "shares", "move", (100 * F.exp(F.sum(F.log1p("move")).over(upto))).alias("level"))
