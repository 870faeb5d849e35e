"""URL filtering: rules first, then gradient-boosted trees on lexical features.

A rule names a host and the start of a path; it fits the host, its subdomains, and paths that begin
so. URLs that a rule decides are the labelled examples. The trees learn from all of them and judge
the rest by length, depth, digit ratio, entropy, parameter counts and suffix statistics: how many
URLs share the host's suffix, the path's first folder, or both and the character that follows, and
which share of them is blocked. URLs are dealt into folds, and these shares leave out the URL's own
fold, so no label takes part in its own prediction.

A null URL, or one without ``://``, has an empty host and path and is judged by the trees too.
Repeated rows are judged alike; all other columns are kept. If the rules label no URL, or all alike,
nothing can be learned and unruled URLs get that one verdict (``allow`` without any label).
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lens.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_BUCKETS, FOLDS = 1024, 5
TREES, DEPTH = 20, 3
LEXICAL = ("url_length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens")
SHARED_PARTS = ("suffix", "folder", "corner")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` from ``url``."""
    rest = F.coalesce(F.regexp_extract("url", r"^(?s:.*?)://((?s:.*))$", 1), F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def longest_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict for ``host`` and ``path``, else null.

    ``rules`` holds (verdict, host, start of path).
    """
    text = verdict = None
    for outcome, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path))
        text = text.when(fits, host + path) if text is not None else F.when(fits, host + path)
        verdict = verdict.when(fits, outcome) if verdict is not None else F.when(fits, outcome)
    if text is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return text, verdict


def _entropy(text: Column) -> Column:
    """Bits per character of a text."""
    letters = F.split(text, "")
    shares = F.transform(F.array_distinct(letters),
                         lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
    return -F.aggregate(shares, F.lit(0.0), lambda total, p: total + p * F.log2(p))


def with_lexical_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features, the fold and the buckets of shared parts of rows with url, host and path."""
    url = F.coalesce(F.col("url"), F.lit(""))
    suffix = F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0)
    folder = F.regexp_extract("path", r"^/[^/]*/", 0)

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(SUFFIX_BUCKETS))

    return (pages
            .withColumn("url_length", F.length(url).cast("double"))
            .withColumn("host_length", F.length("host").cast("double"))
            .withColumn("depth", (F.size(F.split("path", "/")) - 1).cast("double"))
            .withColumn("labels", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("digit_ratio", F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)))
            .withColumn("entropy", _entropy(F.col("host")))
            .withColumn("parameters", F.length(F.regexp_replace(url, "[^=]", "")).cast("double"))
            .withColumn("hyphens", F.length(F.regexp_replace("host", "[^-]", "")).cast("double"))
            .withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), url), F.lit(FOLDS)))
            .withColumn("suffix", bucket(suffix))
            .withColumn("folder", bucket(folder))
            .withColumn("corner", bucket(suffix, F.regexp_extract("path", r"^/[^/]*/.?", 0))))


def shared_part_statistics(rated: DataFrame, part: str, blocked: Column) -> DataFrame:
    """Per bucket of ``part`` and fold: URLs and the blocked share of labelled ones in the other folds.

    At most SUFFIX_BUCKETS * FOLDS rows.
    """
    folds = rated.groupBy(part, "fold").agg(F.count("*").alias("urls"), F.count(blocked).alias("known"),
                                            F.coalesce(F.sum(blocked), F.lit(0.0)).alias("blocked"))

    def elsewhere(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(part)) - F.col(column)

    return folds.select(part, "fold", F.log1p(elsewhere("urls").cast("double")).alias(f"{part}_urls"),
                        ((elsewhere("blocked") + 1) / (elsewhere("known") + 2)).alias(f"{part}_blocked"))


def learn_verdicts(judged: DataFrame) -> DataFrame:
    """Fill each null ``verdict`` of rows with url, host and path by trees fitted to the other rows."""
    # The features go beside the row, under one name, so that no column of the input can clash.
    rated = stored(with_lexical_features(judged.select("url", "host", "path", F.struct(*judged.columns).alias("page")))
                   .select("page", "fold", *SHARED_PARTS, *LEXICAL), "url-features")
    blocked = (F.col("page.verdict") == "block").cast("double")
    statistics = [stored(shared_part_statistics(rated, part, blocked), f"url-{part}") for part in SHARED_PARTS]
    for part, table in zip(SHARED_PARTS, statistics, strict=True):
        rated = rated.join(F.broadcast(table), [part, "fold"])
    features = [*LEXICAL, *(f"{part}_{what}" for part in SHARED_PARTS for what in ("urls", "blocked"))]
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    labelled = rated.where(blocked.isNotNull()).withColumn("label", blocked)
    seen = {row["label"] for row in labelled.select("label").distinct().collect()}
    if len(seen) < 2:
        found = F.lit("block" if seen == {1.0} else "allow")
    else:
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(
            vectors.transform(labelled).select("features", "label"))
        rated = model.transform(vectors.transform(rated))
        found = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return rated.select(F.col("page").withField("verdict", F.coalesce("page.verdict", found)).alias("page")).select("page.*")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to rows with ``url``."""
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    text, verdict = longest_rule(rules)
    return learn_verdicts(
        with_host_and_path(pages.select(*columns)).withColumn("rule", text).withColumn("verdict", verdict))
