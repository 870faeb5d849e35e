"""Learned verdicts on URLs whose rule is withheld, and columns that clash."""

from __future__ import annotations

from pyspark.sql import functions as F

from series_lens.llm.queries import URL_RULES
from series_lens.llm.url_filter import judge_urls, learn_verdicts, longest_rule, with_host_and_path


def test_withheld_verdicts_are_learned(spark, root):
    pages = spark.read.parquet(f"{root}/sf0.1/pages.parquet").select("page_id", "url")
    text, verdict = longest_rule(URL_RULES)
    ruled = with_host_and_path(pages).withColumn("truth", verdict).where("truth IS NOT NULL")
    withheld = F.crc32(F.col("url").cast("binary")) % 5 == 0
    rows = learn_verdicts(ruled.withColumn("verdict", F.when(~withheld, F.col("truth")))).where(withheld).collect()
    right = sum(r.verdict == r.truth for r in rows) / len(rows)
    always_allow = sum(r.truth == "allow" for r in rows) / len(rows)
    caught = sum(r.verdict == r.truth == "block" for r in rows) / sum(r.truth == "block" for r in rows)
    print(f"right {right:.3f}, always allow {always_allow:.3f}, blocked ones caught {caught:.3f}, of {len(rows)}")
    assert right >= always_allow + 0.1 and caught >= 0.7


def test_clashing_columns_are_kept(spark):
    rows = [(i, f"http://h{i}.example.{top}/{lang}/{i}", "mine") for i, (top, lang) in enumerate(
        [("com", "de"), ("com", "fr"), ("net", "de"), ("org", "es"), ("org", "en")] * 4)] + [(99, None, None)]
    names = ["tree_verdict", "prediction", "fold", "suffix", "features", "page"]
    pages = spark.createDataFrame(rows, "id int, url string, label string")
    for name in names:
        pages = pages.withColumn(name, F.lit(7))
    judged = judge_urls(pages, URL_RULES)
    assert judged.columns == ["id", "url", "label", *names, "host", "path", "rule", "verdict"]
    found = judged.collect()
    assert len(found) == 21
    assert all(r[name] == 7 for r in found for name in names) and all(r.verdict in ("allow", "block") for r in found)
