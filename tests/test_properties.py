"""Properties on generated feeds (made-up names and counts, including broken dates, NULLs,
repeated rows and repeated keys), checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from series_lens.operators.basket import build_basket_index
from series_lens.operators.panel import build_case_panel, previous_day_join
from series_lens.plans.report import compare_report
from series_lens.sources.tables import typed_case_rows, typed_quote_rows
from tests import fixtures

START = dt.date(2020, 2, 24)
DAYS = 20
NAMES = ["Aland", "Ärö", "Bel"]
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def _date_text(day: int, style: int) -> str:
    d = START + dt.timedelta(days=day)
    return [f"{d.day:02d}/{d.month:02d}/{d.year}", f"{d.day}/{d.month}/{d.year}",
            "31/02/2020", d.isoformat()][style]


case_row = st.tuples(
    st.integers(0, DAYS - 1), st.sampled_from([0, 0, 0, 1, 2, 3]),
    st.one_of(st.none(), st.integers(-5, 60)), st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.none(), st.sampled_from(NAMES)),
    st.sampled_from(["Europe", "Europe", "Europe", "Asia", "europe"]))
case_rows = st.lists(case_row, min_size=1, max_size=40).map(
    lambda rows: rows + rows[: len(rows) // 4])  # some exact repeats

price = st.one_of(st.none(), st.integers(100, 20000).map(lambda c: Decimal(c) / 100))
quote_row = st.tuples(st.integers(0, DAYS - 1), st.sampled_from(["S1", "S2", "S3"]), price, price)
quote_rows = st.lists(quote_row, min_size=1, max_size=40).map(lambda rows: rows + rows[:3])


def _cases_df(spark, rows):
    data = [(_date_text(d, s), c, k, n, cont) for d, s, c, k, n, cont in rows]
    return fixtures.case_records(spark, data)


def _quotes_df(spark, rows):
    data = [((START + dt.timedelta(days=d)).isoformat(), s,
             None if o is None else float(o), None if c is None else float(c))
            for d, s, o, c in rows]
    return fixtures.share_quotes(spark, data)


def _readable(day, style):
    return style in (0, 1)


def brute_panel(rows):
    best = {}
    for d, s, c, k, n, cont in rows:
        if cont != "Europe" or n is None or not _readable(d, s):
            continue
        date = START + dt.timedelta(days=d)
        rank = (c is not None, c if c is not None else 0, k is not None, k if k is not None else 0)
        if (date, n) not in best or rank > best[(date, n)][0]:
            best[(date, n)] = (rank, c, k)
    out = set()
    for (date, n), (_, c, k) in best.items():
        prev = best.get((date - dt.timedelta(days=1), n))
        pc, pk = (prev[1], prev[2]) if prev else (None, None)

        def ratio(x, p):
            return None if x is None or p is None or p == 0 else round((x - p) / p, 9)

        rc, rk = ratio(c, pc), ratio(k, pk)
        out.add((date, c or 0, k or 0, n, "Europe", pc or 0, pk or 0, rc or 0.0, rk or 0.0))
    return out


def _rounded(rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


@SETTINGS
@given(rows=case_rows)
def test_panel_matches_brute_force(spark, rows):
    got = build_case_panel(typed_case_rows(_cases_df(spark, rows))).collect()
    assert _rounded(tuple(r) for r in got) == _rounded(brute_panel(rows))


@SETTINGS
@given(rows=case_rows)
def test_previous_day_forms_agree_on_unique_keys(spark, rows):
    unique = {}
    for r in rows:
        unique.setdefault((r[0], r[4]), r)
    typed = typed_case_rows(_cases_df(spark, list(unique.values())))
    joined = {(r.date, r.country): (r.cases_prev, r.dead_prev)
              for r in previous_day_join(typed).collect()}
    panel = {(r.date, r.country): (r.cases_prev, r.dead_prev)
             for r in build_case_panel(typed).collect()}
    assert set(joined) == set(panel)
    for key, (c, k) in joined.items():
        assert panel[key] == (c or 0, k or 0)


@SETTINGS
@given(rows=quote_rows)
def test_index_matches_brute_force(spark, rows):
    seen = {(START + dt.timedelta(days=d), s, o, c) for d, s, o, c in rows}
    want = {}
    for date, _, o, c in seen:
        so, sc = want.get(date, (None, None))
        want[date] = (so if o is None else (so or 0) + o, sc if c is None else (sc or 0) + c)
    want = {d: (o, c, None if o is None or c is None else c - o) for d, (o, c) in want.items()}
    got = {r.date: (r.open, r.close, r.diff)
           for r in build_basket_index(typed_quote_rows(_quotes_df(spark, rows))).collect()}
    assert got == want


@SETTINGS
@given(cases=case_rows, quotes=quote_rows,
       names=st.lists(st.sampled_from(NAMES + ["nowhere"]), min_size=1, max_size=4),
       relative=st.booleans())
def test_grains_agree_and_running_total_ends_at_the_sum(spark, cases, quotes, names, relative):
    panel = build_case_panel(typed_case_rows(_cases_df(spark, cases))).cache()
    index = build_basket_index(typed_quote_rows(_quotes_df(spark, quotes))).cache()
    end = START + dt.timedelta(days=DAYS - 1)
    totals = []
    for grain in ("day", "week", "month"):
        rep = compare_report(panel, index, START, end, names, measure="cases",
                             relative=relative, grain=grain).collect()
        metric = round(sum(r.metric for r in rep), 6)
        moves = sum((r.index_move for r in rep if r.index_move is not None), Decimal(0))
        if rep:
            assert rep[-1].index_running == moves
        totals.append((metric, moves, len(rep) > 0))
    assert totals[0] == totals[1] == totals[2]
    panel.unpersist()
    index.unpersist()


def test_generated_odd_rows_are_really_odd(spark):
    rows = [(0, 2, 5, 1, "Aland", "Europe"), (1, 3, 5, 1, "Aland", "Europe"),
            (2, 1, None, None, None, "europe")]
    typed = typed_case_rows(_cases_df(spark, rows)).collect()
    assert [r.date for r in typed] == [None, None, START + dt.timedelta(days=2)]
    assert typed_case_rows(_cases_df(spark, rows)).where(F.col("country").isNull()).count() == 1
