"""Jobs whose result SQL doesn't state, against pandas over the same rows."""

import datetime
import math
import os

import numpy as np
import pandas as pd
import pytest

from contrail.plans import cleaned, feed, flights, model

CATEGORIES = ("Origin", "Dest", "Year", "Month", "DayofMonth", "DayOfWeek", "DayOfYear", "UniqueCarrier")


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return cleaned.clean_flight_rows(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def complete(clean):
    """Rows without gaps, once empty and single-valued columns are gone."""
    return clean.loc[:, clean.nunique() > 1].dropna()


def as_text(value) -> str:
    return str(int(value)) if isinstance(value, (int, float, np.integer)) and float(value).is_integer() else str(value)


def ranked_levels(column: pd.Series) -> list[tuple[str, int]]:
    counts = column.map(as_text).value_counts()
    return sorted(counts.items(), key=lambda x: (-x[1], x[0]))


def test_all_null_columns(spark, sf0001, clean):
    rows = {r.column_name: (r.n_rows, r.n_null, r.dropped) for r in cleaned.all_null_column_check(spark, sf0001).collect()}
    assert rows == {c: (len(clean), clean[c].isna().sum(), clean[c].isna().all()) for c in clean}


def test_value_counts(spark, sf0001, clean):
    rows = cleaned.value_counts_per_column(spark, sf0001).toPandas()
    for column in ("UniqueCarrier", "Origin", "Month"):
        of = rows[rows.column_name == column]
        assert dict(zip(of.value, of.n_rows, strict=True)) == dict(ranked_levels(clean[column]))
    assert (rows.groupby("column_name").n_rows.sum() == len(clean)).all()
    gaps = rows[rows.value.isna()]
    assert (gaps.cnt == 0).all() and dict(zip(gaps.column_name, gaps.n_rows, strict=True)) == {
        c: clean[c].isna().sum() for c in set(rows.column_name) if clean[c].isna().any()}


def test_correlations_with_gaps_as_zero(spark, sf0001, clean):
    rows = cleaned.arrival_delay_correlations_null_as_zero(spark, sf0001).collect()
    assert len(rows) == 8
    for r in rows:
        expected = np.corrcoef(clean[r.column_name].fillna(0).astype(float), clean.ArrDelay.astype(float))[0, 1]
        assert math.isclose(r["corr"], expected, rel_tol=1e-6, abs_tol=1e-9)


def test_distance_range(spark, sf0001, complete):
    assert tuple(cleaned.distance_range(spark, sf0001).first()) == (complete.Distance.min(), complete.Distance.max())


def test_hours_of_clock_values(spark, sf0001, clean):
    rows = cleaned.hhmm_hour_mapping(spark, sf0001).collect()
    for r in rows:
        assert r.hour == int(r.hhmm) // 100
    for column in {r.column_name for r in rows}:
        got = {r.hhmm: r.n_rows for r in rows if r.column_name == column}
        assert got == clean[column].dropna().astype(float).value_counts().to_dict()


def test_origins_by_code_descending(spark, sf0001, clean):
    rows = sorted(cleaned.origin_counts_by_code_desc(spark, sf0001).collect())
    counts = clean.Origin.value_counts()
    codes = sorted(counts.index, reverse=True)
    assert [tuple(r) for r in rows] == [(k + 1, code, counts[code]) for k, code in enumerate(codes)]


def test_preview_is_the_smallest_rows(spark, sf0001, clean):
    rows = cleaned.first_rows_preview(spark, sf0001).toPandas().sort_values("position")
    expected = clean.sort_values(list(clean.columns), na_position="first").head(20)
    assert rows.position.tolist() == list(range(1, 21))
    pd.testing.assert_frame_equal(rows[list(clean.columns)].reset_index(drop=True), expected.reset_index(drop=True), check_dtype=False)


def within_rank(values: pd.Series, share: float, found: float) -> bool:
    """Whether found is the share's quantile, give or take one in a thousand ranks."""
    slack = 0.001 + 1 / len(values)
    return (values < found).mean() <= share + slack and (values <= found).mean() >= share - slack


def test_arrival_delay_quantiles(spark, sf0001, clean):
    groups = dict(list(clean.ArrDelay.groupby(clean.Origin.str.strip().str.upper())))
    rows = cleaned.approx_arrival_delay_quantiles(spark, sf0001).collect()
    assert {r.origin: r.n for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        assert all(within_rank(groups[r.origin], share, r[name]) for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")))


def test_feed_lag_quantiles(spark, sf0001):
    messages = pd.read_parquet(os.path.join(sf0001, "delay_reports.parquet")).drop_duplicates("report_id")
    lags = (messages.received_at - messages.event_time) / datetime.timedelta(seconds=1)
    groups = dict(list(lags.groupby(messages.source)))
    rows = feed.feed_lag_quantiles(spark, sf0001).collect()
    assert {r.source: r.n for r in rows} == {k: len(v) for k, v in groups.items()}
    assert all(within_rank(groups[r.source], share, r[name]) for r in rows for share, name in ((0.5, "p50"), (0.99, "p99")))


def test_approximate_distinct_counts(spark, sf0001):
    raw = pd.read_parquet(os.path.join(sf0001, "flight_rows.parquet"))
    rows = {r.column_name: r.approx_distinct for r in flights.approx_distinct_profile(spark, sf0001).collect()}
    assert set(rows) == set(raw.columns)
    assert all(abs(rows[c] - raw[c].nunique()) <= 0.1 * raw[c].nunique() for c in raw)


def test_sql_over_the_cleaned_flights(spark, sf0001, clean):
    rows = {r.UniqueCarrier: r for r in cleaned.flight_sql_view(spark, sf0001).collect()}
    for carrier, group in clean.groupby("UniqueCarrier"):
        assert rows.pop(carrier).flights == len(group)
    assert not rows
    late = cleaned.flight_sql_view(spark, sf0001, "SELECT count(*) AS n FROM late WHERE ArrDelay > 60", "late").first()
    assert late.n == (clean.ArrDelay > 60).sum()


def test_distance_bins(spark, sf0001, complete):
    low, high = math.floor(complete.Distance.min()), math.floor(complete.Distance.max() + 1)
    edges = model.distance_bin_edges(spark, sf0001).toPandas().sort_values("bucket")
    expected = np.linspace(low, high, len(edges) + 1)
    assert np.allclose(edges.lower, expected[:-1]) and np.allclose(edges.upper, expected[1:])
    counts = model.distance_bin_counts(spark, sf0001).toPandas().sort_values("bucket")
    assert counts.n_rows.tolist() == np.histogram(complete.Distance, [*edges.lower, high])[0].tolist()


def test_category_levels(spark, sf0001, complete):
    index = model.category_index(spark, sf0001).toPandas()
    hot = model.one_hot_levels(spark, sf0001).toPandas()
    assert set(index.column_name) == {c for c in CATEGORIES if c in complete}
    for column in set(index.column_name):
        levels = ranked_levels(complete[column])
        of = index[index.column_name == column].sort_values("idx")
        assert list(zip(of.value, of.n_rows, strict=True)) == levels and of.idx.tolist() == list(range(len(levels)))
        slots = hot[hot.column_name == column].set_index("value").slot
        assert [None if pd.isna(slots[v]) else int(slots[v]) for v, _ in levels] == [*range(len(levels) - 1), None]


def test_layout_and_selected_slots(spark, sf0001, complete):
    layout = sorted(model.feature_vector_layout(spark, sf0001).collect())
    assert [r.slot for r in layout] == list(range(len(layout)))
    for column in CATEGORIES:
        if column in complete:
            assert [r.level for r in layout if r.source_column == column] == [v for v, _ in ranked_levels(complete[column])][:-1]
    scores = {r.slot: r.statistic for r in model.chi_square_scores(spark, sf0001).collect()}
    best = sorted(scores, key=lambda slot: (-scores[slot], slot))[:10]
    top = {r.slot: (r["rank"], r.position) for r in model.chi_square_top_slots(spark, sf0001).collect()}
    assert top == {slot: (best.index(slot) + 1, sorted(best).index(slot)) for slot in best}
    for r in model.selected_slot_categories(spark, sf0001).collect():
        assert r.slot == sorted(best)[r.position] and (r.value == 0) <= (r.category == 0)


def test_split_sizes(spark, sf0001, complete):
    sizes = {r["split"]: r.n_rows for r in model.train_test_split_sizes(spark, sf0001).collect()}
    assert sum(sizes.values()) == len(complete)
    assert abs(sizes["test"] - 0.3 * len(complete)) <= 4 * math.sqrt(0.21 * len(complete))
