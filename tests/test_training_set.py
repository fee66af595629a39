"""The encoded training set equals one-hot encoding by hand."""

from collections import Counter

from contrail.operators.features import CATEGORICAL_COLUMNS
from contrail.plans import cleaned, model


def _encoded_by_hand(rows, layout):
    slots = {(s.source_column, s.level): s.slot for s in layout}
    low, high = min(r["Distance"] for r in rows) // 1, (max(r["Distance"] for r in rows) + 1) // 1
    found = Counter()
    for r in rows:
        scalars = {c: r[c] // 100 for c in ("DepTime", "CRSDepTime", "CRSArrTime")}
        scalars |= {c: r[c] for c in ("CRSElapsedTime", "DepDelay", "TaxiOut")}
        scalars["DisType"] = sum(r["Distance"] >= low + i * (high - low) / 6 for i in range(1, 6))
        vector = {slots[c, None]: float(v) for c, v in scalars.items() if v and (c, None) in slots}
        vector |= {slots[c, str(r[c])]: 1.0 for c in CATEGORICAL_COLUMNS if c in r and (c, str(r[c])) in slots}
        found[r["ArrDelay"], tuple(sorted(vector.items()))] += 1
    return found


def test_training_set_equals_encoding_by_hand(spark, odd, sf0001):
    for tables in (odd, sf0001):
        rows = [r.asDict() for r in cleaned.complete_flight_rows(spark, tables).collect()]
        expected = _encoded_by_hand(rows, model.feature_vector_layout(spark, tables).collect())
        stored = model.encoded_training_set(spark, tables)
        assert dict(stored.dtypes) == {"label": "double", "slots": "array<int>", "values": "array<double>"}
        assert Counter((r.label, tuple(zip(r.slots, r["values"], strict=True))) for r in stored.collect()) == expected
