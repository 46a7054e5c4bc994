"""The distributed running total and ordinal agree with pandas."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from people_profiler.operators.ranking import MAX, SUM, ordinal, running_aggregates, running_total

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-50, 50), st.integers(0, 9)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_running_totals_match_pandas(spark, data):
    df = spark.createDataFrame(data, "g string, k long, w long").repartition(5)
    pdf = pd.DataFrame(data, columns=["g", "k", "w"]).fillna({"g": "<null>"}).sort_values(["g", "k"])
    pdf["cum"] = pdf.groupby("g")["w"].cumsum()
    pdf["run_max"] = pdf.groupby("g")["w"].cummax()
    pdf["total"] = pdf.groupby("g")["w"].transform("sum")
    pdf["pos"] = pdf.groupby("g").cumcount()
    want = {(r.g, r.k): (r.cum, r.run_max, r.total, r.pos) for r in pdf.itertuples()}

    got_sum = {
        (r["g"] or "<null>", r["k"]): (r["_cum"], r["_total"])
        for r in running_total(df, ["g"], ["k"], weight="w").collect()
    }
    got_max = {
        (r["g"] or "<null>", r["k"]): r["m"]
        for r in running_aggregates(df, ["g"], ["k"], {"m": ("w", MAX), "s": ("w", SUM)}).collect()
    }
    got_pos = {(r["g"] or "<null>", r["k"]): r["position"] for r in ordinal(df, ["g"], ["k"]).collect()}
    for key, (cum, run_max, total, pos) in want.items():
        assert got_sum[key] == (cum, total)
        assert got_max[key] == run_max
        assert got_pos[key] == pos
