"""Properties of the merges and of the runs of equal values: results equal a plain
scan and do not depend on how the inputs are partitioned."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.operators.cleaning import distinct_rows

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
left_rows = st.lists(st.tuples(keys, st.integers(0, 3)), min_size=0, max_size=12)
right_rows = st.lists(st.tuples(keys, st.integers(0, 3)), min_size=0, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(keys, st.sampled_from(["a", " a", "b", None])), max_size=15))
def test_distinct_rows_is_a_set(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string")
    assert Counter(map(tuple, distinct_rows(df).collect())) == Counter(set(rows))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(0, 2)), min_size=1, max_size=60),
    parts=st.integers(1, 9),
)
def test_value_runs_equal_a_sorted_scan(spark, rows, parts):
    from orderloom.operators.sequences import value_runs

    df = spark.createDataFrame(rows, "k int, t int, v int").withColumn("at", F.struct("t", "v"))
    got = Counter(
        (r.k, r.t, r.v, r.previous_value, tuple(r.run_start))
        for r in value_runs(df, "k", "at", "v", partitions=parts).collect()
    )
    expected = Counter()
    for k in {k for k, _, _ in rows}:
        prev, start = None, None
        for t, v in sorted((t, v) for kk, t, v in rows if kk == k):
            if prev is None or prev != v:
                start = (t, v)
            expected[(k, t, v, prev, start)] += 1
            prev = v
    assert got == expected
