"""Generated inputs: the merge and the salted join agree with brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coachlens.operators import merge_outer, salted_join

keys = st.sampled_from([None, 1, 2, 3])
side = st.lists(st.tuples(keys, st.sampled_from(["p", "q", "r"])), max_size=8)


def _brute_merge(left, right, match_nulls):
    out, used = [], set()
    for lk, lv in left:
        partners = [(j, rv) for j, (rk, rv) in enumerate(right)
                    if (lk is not None and lk == rk) or (match_nulls and lk is None and rk is None)]
        for j, rv in partners:
            used.add(j)
            out.append((lk, lv, rv))
        if not partners:
            out.append((lk, lv, None))
    out += [(rk, None, rv) for j, (rk, rv) in enumerate(right) if j not in used]
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=side, right=side, match_nulls=st.booleans())
def test_merge_outer(spark, left, right, match_nulls):
    ldf = spark.createDataFrame(left, "k long, a string")
    rdf = spark.createDataFrame(right, "k long, b string")
    got = merge_outer(ldf, rdf, "k", match_nulls=match_nulls, hot_rows=2).collect()
    assert sorted(map(tuple, got), key=str) == _brute_merge(left, right, match_nulls)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(big=st.lists(keys, max_size=30), hot_rows=st.integers(min_value=1, max_value=5),
       how=st.sampled_from(["inner", "left", "left_anti"]))
def test_salted_join(spark, big, hot_rows, how):
    bdf = spark.createDataFrame([(i, k) for i, k in enumerate(big)], "id long, k long")
    sdf = spark.createDataFrame([(1, "one"), (2, "two"), (4, "four")], "key long, name string")
    plain = bdf.join(sdf, bdf.k == sdf.key, how).collect()
    salted = salted_join(bdf, sdf, "k", "key", how, salt_by=["id"], hot_rows=hot_rows).collect()
    assert sorted(map(tuple, salted), key=str) == sorted(map(tuple, plain), key=str)
