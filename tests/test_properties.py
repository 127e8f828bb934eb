"""Properties that must hold for any input, checked on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shipaudit.functions import guard_identifier_list, weight_band
from shipaudit.operators import keep_first, with_position

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=200, allow_nan=False)), max_size=30))
def test_weight_lies_in_its_band_and_above_the_one_before(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for weight, band in df.select("x", weight_band("x")).collect():
        if weight is None:
            assert band is None
            continue
        number, unit = int(band[:-2]), band[-2:]
        assert unit == ("oz" if weight < 1 else "lb")
        in_unit = weight * {"oz": 16, "lb": 1}[unit]
        assert number - 1 < in_unit <= number


token = st.text(alphabet=st.sampled_from(list("0123456789 `abc")), max_size=6)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(token, min_size=1, max_size=5).map(",".join)), max_size=20))
def test_guarding_is_idempotent_and_keeps_token_count(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    once = df.select(guard_identifier_list("t").alias("t"))
    twice = once.select(guard_identifier_list("t").alias("t"))
    a, b = [r[0] for r in once.collect()], [r[0] for r in twice.collect()]
    assert a == b
    for cell, guarded in zip(cells, a):
        if cell is None:
            assert guarded is None
        else:
            assert len(guarded.split(",")) == len(cell.split(","))
            assert all(t.startswith("`") for t in guarded.split(","))


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "B", "é", "a "]), st.integers(-5, 5)), min_size=1, max_size=60),
    st.integers(1, 7),
)
def test_positions_are_a_dense_rank_of_the_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    got = with_position(df, ["k", "v"], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    keys = [(r.k.encode("utf-8"), r.v) for r in got]
    assert keys == sorted(keys)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["1", "2", None]), st.integers(0, 1000)), max_size=40))
def test_keep_first_keeps_the_least_row_per_key_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, o int")
    out = keep_first(df, ["a", "b"], ["o"])
    expected = {}
    for a, b, o in rows:
        if (a, b) not in expected or o < expected[(a, b)]:
            expected[(a, b)] = o
    assert sorted((r.a or "", r.b or "", r.o) for r in out.collect()) == sorted(
        (a or "", b or "", o) for (a, b), o in expected.items()
    )
    again = keep_first(out, ["a", "b"], ["o"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)
