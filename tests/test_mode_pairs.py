"""Ratios and differences between the modes offered in a session."""

from wayfarer.operators import pivots

PLAN_LISTS = "sid long, plan_list array<struct<distance:bigint, price:bigint, eta:bigint, transport_mode:int>>"
# Longer methods are interpreted: the JVM doesn't compile them (HotSpot's HugeMethodLimit).
LONGEST_COMPILED_METHOD = 8000


def _longest_method(df) -> int:
    """Bytes of the longest method that Spark generates for ``df``."""
    debug = df.sparkSession._jvm.java.lang.Class.forName("org.apache.spark.sql.execution.debug.package$").getField("MODULE$").get(None)
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def test_mode_pairs_run_as_compiled_code(spark, tmp_path):
    spark.createDataFrame([(1, [(10, 2, 5, 1)])], PLAN_LISTS).write.parquet(path := str(tmp_path / "plan_lists"))
    for pairs in (pivots.mode_pair_ratios, pivots.mode_pair_differences):
        assert _longest_method(pairs(spark.read.parquet(path))) < LONGEST_COMPILED_METHOD


def test_means_pick_the_plans_of_a_mode_once(spark):
    rows = spark.createDataFrame([(1, [(10, 2, 5, 3), (20, None, 6, 3)])], PLAN_LISTS)
    means = pivots.mode_means(rows, modes=[3])
    assert tuple(means.first()) == (1, 15.0, 2.0, 5.5)
    assert means._jdf.queryExecution().optimizedPlan().toString().count("transport_mode = 3") == 1


def test_mode_pairs_of_odd_plan_lists(spark):
    plans = [(10, None, 5, 1), (5, 2, 0, 3), (20, 4, 0, 1), (7, 7, 7, None), (None, None, None, 11)]
    rows = spark.createDataFrame([(1, plans), (2, []), (3, None), (4, [(7, 7, 7, None)]), (None, plans), (5, plans), (5, plans)], PLAN_LISTS)
    for pairs, expected in ((pivots.mode_pair_ratios, (3.0, 2.0, None)), (pivots.mode_pair_differences, (10.0, 2.0, 2.5))):
        found = [tuple(r) for r in pairs(rows).collect()]
        assert len(found) == 55 * 5 and {r[0] for r in found} == {1, 4, None, 5}
        assert len({r[1:3] for r in found}) == 55 and all(1 <= r[1] < r[2] <= 11 for r in found)
        valued = [r for r in found if r[3:] != (None, None, None)]
        assert sorted(valued, key=str) == sorted([(sid, 1, 3, *expected) for sid in (1, None, 5, 5)], key=str)
