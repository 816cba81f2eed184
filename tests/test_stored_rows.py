"""Rows that several passes read are made once, and what made them leaves the disk."""

import time

from pyspark.sql import functions as F

from wayfarer.ml import metrics
from wayfarer.plans import recommend
from wayfarer.plans.storage import CLEANUP_KEY, written, written_by


def test_thresholds_make_their_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def label(i):
        made.add(1)
        return i % 12

    rows = spark.range(50).select(label("id").alias("label"), F.array_repeat(F.lit(1 / 12), 12).alias("probability"))
    assert len(metrics.search_thresholds(rows)) == 12 and made.value == 50


def test_a_report_makes_its_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def prediction(i):
        made.add(1)
        return i % 3

    rows = spark.range(60).select((F.col("id") % 4).cast("int").alias("label"), prediction("id").alias("prediction"))
    report = {r.label: r for r in metrics.classification_report(rows).collect()}
    assert made.value == 60 and report["accuracy"].support == 60
    assert (report["2"].precision, report["2"].recall, report["2"].support) == (5 / 20, 5 / 15, 15)


def test_a_report_keeps_missing_labels_and_predictions_apart(spark):
    rows = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (2, 0), (None, 1), (None, None), (1, None)], "label int, prediction int")
    found = [(r.label, r.precision, r.recall, r.support) for r in metrics.classification_report(rows).collect()]
    assert sorted(found[:-3], key=str) == [("0", 2 / 3, 2 / 3, 3), ("1", 0, 0, 1), ("2", 0, 0, 1), (None, 0, 0, 0), (None, 0, 0, 2)]
    assert [r[0] for r in found[-3:]] == ["accuracy", "macro avg", "weighted avg"] and {r[3] for r in found[-3:]} == {7}
    none = metrics.classification_report(rows.where("label > 5")).collect()
    assert [(r.label, r.f1, r.support) for r in none] == [(n, None, None) for n in ("accuracy", "macro avg", "weighted avg")]


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").split()
    return {f for f in files if "shuffle_" in f}


def _gone(spark, before: set[str]) -> bool:
    """Whether no newer shuffle file is left, after a while at most."""
    for _ in range(50):
        if _shuffle_files(spark) <= before:
            return True
        time.sleep(0.2)
    return False


def test_stored_tables_leave_no_shuffle_files(spark):
    before, own = _shuffle_files(spark), spark.conf.get(CLEANUP_KEY, None)
    table = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevenths")
    assert _gone(spark, before) and spark.conf.get(CLEANUP_KEY, None) == own
    assert table.count() == 7


def test_tables_stored_by_a_key_meet_without_a_shuffle(spark):
    a, b = (written_by(spark.range(100).select("id", (F.col("id") * n).alias(f"x{n}")), "products", "id") for n in (2, 3))
    both = a.hint("merge").join(b, "id", "left")
    assert both.where("3 * x2 = 2 * x3").count() == 100 and not spark.catalog.listTables()
    assert "SortMergeJoin" in (plan := both._jdf.queryExecution().executedPlan().toString()) and "Exchange" not in plan
