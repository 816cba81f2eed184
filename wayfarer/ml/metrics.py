"""Scoring of 12-class probabilities: averaging, decisions and quality.

Probabilities are ``array<double>`` columns keyed by ``sid``.  Decisions are
array expressions; quality measures aggregate a confusion table whose size
is bounded by classes x classes, so nothing row-sized leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.plans.storage import written
from wayfarer.schemas import CLASSES

N_CLASSES = len(CLASSES)


def average_probabilities(scored: DataFrame, key: str = "sid", prob: str = "probability",
                          n_classes: int = N_CLASSES) -> DataFrame:
    """Element-wise mean of several models' probability vectors per key."""
    return scored.groupBy(key).agg(*[F.avg(F.get(F.col(prob), c)).alias(f"_p{c}")
                                     for c in range(n_classes)]).select(
        key, F.array(*[F.col(f"_p{c}") for c in range(n_classes)]).alias(prob))


def argmax_class(prob: Column) -> Column:
    """Index of the largest probability; the lowest index wins a tie."""
    return (F.array_position(prob, F.array_max(prob)) - 1).cast("int")


def recommend_mode(scored: DataFrame, prob: str = "probability") -> DataFrame:
    return scored.select("sid", argmax_class(F.col(prob)).alias("recommend_mode"))


def threshold_class(prob: Column, thresholds: list[float]) -> Column:
    """The lowest class whose probability exceeds its threshold, else 0."""
    th = F.array(*[F.lit(float(t)) for t in thresholds])
    above = F.zip_with(prob, th, lambda p, t: p > t)
    return F.greatest(F.array_position(above, True) - 1, F.lit(0)).cast("int")


def threshold_labels(scored: DataFrame, thresholds: list[float] | None = None,
                     prob: str = "probability") -> DataFrame:
    thresholds = thresholds if thresholds is not None else [0.2] * N_CLASSES
    return scored.select("sid", threshold_class(F.col(prob), thresholds).alias("threshold_mode"))


def per_class_counts(pred: DataFrame, truth: str = "label", predicted: str = "prediction") -> DataFrame:
    """class, tp, fp, fn, support for every class seen in truth or predictions.
    The counts of pairs are stored first: whoever reads the classes several times
    then reads these few rows again, not ``pred``."""
    pairs = written(pred.groupBy(truth, predicted).agg(F.count("*").alias("n")), "class_pairs")
    as_truth = pairs.groupBy(F.col(truth).alias("class")).agg(
        F.sum(F.when(F.col(truth) == F.col(predicted), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support"))
    as_pred = pairs.groupBy(F.col(predicted).alias("class")).agg(F.sum("n").alias("predicted"))
    joined = as_truth.join(as_pred, "class", "full").fillna(0, ["tp", "support", "predicted"])
    return joined.select("class", "tp", (F.col("predicted") - F.col("tp")).alias("fp"),
                         (F.col("support") - F.col("tp")).alias("fn"), "support")


def _prf(counts: DataFrame) -> DataFrame:
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return counts.select("class", p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                         F.col("support").cast("bigint").alias("support"))


def weighted_f1(pred: DataFrame, truth: str = "label", predicted: str = "prediction") -> DataFrame:
    """One row: per-class F1 weighted by true support."""
    prf = _prf(per_class_counts(pred, truth, predicted))
    return prf.agg((F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def weighted_f1_value(pred: DataFrame, truth: str = "label", predicted: str = "prediction") -> float:
    return float(weighted_f1(pred, truth, predicted).first()[0] or 0.0)


def weighted_f1_by(pred: DataFrame, by: list[str], truth: str = "label", predicted: str = "prediction") -> DataFrame:
    """``by``, n_rows, weighted_f1: the weighted F1 of every group of rows.

    Rows are first counted by group, truth and prediction; each count then
    speaks once for its true class and once for its predicted one, so all
    groups are scored by one aggregation, without a join."""
    n, hit = F.col("n"), F.col(truth).cast("int") == F.col(predicted).cast("int")
    said = F.array(F.struct(F.col(truth).cast("int").alias("class"), n.alias("support"), n.alias("seen"), F.when(hit, 2 * n).otherwise(0).alias("twice_hit")),
                   F.struct(F.col(predicted).cast("int").alias("class"), F.lit(0).cast("bigint").alias("support"), n.alias("seen"), F.lit(0).cast("bigint").alias("twice_hit")))
    classes = (pred.groupBy(*by, truth, predicted).agg(F.count("*").alias("n")).select(*by, F.inline(said))
               .groupBy(*by, "class").agg(*[F.sum(c).alias(c) for c in ("support", "seen", "twice_hit")]))
    f1 = F.col("twice_hit") / F.col("seen")
    return classes.groupBy(*by).agg(F.sum("support").alias("n_rows"), (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def classification_report(pred: DataFrame, truth: str = "label", predicted: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and
    weighted averages."""
    counts = per_class_counts(pred, truth, predicted)
    prf = _prf(counts)
    per_class = prf.select(F.col("class").cast("string").alias("label"), "precision", "recall", "f1", "support")
    total = F.sum("support")
    acc = counts.agg(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"),
                     (F.sum("tp") / total).alias("f1"), total.cast("bigint").alias("support"))
    macro = prf.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    total.cast("bigint").alias("support"))
    weighted = prf.agg(F.lit("weighted avg").alias("label"),
                       *[(F.sum(F.col(m) * F.col("support")) / total).alias(m)
                         for m in ("precision", "recall", "f1")],
                       total.cast("bigint").alias("support"))
    return per_class.unionByName(acc).unionByName(macro).unionByName(weighted)


# F2 scores are summed as whole numbers, so that equal thresholds tie exactly:
# the least common multiple of 5 to 16 stands for a score of 5.
F2_WHOLE = 720720


def search_thresholds(scored: DataFrame, label: str = "label", prob: str = "probability",
                      resolution: int = 100, start: float = 0.2,
                      n_classes: int = N_CLASSES) -> list[float]:
    """Per-class probability thresholds maximising mean per-row F2.

    Classes are tuned in order, each with the others fixed.  A row predicts
    every class above its threshold; its F2 is 5 / (4 + predicted) when the
    true class is predicted, else 0.  For one class, a row's F2 takes just
    two values depending on whether the candidate threshold lies below its
    probability, so all candidates are scored in one aggregation whose
    groups are candidate indices.  The rows are stored first, since every class
    reads them.
    """
    th = [start] * n_classes
    cands = [i / resolution for i in range(resolution)]
    cand_arr = F.array(*[F.lit(c) for c in cands])
    base = written(scored.select(F.col(label).alias("y"), F.col(prob).alias("p")), "scored")
    for c in range(n_classes):
        th_arr = F.array(*[F.lit(float(t)) for t in th])
        above = F.zip_with(F.col("p"), th_arr, lambda p, t: (p > t).cast("int"))
        others = F.aggregate(above, F.lit(0), lambda a, x: a + x) - F.get(above, c)
        y_hit_other = F.get(above, F.col("y")) == 1
        pc = F.get(F.col("p"), c)
        f2 = lambda predicted: (F.lit(F2_WHOLE) / (4 + predicted)).cast("bigint")
        f2_in = F.when((F.col("y") == c) | y_hit_other, f2(1 + others)).otherwise(0)
        f2_out = F.when(F.col("y") == c, 0).when(y_hit_other, f2(others)).otherwise(0)
        j = F.aggregate(cand_arr, F.lit(0), lambda a, t: a + (pc > t).cast("int"))
        rows = base.select(j.alias("j"), f2_in.alias("fin"), f2_out.alias("fout")).groupBy("j").agg(
            F.sum("fout").alias("out"), F.sum(F.col("fin") - F.col("fout")).alias("gain")).collect()
        total_out = sum(r["out"] for r in rows)
        gain_at = {r["j"]: r["gain"] for r in rows}
        best_t, best = None, None
        for i, t in enumerate(cands):
            # candidate i counts rows whose probability is above t, i.e. j > i
            score = total_out + sum(g for jj, g in gain_at.items() if jj > i)
            if best is None or score > best:
                best, best_t = score, t
        th[c] = best_t
    return th
