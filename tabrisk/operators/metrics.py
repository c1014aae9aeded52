"""Evaluation of scored rows: confusion cells, label metrics, ROC analysis.

Every metric of a group derives from one aggregation of four confusion
cells, so a report costs one pass instead of one pass per metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.operators.ranking import prefix_sums


def _div0(num: Column, den: Column) -> Column:
    """num / den, and 0 when den is 0 (the 0/0 convention of the reports)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_cells(scored: DataFrame, group_cols: Sequence[str], label: str = "stroke",
                    prediction: str = "prediction") -> DataFrame:
    """One row per group with ``c<true><predicted>`` counts for classes 0 and 1,
    over rows with a non-null prediction (prediction 1.0 is class 1)."""
    y = F.col(label)
    p = F.col(prediction)
    cells = [F.count_if((y == t) & (p == float(q))).alias(f"c{t}{q}")
             for t in (0, 1) for q in (0, 1)]
    return (scored.where(p.isNotNull()).groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.count_if(y.cast("double") == p).alias("correct"), *cells))


def cells_to_long(cells: DataFrame, group_cols: Sequence[str], label: str = "stroke") -> DataFrame:
    """Four rows per group, empty cells included, from ``confusion_cells``."""
    entries = F.array(*[F.struct(F.lit(t).alias(label), F.lit(q).alias("predicted"),
                                 F.col(f"c{t}{q}").alias("rows"))
                        for t in (0, 1) for q in (0, 1)])
    return cells.select(*group_cols, F.inline(entries))


def class_metrics(cells: DataFrame, cls: int) -> dict[str, Column]:
    """Precision, recall, F1 and support of one class from the cell columns."""
    other = 1 - cls
    tp = F.col(f"c{cls}{cls}")
    fp = F.col(f"c{other}{cls}")
    fn = F.col(f"c{cls}{other}")
    precision = _div0(tp, tp + fp)
    recall = _div0(tp, tp + fn)
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(
        2 * precision * recall / (precision + recall))
    return {"precision": precision, "recall": recall, "f1": f1, "support": tp + fn}


def label_metrics(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Class-1 precision, recall and F1, and the support-weighted F1."""
    m0, m1 = class_metrics(cells, 0), class_metrics(cells, 1)
    total = F.col("scored_rows")
    weighted = _div0(m0["f1"] * m0["support"] + m1["f1"] * m1["support"], total)
    return cells.select(*group_cols,
                        m1["precision"].alias("precision_stroke"),
                        m1["recall"].alias("recall_stroke"),
                        m1["f1"].alias("f1_stroke"),
                        weighted.alias("f1_weighted"))


def classification_report(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and
    weighted averages, as five rows per group."""
    m0, m1 = class_metrics(cells, 0), class_metrics(cells, 1)
    total = F.col("scored_rows")
    acc = _div0(F.col("correct"), total)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def wavg(key):
        return _div0(m0[key] * m0["support"] + m1[key] * m1["support"], total)

    rows = F.array(
        row("0", m0["precision"], m0["recall"], m0["f1"], m0["support"]),
        row("1", m1["precision"], m1["recall"], m1["f1"], m1["support"]),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (m0["precision"] + m1["precision"]) / 2,
            (m0["recall"] + m1["recall"]) / 2, (m0["f1"] + m1["f1"]) / 2, total),
        row("weighted avg", wavg("precision"), wavg("recall"), wavg("f1"), total),
    )
    return cells.select(*group_cols, F.inline(rows))


def score_groups(scored: DataFrame, group_cols: Sequence[str], score: str = "risk",
                 label: str = "stroke") -> DataFrame:
    """Rows with a non-null score grouped by (group, score): p positives and q
    negatives per distinct score.  Partial aggregation collapses ties early."""
    y = F.col(label)
    return (scored.where(F.col(score).isNotNull()).groupBy(*group_cols, score)
            .agg(F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("q")))


def roc_auc(scored: DataFrame, group_cols: Sequence[str], score: str = "risk",
            label: str = "stroke") -> DataFrame:
    """Exact area under the ROC curve per group, ties counted half.

    auc = sum_s p_s (negatives below s + q_s / 2) / (P N); null when a class is
    absent.  The negatives below each score come from distributed prefix sums.
    """
    groups = score_groups(scored, group_cols, score, label)
    below = prefix_sums(groups, group_cols, score, ["q"])
    return (below.groupBy(*group_cols).agg(
        F.sum("p").alias("positives"), F.sum("q").alias("negatives"),
        F.sum(F.col("p").cast("double") * (2 * F.col("q_below") + F.col("q"))).alias("_num"))
        .select(*group_cols, "positives", "negatives",
                F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                       F.col("_num") / (2.0 * F.col("positives") * F.col("negatives")))
                .alias("auc")))


def approx_roc_auc(scored: DataFrame, group_cols: Sequence[str], score: str = "risk",
                   label: str = "stroke", bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from at most ``bins`` contiguous score ranges.

    Ranges are cut at approximate quantiles of each group's scores, so each
    holds about 1/bins of the rows and a heavily tied score forms its own
    range, where half credit is exact.  The error is at most half the largest
    negative share of a range holding several distinct scores.  One sketch
    aggregation and one aggregation of at most ``bins`` cells per group.
    """
    s = F.col(score)
    probs = [i / bins for i in range(1, bins)]
    bounds = scored.where(s.isNotNull()).groupBy(*group_cols).agg(
        F.array_distinct(F.percentile_approx(score, probs, 20 * bins)).alias("_bounds"))
    # Equal scores are counted first, so each is placed once.
    rows = score_groups(scored, group_cols, score, label)
    cells = (rows.join(storage.saved(bounds, "score_bounds"), on=list(group_cols), how="inner")
             .withColumn("_bin", F.size(F.filter("_bounds", lambda b: b < s)))
             .groupBy(*group_cols, "_bin")
             .agg(F.sum("p").alias("p"), F.sum("q").alias("q")))
    w = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = cells.withColumn("q_below", F.coalesce(F.sum("q").over(w), F.lit(0)))
    return (cum.groupBy(*group_cols).agg(
        F.sum("p").alias("positives"), F.sum("q").alias("negatives"),
        F.sum(F.col("p").cast("double") * (2 * F.col("q_below") + F.col("q"))).alias("_num"))
        .select(*group_cols, "positives", "negatives",
                F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                       F.col("_num") / (2.0 * F.col("positives") * F.col("negatives")))
                .alias("auc")))


def roc_curve(scored: DataFrame, group_cols: Sequence[str], score: str = "risk",
              label: str = "stroke") -> DataFrame:
    """True and false positive rates at every distinct score threshold t
    (rows with score >= t are called positive), for groups with both classes."""
    groups = score_groups(scored, group_cols, score, label)
    below = prefix_sums(groups, group_cols, score, ["p", "q"])
    totals = groups.groupBy(*group_cols).agg(F.sum("p").alias("_P"), F.sum("q").alias("_N"))
    tp = F.col("_P") - F.col("p_below")
    fp = F.col("_N") - F.col("q_below")
    return (below.join(totals, on=list(group_cols), how="inner")
            .where((F.col("_P") > 0) & (F.col("_N") > 0))
            .select(*group_cols, F.col(score).alias("threshold"),
                    tp.alias("tp"), fp.alias("fp"),
                    (tp / F.col("_P")).alias("tpr"), (fp / F.col("_N")).alias("fpr")))


def accuracy(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return cells.select(*group_cols, F.col("scored_rows").alias("rows"), "correct",
                        (F.col("correct") / F.col("scored_rows")).alias("accuracy"))
