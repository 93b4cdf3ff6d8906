"""Two detector runs over the same images compared box by box, for deciding about a new model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT, RELABELLED, LOST, GAINED, FOUND = "kept", "relabelled", "lost", "gained", "found"


def _area(box: Column) -> Column:
    return (box[2].cast("double") - box[0]) * (box[3].cast("double") - box[1])


def half_shared(a: Column, b: Column) -> Column:
    """Whether the area that two boxes share is at least half the area that they cover together."""
    both = F.array(*[F.greatest(a[k], b[k]) for k in (0, 1)], *[F.least(a[k], b[k]) for k in (2, 3)])
    return (both[2] > both[0]) & (both[3] > both[1]) & (3 * _area(both) >= _area(a) + _area(b))


def agreeing_boxes(old: DataFrame, new: DataFrame) -> DataFrame:
    """path, bbox, other, labels: the boxes of `new` (with their labels) that agree with each box of `old`.

    Boxes agree if they are equal or share half of what they cover. Boxes that do so differ in width by a factor of two
    at most and start within half a width of each other. So they are looked up by image, bits of the width and place of
    the left edge, and an image with very many boxes does not compare each with each.
    """
    box, width = F.col("bbox"), F.col("bbox")[2].cast("long") - F.col("bbox")[0]
    theirs = new.groupBy("path", "bbox").agg(F.collect_set(F.struct("label")).alias("labels"))  # one for each label at most
    mine = old.select("path", "bbox").distinct()
    upright = (box[2] > box[0]) & (box[3] > box[1])
    bits = F.length(F.bin(width))
    cell = lambda x, level: F.floor(x / F.pow(F.lit(2.0), level))
    reach = lambda level: F.greatest(width, F.pow(F.lit(2.0), level)) / 2
    places = F.flatten(F.transform(F.sequence(bits - 1, bits + 1), lambda level: F.transform(
        F.sequence(cell(box[0] - reach(level), level), cell(box[0] + reach(level), level)),
        lambda at: F.struct(level.alias("level"), at.alias("cell")))))
    near = (mine.filter(upright).select("path", "bbox", F.inline(places))
            .join(theirs.filter(upright).select("path", bits.alias("level"), cell(box[0], bits).alias("cell"),
                                                box.alias("other"), "labels"), ["path", "level", "cell"])
            .filter(half_shared(F.col("bbox"), F.col("other"))).select("path", "bbox", "other", "labels"))
    equal = mine.join(theirs, ["path", "bbox"]).filter(~F.coalesce(upright, F.lit(False))).select(
        "path", "bbox", F.col("bbox").alias("other"), "labels")
    return near.unionByName(equal)


def compared_boxes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every box of both runs with its outcome: path, bbox, label, outcome.

    Boxes of `old` are kept (an agreeing box has the label), relabelled (only boxes with other labels agree) or lost;
    those of `new` are gained (no old box agrees) or found (one does). A missing label is a label of its own.
    """
    pairs = agreeing_boxes(old, new)
    labels = pairs.groupBy("path", "bbox").agg(F.array_distinct(F.flatten(F.collect_set("labels"))).alias("labels"))
    same = F.exists("labels", lambda one: one["label"].eqNullSafe(F.col("label")))
    outcome = F.when(F.col("labels").isNull(), LOST).when(same, KEPT).otherwise(RELABELLED)
    seen = pairs.select("path", F.col("other").alias("bbox")).distinct().withColumn("seen", F.lit(True))
    return (old.join(labels, ["path", "bbox"], "left").select("path", "bbox", "label", outcome.alias("outcome"))
            .unionByName(new.join(seen, ["path", "bbox"], "left").select(
                "path", "bbox", "label", F.when(F.col("seen"), FOUND).otherwise(GAINED).alias("outcome"))))


def outcomes_by_label(boxes: DataFrame) -> DataFrame:
    """label, old_boxes, new_boxes, kept, relabelled, lost, gained of the result of `compared_boxes`."""
    among = lambda *outcomes: F.count_if(F.col("outcome").isin(*outcomes))
    return boxes.groupBy("label").agg(
        among(KEPT, RELABELLED, LOST).alias("old_boxes"), among(GAINED, FOUND).alias("new_boxes"),
        *[among(outcome).alias(outcome) for outcome in (KEPT, RELABELLED, LOST, GAINED)])
