"""Hard negatives for contrastive training: rows of other labels nearly as close to an anchor as its positives.

Vectors hold whole numbers, so every score is exact. Components of several rows are packed
into separate fields of one wide integer; a single multiplication by an anchor's component
then serves all of them, and each field of the sum is one row's score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.scratch import scratch, stored

#: Anchors and rows that one call compares, and anchors whose scores are held at once.
ANCHORS, ROWS, HELD = 8192, 4096, 256


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < np.asarray(vectors.value_lengths()).reshape(-1, 1)] = vectors.flatten()
    return out


def products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner product of each row with each anchor.

    No score exceeds the product of the longest vectors' lengths. With that bound as one more
    component, against a 1 in the anchor, no field goes below zero and borrows from the next.
    Fields too wide for a machine word are held in integers of any size.
    """
    length = lambda vectors: math.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0))
    bound = int(length(rows) * length(anchors) * (1 + 1e-9)) + 1
    width = (2 * bound).bit_length()
    fields, kind = max(1, 64 // width), np.uint64 if width <= 64 else object
    shifts = [np.array(width * f, kind) for f in range(fields)]
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1] + 1), kind)
    for f, shift in enumerate(shifts):
        part = rows[f::fields]
        packed[: len(part)] += np.c_[part.astype(kind), np.full(len(part), bound, kind)] << shift
    sums = packed @ np.c_[anchors.astype(kind), np.ones(len(anchors), kind)].T
    scores = np.empty((len(rows), len(anchors)), np.int64)
    for f, shift in enumerate(shifts):
        part = (sums[: len(scores[f::fields])] >> shift) & np.array((1 << width) - 1, kind)
        scores[f::fields] = part.astype(object) - bound if kind is object else part.astype(np.int64) - bound
    return scores


def _read(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Ids, labels and vectors in order of id."""
    table = table.sort_by("id").combine_chunks()
    return table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"].combine_chunks(), width), table


def _widest(*tables: pa.Table) -> int:
    return max((int(np.max(t["vector"].combine_chunks().value_lengths(), initial=0)) for t in tables), default=0)


def _table(columns: list[str], found: list[tuple]) -> pa.Table:
    """The found arrays, each tuple holding one array per column."""
    parts = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * len(columns)
    return pa.table({name: np.concatenate(part).astype(np.int64) for name, part in zip(columns, parts, strict=True)})


def _same_label(most: int):
    """For each anchor, the ``most`` closest other rows of its label."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width, found = _widest(anchors, rows), []
        (ids, labels, vectors, _), (own_ids, own_labels, own, _) = _read(rows, width), _read(anchors, width)
        for label in np.unique(own_labels):
            here, asked = np.flatnonzero(labels == label), np.flatnonzero(own_labels == label)
            for at in range(0, len(asked) if len(here) else 0, HELD):
                part = asked[at : at + HELD]
                for i, scores in zip(part, products(vectors[here], own[part]).T, strict=True):
                    other = np.flatnonzero(ids[here] != own_ids[i])
                    if len(other) > most:
                        other = other[scores[other] >= np.partition(scores[other], -most)[-most]]
                    best = other[np.argsort(-scores[other], kind="stable")[:most]]
                    found.append((np.full(len(best), own_ids[i]), ids[here[best]], scores[best]))
        return _table(["anchor_id", "positive_id", "positive_score"], found)

    return compare


def _other_labels(most: int, least_percent: int, most_percent: int):
    """For each anchor and positive, the ``most`` closest rows of other labels in the positive's range of scores."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width, found = _widest(anchors, rows), []
        (ids, labels, vectors, _), (own_ids, own_labels, own, anchors) = _read(rows, width), _read(anchors, width)
        positives = anchors["positives"].to_pylist()
        for at in range(0, len(own) if len(ids) else 0, HELD):
            for i, scores in enumerate(products(vectors, own[at : at + HELD]).T, at):
                ranges = [(p, -(-least_percent * p["score"] // 100), most_percent * p["score"] // 100) for p in positives[i]]
                low, high = min(r[1] for r in ranges), max(r[2] for r in ranges)
                near = np.flatnonzero((scores >= low) & (scores <= high) & (labels != own_labels[i]))
                near = near[np.argsort(-scores[near], kind="stable")]
                for positive, low, high in ranges:
                    begin, end = np.searchsorted(-scores[near], [-high, -low + 1])
                    best = near[begin : min(end, begin + most)]
                    n = len(best)
                    found.append((np.full(n, own_ids[i]), np.full(n, positive["id"]), ids[best], np.full(n, positive["score"]), scores[best]))
        return _table(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], found)

    return compare


def _compared(anchors: DataFrame, rows: DataFrame, groups: int, lanes: int, compare, schema: str) -> DataFrame:
    """``compare`` for every group of anchors against every lane of rows, each pair of them a task's unit of bounded size."""
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("group", dealt(groups)).withColumn("lane", every(lanes))
    right = rows.withColumn("lane", dealt(lanes)).withColumn("group", every(groups))
    return left.groupBy("group", "lane").cogroup(right.groupBy("group", "lane")).applyInArrow(compare, schema)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of such
    vectors, and ties go to the smaller id. The positives of a row where ``anchor`` holds are the
    closest other rows of its label. For each, the closest rows of other labels whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's are its negatives; a negative
    range is empty. All rows are compared with every anchor, in blocks.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no
    part. Of rows that share an id, the one with the least label and vector does. A shorter vector counts as
    filled up with zeros. Without anchors the result is empty; other columns are ignored. A score
    beyond 64 bits fails the job, as it couldn't be returned.
    """
    folder = scratch(rows.sparkSession, "negatives")
    sound = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))  # NaN exceeds infinity
    vector = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    own = (
        rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.forall(vector_column, sound))
        .select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"), vector.alias("vector"), anchor.alias("asks")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    )
    own = stored(own, folder, "rows")
    n, asking = own.agg(F.count("*"), F.count_if("asks")).first()
    groups, lanes = asking // ANCHORS + 1, n // ROWS + 1
    anchors, own = own.where("asks").drop("asks"), own.drop("asks")

    first = lambda most, by, *order: (F.row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("rank"), F.col("rank") <= most)
    found = _compared(anchors, own, groups, lanes, _same_label(positives), "anchor_id long, positive_id long, positive_score long")
    rank, wanted = first(positives, ["anchor_id"], F.desc("positive_score"), "positive_id")
    best = found.select("*", rank).where(wanted).groupBy(F.col("anchor_id").alias("id"))
    best = best.agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    anchors = stored(anchors.join(best, "id"), folder, "anchors")

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _compared(anchors, own, groups, lanes, _other_labels(negatives, least_percent, most_percent), schema)
    rank, wanted = first(negatives, ["anchor_id", "positive_id"], F.desc("negative_score"), "negative_id")
    return found.select("*", rank).where(wanted).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
