"""Text quality by Bradley-Terry ranking: which of two texts would be preferred?

The strength of a text is a weighted sum of its surface features.  The weights
are learnt by logistic loss on the feature difference of all pairs of a good and
a bad text.  To go over all pairs without forming them, texts of about equal
strength are added up, and each sum of good texts meets each sum of bad ones.
The cut between keeping and rejecting is a quantile of the strengths of all
labelled texts, the one that leaves as large a share below it as the labels reject.

Features and weights are whole numbers of small steps, so the order in which
tasks finish changes nothing.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.batches import append_columns, as_bytes
from ledgerline.llm.training import held_out, labels_to_learn
from ledgerline.session import job_folder

KEEP_FROM = 0.7
ROUNDS = 50
#: Groups of about equal strength that the texts of a class are added up in.
GROUPS = 1000
FEATURES, FEATURE_STEPS, WEIGHT_STEPS = 7, 1 << 12, 1 << 16
SYMBOLS, CAPITALS, STOPS = b"#*$%&|<>", bytes(range(65, 91)), b"!?"


def features(text: bytes) -> list[int]:
    """Square roots of shares between 0 and 1, so that small shares count; zeros for a text without words.

    In order: symbols, capitals, exclamation and question marks per character;
    words equal to the one before; repeated three-word runs; repeated lines;
    and whether there is any word at all.  1 is ``FEATURE_STEPS``.
    """
    words = text.split()
    if not words:
        return [0] * FEATURES
    size, lines = len(text), [line for line in text.split(b"\n") if line.strip()]
    runs = max(len(words) - 2, 1)
    shares = [(size - len(text.translate(None, kind))) / size for kind in (SYMBOLS, CAPITALS, STOPS)]
    shares += [sum(map(eq, words, words[1:])) / len(words),
               max(0, len(words) - 2 - len(set(zip(words, words[1:], words[2:])))) / runs,
               1 - len(set(lines)) / len(lines)]
    return [round(share ** 0.5 * FEATURE_STEPS) for share in shares] + [FEATURE_STEPS]


def _strength(weights: list[int]) -> Column:
    parts = (F.col("features")[at] * F.lit(weight).cast("long") for at, weight in enumerate(weights))
    return sum(parts, F.lit(0).cast("long"))


def _class_sums(labelled: DataFrame, weights: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per label, for each group of about equal strength: texts, summed features and summed feature products."""
    low, high = (FEATURE_STEPS * sum(pick(weight, 0) for weight in weights) for pick in (min, max))
    group = F.floor((_strength(weights) - F.lit(low).cast("long")) / F.lit((high - low + 1) / GROUPS))
    one = [F.col("features")[at] for at in range(FEATURES)]
    pairs = [(a, b) for a in range(FEATURES) for b in range(a, FEATURES)]
    rows = sorted(labelled.groupBy("label", group.alias("strength_group"))
                  .agg(F.count("*"), *[F.sum(x) for x in one], *[F.sum(one[a] * one[b]) for a, b in pairs])
                  .collect())  # at most GROUPS + 1 rows a label
    found = {}
    for label in {row.label for row in rows}:
        sums = np.array([row[2:] for row in rows if row.label == label], np.float64)
        products = np.zeros((len(sums), FEATURES, FEATURES))
        for at, (a, b) in enumerate(pairs, 1 + FEATURES):
            products[:, a, b] = products[:, b, a] = sums[:, at] / FEATURE_STEPS ** 2
        found[label] = sums[:, 0], sums[:, 1:1 + FEATURES] / FEATURE_STEPS, products
    return found


def _newton_step(good: tuple, bad: tuple, weights: np.ndarray) -> np.ndarray:
    """Change of the weights that the loss over all pairs of a good and a bad text asks for."""
    (n_good, x_good, xx_good), (n_bad, x_bad, xx_bad) = good, bad
    gap = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
    lost = 1 / (1 + np.exp(np.clip(gap, -500, 500)))
    curve, pairs = lost * (1 - lost), n_good.sum() * n_bad.sum()
    slope = (lost @ n_bad) @ x_good - (n_good @ lost) @ x_bad
    mixed = x_good.T @ curve @ x_bad
    curvature = (np.tensordot(curve @ n_bad, xx_good, 1) + np.tensordot(n_good @ curve, xx_bad, 1) - mixed - mixed.T)
    return np.linalg.solve(curvature / pairs + 1e-4 * np.eye(FEATURES), slope / pairs - 1e-4 * weights)


def _cut(labelled: DataFrame, weights: list[int], rejected: int) -> float:
    """Strength that leaves ``rejected`` of the labelled texts below it, halfway to the next one; equal ones are kept."""
    strengths, above = labelled.select(_strength(weights).alias("strength")), None
    low, high = (FEATURE_STEPS * sum(pick(weight, 0) for weight in weights) for pick in (min, max))
    while True:
        part = F.floor((F.col("strength") - F.lit(low).cast("long")) / F.lit((high - low + 1) / GROUPS))
        parts = sorted(strengths.where(F.col("strength").between(low, high)).groupBy(part.alias("part"))
                       .agg(F.count("*").alias("texts"), F.min("strength").alias("low"), F.max("strength").alias("high"))
                       .collect())
        at = 0
        while parts[at].texts < rejected:
            rejected -= parts[at].texts
            at += 1
        above = parts[at + 1].low if at + 1 < len(parts) else above
        low, high = parts[at].low, parts[at].high
        if low == high:
            return low - 0.5 if rejected < parts[at].texts else (low + above) / 2


def fit_ranking(labelled: DataFrame) -> tuple[list[int], float]:
    """Feature weights and the strength at which a text is kept; zeros if only one class is labelled.

    ``labelled`` has the ``features`` and the ``label`` (1: good, 0: bad) of every text to learn from.
    """
    weights, steps = np.zeros(FEATURES), [0] * FEATURES
    for _ in range(ROUNDS):
        sums = _class_sums(labelled, steps)
        if len(sums) < 2:
            return steps, -0.5 if 1 in sums else float(FEATURE_STEPS * WEIGHT_STEPS)
        change = _newton_step(sums[1], sums[0], weights)
        weights += change
        steps = [round(weight * WEIGHT_STEPS) for weight in weights.tolist()]
        if np.abs(change).max() < 0.01:
            break
    return steps, _cut(labelled, steps, int(sums[0][0].sum()))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality score of every row of ``docs``: the id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1: keep).

    Learnt from every labelled text that is not held out.  The score reaches
    ``KEEP_FROM`` exactly at the learnt cut.  Only the text is scored; null and
    empty texts are scored like a text without words.  Without labels of both
    classes every text gets the same score.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "quality-features")

    def start():
        return lambda values: [[features(value) for value in as_bytes(values)]]

    append_columns(docs.select(id_column, text), text, "features array<int>", start, keep_input=False) \
        .write.parquet(f"{folder}/all")
    made = spark.read.parquet(f"{folder}/all")
    made.join(labels_to_learn(labels, "quality", id_column), id_column).select("features", "label") \
        .write.parquet(f"{folder}/labelled")
    weights, cut = fit_ranking(spark.read.parquet(f"{folder}/labelled"))
    below = (F.lit(cut) - _strength(weights)) / (FEATURE_STEPS * WEIGHT_STEPS)
    score = 1 / (1 + F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), below)) - float(np.log(KEEP_FROM / (1 - KEEP_FROM)))))
    return made.select(id_column, held_out(id_column).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))
