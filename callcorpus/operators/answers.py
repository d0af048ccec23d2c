"""What the recorded answers say over time and across models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from callcorpus.functions.paths import file_of, folder_of
from callcorpus.functions.validation import validate_responses

KEY = ["folder", "file"]
SCORES = {"innovativeness": "innov_score", "proactiveness": "proact_score", "risk_taking": "risk_score"}
VERSIONED = ["innov_score", "innov_present", "proact_score", "proact_present", "risk_score", "risk_present"]
#: Leanings are solved for together, in a square table of the models.
MAX_MODELS = 2000


def valid_answers(responses: DataFrame) -> DataFrame:
    """folder, file, model, responded_at, response_id, scores and flags of every valid answer."""
    checked = validate_responses(responses.select("response_id", "path", "model", "responded_at", "response"))
    return checked.where("valid").select(folder_of("path").alias("folder"), file_of("path").alias("file"), "model",
                                         "responded_at", "response_id", *VERSIONED)


def score_history(responses: DataFrame) -> DataFrame:
    """One row per version of a transcript's scores, with the time from and to which it was current.

    An answer with other scores or flags than the one before it starts a version; a return to earlier
    scores is a new version too. ``valid_to`` is null for the current one.
    """
    in_time = Window.partitionBy(*KEY).orderBy("responded_at", "response_id")
    answers = valid_answers(responses).withColumn("now", F.struct(*VERSIONED))
    changed = ~F.lag("now").over(in_time).eqNullSafe(F.col("now"))
    versions = (answers.withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
                .groupBy(*KEY, "version").agg(F.min("responded_at").alias("valid_from"), F.count("*").alias("n_answers"),
                                              F.first("now").alias("now")))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", "valid_from", valid_to.alias("valid_to"), "n_answers", "now.*")


def first_answers(responses: DataFrame) -> DataFrame:
    """folder, file, model, scores: each model's earliest valid answer for a transcript."""
    return (valid_answers(responses).groupBy(*KEY, "model")
            .agg(F.min_by(F.struct(*SCORES.values()), F.struct("responded_at", "response_id")).alias("scores")))


def scorer_agreement(responses: DataFrame) -> DataFrame:
    """model_a, model_b, dimension, n, same, bias, kappa for models that scored the same transcripts.

    A model counts once per transcript, with its earliest valid answer. ``kappa`` is weighted by the
    squared distance of the scores, and null where both models always give one and the same score.
    """
    first = first_answers(responses)
    pairs = (first.withColumnsRenamed({"model": "model_a", "scores": "sa"})
             .join(first.withColumnsRenamed({"model": "model_b", "scores": "sb"}), KEY).where("model_a < model_b"))
    rows = pairs.select("model_a", "model_b", F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(f"sa.{c}").cast("long").alias("a"), F.col(f"sb.{c}").cast("long").alias("b"))
        for name, c in SCORES.items()])).alias("r")).select("model_a", "model_b", "r.*")
    sums = rows.groupBy("model_a", "model_b", "dimension").agg(
        F.count("*").alias("n"), F.count_if(F.col("a") == F.col("b")).alias("equal"), F.sum("a").alias("sum_a"),
        F.sum("b").alias("sum_b"), F.sum(F.expr("a * a + b * b")).alias("squares"),
        F.sum(F.expr("(a - b) * (a - b)")).alias("apart"))
    # The squared distance summed over all combinations of an a with a b, without forming them.
    by_chance = F.expr("n * squares - 2 * sum_a * sum_b")
    return sums.select("model_a", "model_b", "dimension", "n", (F.col("equal") / F.col("n")).alias("same"),
                       ((F.col("sum_b") - F.col("sum_a")) / F.col("n")).alias("bias"),
                       F.when(by_chance != 0, 1 - F.col("apart") * F.col("n") / by_chance).alias("kappa"))


def model_leanings(first: DataFrame) -> DataFrame:
    """model, dimension, leaning: how far a model scores above the level of the transcripts it scored.

    Levels and leanings are the numbers with the smallest sum of (score - level - leaning)^2 over all answers
    plus leaning^2 over all models. With each level put as its transcript's mean, one equation per
    model is left. Spark adds their terms up as whole numbers by the answers a transcript has; only
    sums by pair of models reach the driver, for at most ``MAX_MODELS`` models.
    """
    models = [m for m, in first.select("model").distinct().limit(MAX_MODELS + 1).collect()]
    if len(models) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} models have answers")
    place = {m: i for i, m in enumerate(sorted(models, key=lambda m: (m is not None, m)))}
    scored = first.groupBy(*KEY).agg(F.collect_list(F.struct("model", "scores")).alias("given"), F.count("*").alias("k"),
                                     *(F.sum(f"scores.{c}").alias(c) for c in SCORES.values()))
    each = scored.select("k", "given.model", F.inline("given").alias("one", "scores"), *SCORES.values())
    above = each.groupBy("one", "k").agg(F.count("*").alias("n"), *(
        F.sum(F.col("k") * F.col(f"scores.{c}") - F.col(c)).alias(c) for c in SCORES.values()))
    both = each.select("one", "k", F.explode("model").alias("two")).groupBy("one", "two", "k").agg(F.count("*").alias("n"))
    left, right = np.eye(len(place)), np.zeros((len(place), len(SCORES)))
    for r in above.orderBy("one", "k").toLocalIterator():
        left[place[r.one], place[r.one]] += r.n
        right[place[r.one]] += [r[c] / r.k for c in SCORES.values()]
    for r in both.orderBy("one", "two", "k").toLocalIterator():
        left[place[r.one], place[r.two]] -= r.n / r.k
    leanings = np.linalg.solve(left, right) if place else right
    return first.sparkSession.createDataFrame([(m, name, float(leanings[i, j])) for m, i in place.items() for j, name in enumerate(SCORES)],
                                              "model string, dimension string, leaning double")


def harmonize_scores(first: DataFrame, leanings: DataFrame) -> DataFrame:
    """folder, file, dimension, n_models, raw, level: mean scores without the models' leanings.

    ``level`` has 4 decimals and may lie outside 0 to 10.
    """
    rows = first.select(*KEY, "model", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(f"scores.{c}").alias("score")) for name, c in SCORES.items()])))
    same = F.col("a.model").eqNullSafe(F.col("l.model")) & (F.col("a.dimension") == F.col("l.dimension"))
    rows = rows.alias("a").join(leanings.alias("l"), same).select("a.*", "l.leaning")
    # Sorted before they are added, so that the same answers always give the same level.
    leaning = F.aggregate(F.sort_array(F.collect_list("leaning")), F.lit(0.0), lambda total, x: total + x)
    return rows.groupBy(*KEY, "dimension").agg(F.count("*").alias("n_models"), F.avg("score").alias("raw"), F.round(
        (F.sum("score") - leaning) / F.count("*"), 4).alias("level"))
