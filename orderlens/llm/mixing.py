"""Mix a corpus to target weights by soft domain membership.

A classifier fitted on labelled documents gives every document a probability
for each domain.  Least squares then finds a nonnegative rate for each document
(how often it is used) so that the expected tokens per domain match the
targets.  The solver is a projected gradient: per step one distributed sum over
the documents, a vector with one number per domain comes back, and every rate
follows from the document's own probabilities and these vectors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, stored
from orderlens.sources.tables import read_table

BUCKETS = 4096  # words are hashed into this many features
EVIDENCE = 25  # a long text counts like so many words, which keeps probabilities soft
LABELLED = 20_000  # labelled documents to learn from at most
STEPS = 60
CLOSE = 1e-3  # largest relative distance to a domain's target at which the solver stops

# Shares of tokens by language that the report and the corpus pipeline aim for.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def word_buckets(text: Column) -> Column:
    """Hashed words of a text; null and blank texts have none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def number_list(values: list[float]) -> Column:
    """A constant array column, folded into one literal by the optimizer."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def fit_domains(labelled: DataFrame, domains: list[str]) -> dict[str, tuple[float, list[float]]]:
    """Per domain its log share and the log frequency of every word bucket, from (text, domain).

    What returns to the driver is one count per domain and bucket.
    """
    words = labelled.select("domain", F.explode(word_buckets(F.col("text"))).alias("bucket"))
    counts = {(r.domain, r.bucket): r["count"] for r in words.groupBy("domain", "bucket").count().collect()}
    sizes = {r.domain: r["count"] for r in labelled.groupBy("domain").count().collect()}
    model = {}
    for domain in domains:
        own = [counts.get((domain, b), 0) + 0.5 for b in range(BUCKETS)]
        share = (sizes.get(domain, 0) + 0.5) / (sum(sizes.values()) + 0.5 * len(domains))
        model[domain] = (math.log(share), [math.log(c / sum(own)) for c in own])
    return model


def with_posteriors(docs: DataFrame, model: Mapping[str, tuple[float, list[float]]], text_col: str = "text") -> DataFrame:
    """``docs`` plus ``_tokens`` (words of the text) and ``_domains`` (probability per domain, in model order)."""
    found = docs.withColumn("_words", word_buckets(F.col(text_col))).withColumn("_tokens", F.size("_words").cast("double"))
    weight = F.least(F.lit(1.0), F.lit(float(EVIDENCE)) / F.greatest(F.lit(1.0), F.col("_tokens")))

    def evidence(frequencies: list[float]) -> Column:
        table = number_list(frequencies)
        return weight * F.aggregate("_words", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))

    logs = [F.lit(share) + evidence(frequencies) for share, frequencies in model.values()]
    found = found.withColumn("_logs", F.array(*logs)).drop("_words")
    found = found.withColumn("_logs", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))))
    total = F.aggregate("_logs", F.lit(0.0), lambda a, b: a + b)
    return found.withColumn("_domains", F.transform("_logs", lambda x: x / total)).drop("_logs")


def rate(steps: list[list[float]], start: float, lowest: float) -> Column:
    """The document rate after ``steps``: each moves it against the residual and projects it back."""
    value = F.lit(float(start))
    for step in steps:
        move = sum((F.get("_domains", F.lit(i)) * F.lit(float(g)) for i, g in enumerate(step)), F.lit(0.0))
        value = F.greatest(F.lit(float(lowest)), value - move)
    return value


def solve_rates(members: DataFrame, targets: Mapping[str, float], tokens: float | None = None, lowest: float = 0.0) -> Column:
    """The rate of each row of (``_tokens``, ``_domains``) as a column expression.

    Minimises the squared distance of expected domain tokens from their targets,
    relative to the tokens at hand.  The result holds ``tokens`` tokens, by
    default as many as keep every domain whole.  Domains without tokens are left
    out, their weight going to the others in proportion.
    """
    def totals(value: Column) -> list[float]:
        sums = [F.sum(value * F.col("_tokens") * F.get("_domains", F.lit(i))) for i in range(len(targets))]
        return [x or 0.0 for x in members.agg(*[s.alias(f"d{i}") for i, s in enumerate(sums)]).first()]

    held = totals(F.lit(1.0))
    weights = [w if h > 1e-6 * sum(held) else 0.0 for w, h in zip(targets.values(), held)]
    if not sum(weights):
        return F.lit(1.0)
    weights = [w / sum(weights) for w in weights]
    total = tokens or max(h / w for h, w in zip(held, weights) if w)
    start = max(lowest, total / sum(held))
    steps, reached = [], [start * h for h in held]
    for _ in range(STEPS):
        residual = [(r - w * total) / h if h > 1e-6 * sum(held) else 0.0 for r, w, h in zip(reached, weights, held)]
        if max(abs(r * h) / max(w * total, 1e-6 * total) for r, w, h in zip(residual, weights, held)) < CLOSE:
            break
        steps.append(residual)
        reached = totals(rate(steps, start, lowest))
    return rate(steps, start, lowest)


def mixed_documents(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    tokens: float | None = None,
    lowest: float = 0.0,
    keep_text: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` (without the text unless ``keep_text``) plus ``n_tokens``, ``domains`` (probability by name), ``rate`` and ``copies``.

    ``labelled`` holds (text, domain).  ``copies`` is the rate rounded up or
    down by a hash of the id, so that copies add up to the rates and a rerun
    draws the same.  Rates are never below ``lowest``.  Texts without words get
    the domains' shares; repeated rows get equal rates.
    """
    model = fit_domains(labelled, list(targets))
    found = with_posteriors(docs, model, text_col)
    found = stored(found if keep_text else found.drop(text_col), "mixing")
    found = found.withColumn("rate", solve_rates(found, targets, tokens, lowest))
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col(id_col)), F.lit(1_000_000)) / 1e6
    found = found.withColumn("copies", (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int"))
    names = F.array(*map(F.lit, targets))
    return found.withColumn("n_tokens", F.col("_tokens").cast("long")).withColumn("domains", F.map_from_arrays(names, "_domains")).drop("_tokens", "_domains")


def labelled_languages(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> DataFrame:
    """(text, domain) of at most ``limit`` reviewed documents, chosen evenly by a hash of their ids."""
    reviewed = labels.where("doc_id is not null").select(F.col("doc_id").alias("_reviewed")).distinct()
    reviewed = reviewed.orderBy(F.xxhash64("_reviewed"), "_reviewed").limit(limit)
    rows = docs.join(F.broadcast(reviewed), docs.doc_id == F.col("_reviewed"))  # at most ``limit`` rows
    return rows.where("lang is not null").select("text", F.col("lang").alias("domain"))


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each corpus document so that languages reach their target shares."""
    docs = documents(spark, root)
    mixed = mixed_documents(docs.select("doc_id", "text"), labelled_languages(docs, read_table(spark, root, "labels")), LANGUAGE_TARGETS, keep_text=False)
    return mixed.select("doc_id", "n_tokens", "domains", "rate", "copies")


def remixed(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = LANGUAGE_TARGETS) -> DataFrame:
    """``docs`` with rows repeated so that languages reach ``targets``; every document stays at least once."""
    packed = docs.select("doc_id", F.col("text").alias("_text"), F.struct(*docs.columns).alias("_row"))
    mixed = mixed_documents(packed, labelled_languages(docs, labels), targets, lowest=1.0, keep_text=False, text_col="_text")
    return mixed.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy")).select("_row.*")
