"""Mixing documents so that domains reach target shares of the tokens.

A classifier fitted on a labelled table gives every document a probability
for each domain, so a document may belong to several. Each document gets a
rate, the number of times it should occur. The rates solve a least-squares
problem: the expected tokens of each domain, summed over all documents, shall
match their targets, with no rate below a given one. It is solved by projected
gradient steps. A document's gradient is a mix of its probabilities, so all
steps so far add up to one number per domain; the sum is projected onto the
allowed rates. Each step is scaled by the curvature among the documents that
are free to move and takes one aggregation over all documents, of which the
driver sees sums per domain. All work runs as DataFrame expressions.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored
from ledgerlens.sources.tables import read_table

#: Labelled rows that the classifier is fitted on, at most.
LABELLED_ROWS = 8_000
#: Hashed word features of the classifier.
FEATURES = 4096
#: Miss of the targets, as a share of all tokens, that ends the steps.
TOLERANCE = 1e-6
#: Steps without progress after which targets count as out of reach.
IDLE_STEPS = 12
#: White space that ``\\s`` stands for.
SPACE = " \t\n\x0b\f\r"
#: Exponent that evens out the domains' present shares into default targets.
EVENNESS = 0.7


@dataclass
class DomainModel:
    """Domains in order, and the fitted classifier (None below two domains)."""

    domains: list[str]
    classifier: PipelineModel | None


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), r"\s+"))


def fit_domains(labelled: DataFrame, rows: int = LABELLED_ROWS) -> DomainModel:
    """Fit the classifier on at most ``rows`` rows of text and domain, those
    of least hash. Rows without text or domain are ignored."""
    sample = stored(
        labelled.select("text", "domain").where("text IS NOT NULL AND domain IS NOT NULL").orderBy(F.xxhash64("text")).limit(rows),
        "labelled",
    )
    domains = sorted(row["domain"] for row in sample.select("domain").distinct().collect())
    if len(domains) < 2:
        return DomainModel(domains, None)
    label = (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double")
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
        Normalizer(inputCol="counts", outputCol="features", p=2.0),
        LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial"),
    ]
    return DomainModel(domains, Pipeline(stages=stages).fit(_with_words(sample).select("words", label.alias("label"))))


def with_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Columns row (all columns of ``docs``), n_tokens (words of the text, 0
    if null or blank) and posterior, the domains' probabilities in order."""
    words = _with_words(docs.select(F.struct("*").alias("row"), "text"))
    n_tokens = F.when(F.col("words")[0] == "", F.lit(0)).otherwise(F.size("words")).cast("long").alias("n_tokens")
    if model.classifier is None:
        return words.select("row", n_tokens, F.array(*[F.lit(1.0) for _ in model.domains]).cast("array<double>").alias("posterior"))
    return model.classifier.transform(words.drop("text")).select("row", n_tokens, vector_to_array("probability").alias("posterior"))


@dataclass
class Rates:
    """Fitted rates: the domains' target shares, the summed gradient steps, the
    least rate allowed, and the shares that the rates reach."""

    shares: np.ndarray
    steps: np.ndarray
    least: float
    reached: np.ndarray

    @property
    def pulls(self) -> list[Column]:
        """How much a document adds to each domain; where rates only grow, by
        how much that exceeds the domain's share."""
        return [F.col("posterior")[i] - (float(share) if self.least > 0 else 0.0) for i, share in enumerate(self.shares)]

    def unbounded(self) -> Column:
        return sum((pull * float(step) for pull, step in zip(self.pulls, self.steps)), F.lit(1.0))

    def column(self) -> Column:
        """The rate of a document, from its column posterior."""
        return F.greatest(F.lit(float(self.least)), self.unbounded())


def fit_rates(members: DataFrame, weights: list[float] | None = None, least: float = 0.0) -> Rates:
    """Rates of at least ``least``, as near to 1 as possible, under which the
    domains' expected tokens have the shares ``weights``.

    ``members`` has n_tokens and posterior. Without weights, the present
    shares to the power ``EVENNESS`` are the targets. The total stays as it is
    if rates may fall to 0. Warns if some target is out of reach, and then
    returns the rates that came closest."""
    count = members.select(F.max(F.size("posterior"))).first()[0] or 0
    n = F.col("n_tokens")
    present = np.array(members.agg(F.sum(n), *[F.sum(n * F.col("posterior")[i]) for i in range(count)]).first()[1:], float)
    if not count or not present.sum():
        return Rates(np.zeros(count), np.zeros(count), least, np.zeros(count))
    shares = np.array(weights, float) if weights is not None else present**EVENNESS
    shares = shares / shares.sum()
    total = present.sum()
    targets = np.zeros(count) if least > 0 else total * shares

    def measured(steps: np.ndarray) -> tuple[Rates, np.ndarray, float, np.ndarray]:
        """The rates after ``steps``, the miss of each target, the convex sum
        whose slope the misses are, and its curvature."""
        rates = Rates(shares, steps, least, shares)
        pulls, value, moved = rates.pulls, rates.column(), rates.unbounded()
        free = F.when(moved >= least, n).otherwise(0)
        row = members.agg(
            F.sum(n * value * (moved - value / 2)),
            *[F.sum(n * value * F.col("posterior")[i]) for i in range(count)],
            *[F.sum(n * value * pull) for pull in pulls],
            *[F.sum(free * a * b) for a in pulls for b in pulls],
        ).first()
        tokens, pulled, curvature = np.split(np.array(row[1:], float), [count, 2 * count])
        rates.reached = tokens / tokens.sum() if tokens.sum() else tokens
        return rates, pulled - targets, row[0] - float(steps @ targets), curvature.reshape(count, count)

    rates, miss, height, every = measured(np.zeros(count))
    curvature, best, idle = every, np.abs(miss).max(), 0
    while np.abs(miss).max() > TOLERANCE * total and idle < IDLE_STEPS:
        # A little of all documents' curvature lets those at the least rate move too.
        step, size = np.linalg.pinv(curvature + every / 1000, rcond=1e-9, hermitian=True) @ miss, 1.0
        while True:
            moved = measured(rates.steps - size * step)
            if moved[2] <= height - size / 1000 * float(step @ miss) or np.abs(moved[1]).max() < np.abs(miss).max() or size < 1e-6:
                break
            size /= 4
        rates, miss, height, curvature = moved
        idle = 0 if np.abs(miss).max() < 0.9 * best else idle + 1
        best = min(best, np.abs(miss).max())
    if np.abs(miss).max() > TOLERANCE * total:
        found = ", ".join(f"{a:.4f} of {b:.4f}" for a, b in zip(rates.reached, shares))
        warnings.warn(f"no rates reach the target shares; the closest ones have {found}", stacklevel=2)
    return rates


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Per row: doc_id, source, n_tokens, domains (probability by name), rate.

    ``labelled`` has text and domain; ``weights`` gives each domain's target
    share, else the present shares are evened out. Texts that are null or
    blank have no tokens and the rate that their probabilities give. Without
    labelled rows every rate is 1. Other columns are ignored."""
    model = fit_domains(labelled)
    members = stored(with_posteriors(docs.select("doc_id", "source", "text"), model).select("row.doc_id", "row.source", "n_tokens", "posterior"), "members")
    rates = fit_rates(members, weights and [weights.get(d, 0.0) for d in model.domains])
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    return members.select("doc_id", "source", "n_tokens", F.map_from_arrays(names, "posterior").alias("domains"), rates.column().alias("rate"))


def repeat_to_weights(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with rows repeated so that domains approach their targets.

    No row is lost: rates are 1 at least. A rate's fraction decides by a hash
    of the text whether there is one more copy."""
    model = fit_domains(labelled)
    rows = with_posteriors(docs, model)
    rates = fit_rates(stored(rows.select("n_tokens", "posterior"), "members"), weights and [weights.get(d, 0.0) for d in model.domains], 1.0)
    chance = F.pmod(F.xxhash64("row.text", "row.doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(rates.column() + chance).cast("int")
    return rows.select(F.explode(F.array_repeat("row", copies)).alias("row")).select("row.*")


def reviewed_languages(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Labelled rows for the language domains: text and language of the
    documents that reviewers have labelled."""
    docs = docs if docs is not None else read_table(spark, tables_dir, "documents")
    reviewed = read_table(spark, tables_dir, "labels").select("doc_id").distinct()
    sample = reviewed.orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS)
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(F.broadcast(sample), "doc_id")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents that even out their languages."""
    return mixing_rates(read_table(spark, tables_dir, "documents"), reviewed_languages(spark, tables_dir))
