"""Rates per document that bring a corpus to target shares of its domains.

A document belongs to several domains at once.  A classifier, learned from
labelled texts, gives the probability of each domain, and a document adds its
words to every domain by that probability.  The rates solve a least-squares
problem: the expected words of each domain should meet their target, and
rates should stay near 1 where the targets leave a choice.  They are found by
projected gradient steps over all documents, each step being one aggregation
to a few sums and a clipped update of every rate.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import SAMPLE_PARTS, bounded_sample, read, written

#: Domains of labelled documents: toxic ones, and the others by quality.
DOMAINS = ("poor", "good", "toxic")
TARGETS = {"poor": 0.05, "good": 0.95, "toxic": 0.0}


def words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), "")


def counted(rows: DataFrame, bins: int) -> DataFrame:
    """Adds the presence of each hashed word of ``words`` as ``features``."""
    return HashingTF(numFeatures=bins, binary=True, inputCol="words", outputCol="features").transform(rows)


def fit_domains(labelled: DataFrame, key: str, text: str, domain: str, sample_rows: int = 20_000, sample_chars: int = 20_000, bins: int = 1 << 16) -> LogisticRegressionModel | None:
    """A classifier of numbered domains from about ``sample_rows`` texts of at most ``sample_chars`` characters; None without two domains."""
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(domain).cast("double").alias("label"))
    usable = usable.where(F.col("label").isNotNull() & (F.length("text") <= sample_chars))
    sample = bounded_sample(usable, "key", sample_rows).select("label", words("text").alias("words"))
    sample = counted(sample, bins).select("label", "features").repartition(SAMPLE_PARTS).persist()
    known = sample.select("label").distinct().count()
    model = LogisticRegression(maxIter=30, regParam=0.01, family="multinomial").fit(sample) if known > 1 else None
    sample.unpersist()
    return model


def posteriors(docs: DataFrame, model: LogisticRegressionModel | None, text: str, domains: int) -> DataFrame:
    """Adds ``n_words`` and ``p``, the probability of each domain; all domains are alike without a model."""
    rows = docs.withColumn("words", words(text)).withColumn("n_words", F.size("words").cast("long"))
    if model is None:
        return rows.withColumn("p", F.array(*[F.lit(1.0 / domains)] * domains)).drop("words")
    judged = model.transform(counted(rows, model.numFeatures)).withColumn("p", vector_to_array("probability"))
    known = [F.coalesce(F.get("p", F.lit(i)), F.lit(0.0)) for i in range(domains)]
    return judged.withColumn("p", F.array(*known)).drop("words", "features", "rawPrediction", "probability", "prediction")


def fit_rates(weights: DataFrame, targets: np.ndarray, keep: float = 0.002, steps: int = 60, tolerance: float = 1e-4, written_every: int = 10) -> DataFrame:
    """Adds ``rate`` to rows with ``n_words`` and ``p``: nonnegative, near 1 where the targets allow it.

    Minimises the squared distance of the domains' shares of expected words
    from ``targets``, plus ``keep`` times the mean squared distance of the
    rates from 1, by words.  The steps are accelerated; each needs one sum per
    domain.  The rates are written out every few steps.
    """
    total = weights.agg(F.sum("n_words")).first()[0] or 0
    now = weights.withColumns({"rate": F.lit(1.0), "ahead": F.lit(1.0)})
    if not total:
        return now.drop("ahead")
    share = F.col("n_words") / F.lit(float(total))
    size, momentum, last = 1.0 / (1.0 + keep), 1.0, None

    def moved(rows: DataFrame, taken: list[list[float]]) -> DataFrame:
        """The rows after further steps, each given by its gaps and its momentum.

        The steps are data, not code, so all of them share one compiled plan.
        """
        if not taken:
            return rows

        def move(state: Column, step: Column) -> Column:
            slope = sum((F.col("p")[i] * step[i] for i in range(len(targets))), (state["ahead"] - 1) * keep)
            rate = F.greatest(F.lit(0.0), state["ahead"] - slope * size)
            return F.struct(rate.alias("rate"), (rate + (rate - state["rate"]) * step[len(targets)]).alias("ahead"))

        steps_taken = F.array(*[F.array(*map(F.lit, step)) for step in taken])
        state = F.aggregate(steps_taken, F.struct("rate", "ahead"), move)
        return rows.withColumn("state", state).withColumns({"rate": F.col("state.rate"), "ahead": F.col("state.ahead")}).drop("state")

    taken = []
    for step in range(steps):
        sums = moved(now, taken).agg(*[F.sum(share * F.col("p")[i] * F.col("ahead")) for i in range(len(targets))]).first()
        gap = np.array(sums, float) - targets
        if last is not None and np.abs(gap - last).max() < tolerance * size:
            break
        last, following = gap, (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        taken.append([*map(float, gap), (momentum - 1) / following])
        momentum = following
        if len(taken) == written_every:
            now, taken = written(moved(now, taken), "rates"), []
    return moved(now, taken).drop("ahead")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of labelled documents with the number of their domain in DOMAINS."""
    domain = F.when(F.col("toxic") == 1, 2).otherwise(F.col("quality").cast("int"))
    return docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], key: str = "doc_id", text: str = "text", domain: str = "domain") -> DataFrame:
    """One row per input row: the key, ``n_words``, ``p_<domain>`` for each target in order, and ``rate``.

    ``labelled`` numbers the domains in the order of ``targets``, whose
    values are shares of the corpus's words.  A rate says how often to use a
    document: 0.5 for half of such documents, 2 for each twice.  Empty and
    null texts have no words; their rate follows the same rule and moves no
    total.
    """
    model = fit_domains(labelled, key, text, domain)
    judged = posteriors(docs.select(F.col(key).alias("id"), F.col(text).alias("body")), model, "body", len(targets))
    weights = written(judged.select("id", "n_words", "p"), "domain-posteriors")
    rated = fit_rates(weights, np.array(list(targets.values()), float))
    shares = [F.col("p")[i].alias(f"p_{name}") for i, name in enumerate(targets)]
    return rated.select(F.col("id").alias(key), "n_words", *shares, "rate")


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Rates of all ``documents`` for mostly good text, with domains learned from ``labels``."""
    docs = read(spark, tables, "documents")
    return mixing_rates(docs, labelled_domains(docs, read(spark, tables, "labels")), TARGETS)
