"""Toxicity by compression distance.

Two zstandard dictionaries are trained on text samples, one on ordinary and
one on toxic text.  Every window of a text, a few words wide, is compressed
with both.  Where the toxic dictionary saves bytes, the window reads like
toxic text.  A logistic curve, fitted on labelled texts that the dictionaries
have not seen, turns the savings of a text's windows into a score, and is
calibrated to exceed the threshold on few ordinary texts.

Most words of a toxic text are ordinary ones.  So the toxic dictionary is
trained on what is left of toxic texts without the words that ordinary texts
use as well, and the ordinary text stands before it in the same dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import SAMPLE_PARTS, bounded_sample, fold, read

#: Two bytes for each character, so that a short word that matches saves more than the match costs.
ENCODING = "utf-16-le"
WINDOW_WORDS = 3
#: Savings in bytes at which windows are counted.
SAVINGS = (1, 3, 5, 7, 8, 9, 10, 11)
#: Shorter texts count as this long, so that a lack of windows is no sign of toxic text.
LEAST_WINDOWS = 10
KEPT_WINDOWS = 100_000
THRESHOLD = 0.7
#: A trained dictionary starts with tables for its entropy coder, which take less than this; its text follows.
TABLE_BYTES = 300


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor without frame fields that searches matches thoroughly, so lengths differ only by content."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        13, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
        min_match=6, window_log=18, hash_log=17, chain_log=18,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def encoded(words: str) -> bytes:
    return f" {words} ".encode(ENCODING, "replace")


def window_savings(texts: pd.Series, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Per text, the log of how many windows the toxic dictionary shortens by each of SAVINGS, and of all windows."""
    plain, harsh = compressor(ordinary).compress, compressor(toxic).compress
    out = np.zeros((len(texts), len(SAVINGS) + 1))

    @lru_cache(KEPT_WINDOWS)
    def saved_by(window: str) -> int:
        content = encoded(window)
        return len(plain(content)) - len(harsh(content))

    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        saved = np.array([saved_by(" ".join(words[at:at + WINDOW_WORDS])) for at in range(0, len(words), WINDOW_WORDS)], int)
        out[i, :-1] = [(saved >= s).sum() for s in SAVINGS]
        out[i, -1] = max(len(saved), LEAST_WINDOWS)
    return np.log1p(out)


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Newton's method with a small ridge, which also keeps a separable sample finite."""
    full = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(full.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(full @ weights, -30, 30)))
        slope = full.T @ (labels - p) - ridge * weights
        curve = (full * (p * (1 - p))[:, None]).T @ full + ridge * np.eye(full.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def calibrated(weights: np.ndarray, features: np.ndarray, labels: np.ndarray, false_alarms: float, least: float = 0.25) -> np.ndarray:
    """The curve moved so that a share ``false_alarms`` of the ordinary texts exceeds THRESHOLD.

    Texts whose fitted probability is under ``least`` stay below it in any case.
    """
    ordinary = features[labels == 0] @ weights[:-1] + weights[-1]
    if not len(ordinary):
        return weights
    odds = lambda p: np.log(p / (1 - p))
    limit = max(np.quantile(ordinary, 1 - false_alarms) + 0.01, odds(least))
    return np.r_[weights[:-1], weights[-1] + odds(THRESHOLD) - limit]


def trained_text(samples: list[bytes], size: int) -> bytes:
    """The text of a zstandard dictionary trained on the samples; nothing where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()[TABLE_BYTES:]
    except zstandard.ZstdError:
        return b""


def class_dictionaries(sample: DataFrame, class_share: float, contrast: float, windows: int) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary from (key, label, text) rows.

    The toxic one learns from the words of toxic texts that are in at least
    ``class_share`` of them, ``contrast`` times the share of ordinary texts.
    Near copies count once in these shares: rows of one label whose runs of
    three words have the same smallest hash are reduced to one.  The ordinary
    one learns from about ``windows`` windows.
    """
    rows = sample.select("key", "label", F.array_remove(F.split(F.lower("text"), r"\s+"), "").alias("words"))
    runs = F.arrays_zip("words", F.slice("words", 2, F.size("words")), F.slice("words", 3, F.size("words")))
    rows = rows.withColumn("sign", F.array_min(F.transform(runs, lambda run: F.xxhash64(run)))).persist()
    single = rows.dropDuplicates(["label", "sign"]).select("label", F.explode(F.array_distinct("words")).alias("word"), "sign")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count_distinct("sign").alias("n")).collect()}
    n = [max(1, sizes.get(y, 0)) for y in (0, 1)]
    counted = single.groupBy("word").agg(*[F.count_if(F.col("label") == y).alias(f"n{y}") for y in (0, 1)])
    own = counted.where(
        (F.col("n1") >= max(3.0, class_share * n[1])) & (F.col("n1") / n[1] > contrast * (F.col("n0") + 0.5) / n[0])
    ).select("word")
    left = rows.where("label = 1").select("key", F.posexplode("words").alias("at", "word")).join(own, "word")
    left = left.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("words"))
    harsh = [encoded(r["text"]) for r in left.select(F.array_join("words", " ").alias("text")).orderBy(F.xxhash64("text"), "text").collect()]

    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / WINDOW_WORDS).cast("int")), lambda i: F.array_join(F.slice("words", i * WINDOW_WORDS + 1, WINDOW_WORDS), " "))
    cut = rows.where("label = 0 and size(words) > 0").select("key", F.posexplode(cut).alias("at", "window")).withColumn("place", F.xxhash64("key", "at"))
    plain = [encoded(r["window"]) for r in bounded_sample(cut, "place", windows).orderBy("place").collect()]
    rows.unpersist()

    base, own_text = trained_text(plain, 65_536), trained_text(harsh, 4_096)
    return base + base[:len(own_text)], base + own_text


def fit(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    sample_rows: int = 20_000, sample_chars: int = 20_000, class_share: float = 0.02, contrast: float = 30.0,
    windows: int = 100_000, false_alarms: float = 0.01,
) -> ToxicityModel:
    """A model from about ``sample_rows`` labelled texts of at most ``sample_chars`` characters.

    Two thirds of the sample train the dictionaries, one third the curve.
    Null texts and labels teach nothing.  With one class or none, the curve
    is flat near that class's share.
    """
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & (F.length("text") <= sample_chars)
    )
    sample = bounded_sample(usable, "key", sample_rows).repartition(SAMPLE_PARTS).persist()
    part = F.pmod(F.xxhash64("key", F.lit("curve")), F.lit(3))
    ordinary, toxic = class_dictionaries(sample.where(part != 0), class_share, contrast, windows)

    @F.pandas_udf("array<double>")
    def savings(texts: pd.Series) -> pd.Series:
        return pd.Series(list(window_savings(texts, ordinary, toxic)))

    seen = sample.where(part == 0).select("label", savings("text").alias("x")).collect()
    sample.unpersist()
    if not seen:
        return ToxicityModel(ordinary, toxic, np.r_[np.zeros(len(SAVINGS) + 1), -3.0])
    features, labels = np.array([r["x"] for r in seen]), np.array([r["label"] for r in seen])
    return ToxicityModel(ordinary, toxic, calibrated(fit_logistic(features, labels), features, labels, false_alarms))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: the key, ``score`` (0 to 1, higher for toxic text) and ``predicted`` (1 from ``threshold`` on).

    All windows of a text count, however long it is.  A null text scores as an empty one.
    """

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(logistic(window_savings(texts, model.ordinary, model.toxic), model.weights))

    scored = docs.select(F.col(key), probability(F.col(text)).alias("score"))
    return scored.select(key, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxic label, of two of three folds."""
    return docs.where(fold("doc_id", 3) != 1).select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every text of ``documents``, learned from two of three folds of ``labels``."""
    docs = read(spark, tables, "documents")
    model = fit(labelled_documents(docs, read(spark, tables, "labels")))
    return score(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
