"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed character n-grams.  Each
language has several centroids, found by spherical k-means over a bounded
sample of labelled texts, because one language holds prose, lists and code
side by side.  The prediction is the language of the centroid with the
highest cosine.  A text farther from that centroid than nearly all texts of
the language is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import bounded_sample, fold, read

UNDETERMINED = "und"
BITS = 13
DIMS = 1 << BITS
#: Every ASCII byte that is not a letter reads as a space; bytes of other scripts stay.
LETTERS = bytes(c if chr(c).isalpha() or c >= 128 else 32 for c in range(256))
BLOCK = 256


@dataclass
class LanguageModel:
    """idf: weight of each n-gram bin; centroids: unit rows; languages and floors: of each row."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    floors: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed 2- and 3-byte grams, whatever its length."""
    raw = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace").translate(LETTERS), np.uint8).astype(np.uint32)
    pairs = (raw[:-1] << 8) | raw[1:]
    triples = (pairs[:-1] << 8) | raw[2:]
    bins = np.concatenate([pairs, triples]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    return np.bincount(bins.astype(np.int64), minlength=DIMS)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    weighted = np.empty((len(texts), DIMS), np.float32)
    for i, text in enumerate(texts):
        weighted[i] = np.log1p(gram_counts(text)) * idf
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.maximum(norms, 1e-12)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def spherical_kmeans(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids; the first is the mean direction's nearest point, the next ones lie far from all before."""
    chosen = [int(np.argmax(points @ points.mean(axis=0)))]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(np.argmin((points @ points[chosen].T).max(axis=1))))
    centroids = points[chosen]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        means = np.stack([points[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    return centroids


def fit(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    sample_rows: int = 6000, sample_chars: int = 20_000, centroids_per_language: int = 4, reject_share: float = 0.01,
) -> LanguageModel | None:
    """A model from about ``sample_rows`` labelled texts of at most ``sample_chars`` characters.

    Each language's centroids are found in a task of its own.  Rows with no
    language or no letter teach nothing; with no others the result is None.
    ``reject_share`` is the share of a language's own texts beyond its floor.
    """
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= sample_chars)
    )
    sample = bounded_sample(usable, "key", sample_rows).select("lang", "text").persist()

    def document_frequency(rows: pd.DataFrame) -> pd.DataFrame:
        seen = sum((gram_counts(t) > 0).astype(np.int64) for t in rows["text"])
        return pd.DataFrame({"rows": [len(rows)], "seen": [seen.tolist()]})

    frequencies = sample.groupBy("lang").applyInPandas(document_frequency, "rows long, seen array<long>").collect()
    if not frequencies:
        sample.unpersist()
        return None
    seen = np.sum([np.array(r["seen"]) for r in frequencies], axis=0)
    idf = np.log((1 + sum(r["rows"] for r in frequencies)) / (1 + seen)).astype(np.float32) + 0.1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        points = vectors(list(rows["text"]), idf)
        found = spherical_kmeans(points, centroids_per_language)
        floor = float(np.quantile((points @ found.T).max(axis=1), reject_share))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "floor": floor, "centroid": [c.tolist() for c in found]})

    found = sorted(sample.groupBy("lang").applyInPandas(cluster, "lang string, floor double, centroid array<float>").collect(), key=lambda r: r["lang"])
    sample.unpersist()
    return LanguageModel(
        idf, np.array([r["centroid"] for r in found], np.float32),
        np.array([r["lang"] for r in found], object), np.array([r["floor"] for r in found]),
    )


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A null text, a text with no letter, and any text without a model give
    ``und``, 0 and true.  Equal cosines go to the language first in order.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}, index=range(len(texts)))
        rows = [i for i, t in enumerate(texts) if model is not None and has_letter(t)]
        values = texts.to_numpy()
        for start in range(0, len(rows), BLOCK):
            block = rows[start : start + BLOCK]
            cosines = vectors([values[i] for i in block], model.idf) @ model.centroids.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(block)), best], 0, 1).astype(float)
            out.iloc[block, 0] = model.languages[best]
            out.iloc[block, 1] = score
            out.iloc[block, 2] = score < model.floors[best]
        return out

    return docs.select(F.col(key), nearest(F.col(text)).alias("found")).select(key, "found.*")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every text of ``documents``, learned from two of three folds of its labelled rows."""
    docs = read(spark, tables, "documents")
    model = fit(docs.where(fold("doc_id", 3) != 1))
    return identify(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
