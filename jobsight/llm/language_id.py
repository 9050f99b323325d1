"""Language identification by the nearest of several centroids per language.

A text is a vector of letter trigrams, weighted by TF-IDF and scaled to length
one. Each language has a few centroids from clustering its own vectors, since
one language holds several kinds of text. A text takes the language of the
centroid with the highest cosine. It is rejected when even that is low for its
length: longer texts come closer to every centroid, the right one most of all.

Document frequencies come from all labelled texts. The centroids are fitted in
one task for each language, on a sample of about ``fit_per_language`` texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import FOLD, fold_words, pieces

#: Trigrams are hashed into so many features.
FEATURES = 4096
UNKNOWN = "und"
#: Texts are counted in pieces of at most so many bytes and rows (or one longer text), which take about 35 MB.
_PIECE_BYTES, _PIECE_ROWS = 1 << 20, 250
#: Digits say nothing about a language.
_LETTERS = FOLD.translate(bytes(32 if 48 <= b <= 57 else b for b in range(256)))
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    typical: np.ndarray  # score of learned texts, by the logarithm to base 2 of their number of distinct features


def trigram_counts(texts: list[bytes | None]) -> np.ndarray:
    """Texts by features: how often each hashed trigram of the lower-cased letters occurs, word edges included."""
    folded = [b" " + b" ".join((t or b"").translate(_LETTERS).split()) + b" " for t in texts]
    code = np.frombuffer(b"".join(folded), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(folded)), [len(t) for t in folded])
    gram = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761) >> np.uint32(20)
    inside = row[:-2] == row[2:]
    cells = row[:-2][inside] * FEATURES + gram[inside]
    return np.bincount(cells, minlength=len(folded) * FEATURES).reshape(-1, FEATURES)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts.astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; the first centres are the mean and then always the vector farthest from all centres."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[np.argmin((vectors @ np.array(centres).T).max(axis=1))])
    centroids = np.array(centres)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def typical_scores(counts: np.ndarray, centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Median cosine to the nearest centroid, by the whole part of log2 of a text's distinct features.

    Shorter texts are made by drawing from the trigrams of the given ones.
    Lengths that do not occur take what lies between or next to others.
    """
    draw = np.random.default_rng(3)
    length, score = [], []
    for halvings in range(12):
        thinned = draw.binomial(counts, 0.5**halvings)
        thinned = thinned[thinned.any(axis=1)]
        length.append((thinned > 0).sum(axis=1))
        score.append((unit_vectors(thinned, idf) @ centroids.T).max(axis=1))
    length, score = np.log2(np.concatenate(length)).astype(int), np.concatenate(score)
    seen = np.unique(length)
    return np.interp(np.arange(13), seen, [np.median(score[length == n]) for n in seen]) if len(seen) else np.zeros(13)


def fit_languages(labelled: DataFrame, centroids_per_language: int = 4, fit_per_language: int = 400) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or language are left out.

    Sampled texts are those whose ids have the smallest hashes, so a rerun fits
    the same model. Of each language the driver holds only the centroids, of
    16 KB each.
    """
    rows = labelled.select("doc_id", F.col("text").cast("binary"), F.col("lang").cast("string")).where("text is not null and lang is not null")

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in pieces(batches, "text", _PIECE_BYTES, _PIECE_ROWS):
            seen[:-1] += (trigram_counts(batch.column("text").to_pylist()) > 0).sum(axis=0)
            seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(seen)], names=["feature", "texts"])

    counted = rows.select("text").mapInArrow(document_frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts"))
    frequency = np.zeros(FEATURES + 1)
    for feature, texts in counted.collect():
        frequency[feature] = texts
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])).astype(np.float32) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE_BYTES, _PIECE_ROWS):
            counts = np.minimum(trigram_counts(batch.column("text").to_pylist()), 65535).astype("<u2")
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([c.tobytes() for c in counts])], names=["lang", "counts"])

    languages = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.join(F.broadcast(languages), "lang").where(share * F.col("texts") < fit_per_language)

    def fit(table: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(sorted(table.column("counts").to_pylist())), "<u2").reshape(-1, FEATURES)
        centroids = cluster(unit_vectors(counts, idf), centroids_per_language)
        typical = typical_scores(counts, centroids, idf)
        return pa.table({"lang": table.column("lang")[:1], "centroids": [centroids.astype("<f4").tobytes()], "typical": [typical.tolist()]})

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, counts binary")
    fitted = counts.groupBy("lang").applyInArrow(fit, "lang string, centroids binary, typical array<double>").collect()
    names, centroids, typical = [], [np.zeros((0, FEATURES), np.float32)], [np.ones(13)]
    for row in sorted(fitted, key=lambda row: row.lang):
        centroids.append(np.frombuffer(row.centroids, "<f4").reshape(-1, FEATURES))
        typical.append(np.array(row.typical))
        names += [row.lang] * len(centroids[-1])
    return LanguageModel(names, np.concatenate(centroids).astype(np.float32), idf, np.min(typical, axis=0))


def _has_letters(text: bytes | None) -> bool:
    if text is None:
        return False
    folded = fold_words(text).translate(None, b" 0123456789")
    return any(c.isalpha() for c in folded.decode(errors="ignore"))


def identify_languages(docs: DataFrame, model: LanguageModel, least_share: float = 0.25) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text), from its whole text.

    ``score`` is the cosine to the nearest centroid. ``rejected`` marks texts
    whose score is below ``least_share`` of what texts of their length in a learned
    language typically have; of several languages, the lowest counts. A null text or one without
    letters is 'und' with score 0, and so is every text when the model learned
    no language. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in pieces(batches, "text", _PIECE_BYTES, _PIECE_ROWS):
            texts = batch.column("text").to_pylist()
            counts = trigram_counts(texts)
            near = np.zeros((len(texts), 1)) if not model.languages else unit_vectors(counts, model.idf) @ model.centroids.T
            length = np.log2(np.maximum((counts > 0).sum(axis=1), 1))
            least = least_share * np.interp(length, np.arange(len(model.typical)) + 0.5, model.typical)
            known = np.array([_has_letters(t) for t in texts]) & bool(model.languages)
            score = np.where(known, np.clip(near.max(axis=1), 0, 1), 0.0).astype(float)
            lang = names[np.where(known, near.argmax(axis=1), len(names) - 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(~known | (score < least))],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(predict, PREDICTION_SCHEMA)
