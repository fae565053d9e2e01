"""Language identification by a sparse multinomial logistic regression.

Features are the TF-IDF weights of character 1- to 3-grams of whole texts:
letters in lower case, with all else taken as one blank. They are hashed to a
fixed number of dimensions. The weights are learned with the
follow-the-regularised-leader rule under an elastic-net penalty, which keeps
most of them at zero. A temperature fitted on rows set aside then makes the
scores honest probabilities.

Document frequencies are counted over all labelled texts. Only the fitting of
the weights uses a bounded sample of them (`TRAINING_ROWS`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import source_path

UNDETERMINED = "und"
DIMENSIONS = 1 << 15
LONGEST = 3
#: Labelled texts that the weights are fitted on, shared out evenly among the languages.
TRAINING_ROWS = 3000
EPOCHS = 3
#: Learning rate and its offset, and the two parts of the elastic net.
ALPHA, BETA, LASSO, RIDGE = 1.0, 1.0, 0.002, 0.001
#: Relative frequencies are small; this brings the features to about 1.
SCALE = 30.0
#: Values of the hash that draws the sample; far more than any language has texts.
_STEPS = 1 << 62


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Weight by n-gram and language, with the inverse document frequency and the temperature in it.
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """The hashed dimension of each n-gram of the text, repeats included; none without a letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.uint32)
    points = np.where(letter, points, 32)[letter | np.r_[True, letter[:-1]]].astype(np.uint32)
    found, value = [], np.zeros(len(points), np.uint32)
    for n in range(1, LONGEST + 1):
        value = (value[: len(points) - n + 1] + points[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        found.append(value % np.uint32(DIMENSIONS))
    return np.concatenate(found)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """For each dimension the number of texts that have it, counted over all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen = np.zeros(DIMENSIONS, bool)
                seen[ngrams(text.as_py() or "")] = True
                total += seen
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["dimension", "texts"])

    rows = texts.select("text").mapInArrow(counted, "dimension long, texts long").groupBy("dimension").agg(F.sum("texts")).toPandas()
    frequencies = np.zeros(DIMENSIONS)
    frequencies[rows.iloc[:, 0].to_numpy(int)] = rows.iloc[:, 1].to_numpy(float)
    return frequencies


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> np.ndarray:
    """Weights (dimension, class) from (dimensions, values, class) rows."""
    pull, squares = np.zeros((DIMENSIONS, classes)), np.zeros((DIMENSIONS, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - LASSO, 0) / ((BETA + np.sqrt(n)) / ALPHA + RIDGE)

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            dimensions, values, label = rows[i]
            z, n = pull[dimensions], squares[dimensions]
            weights = solved(z, n)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient**2
            pull[dimensions] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * weights
            squares[dimensions] = grown
    return solved(pull, squares)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """What to divide logits by for the best likelihood of the labels."""
    if not len(labels):
        return 1.0

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()

    return float(min(np.geomspace(0.5, 20, 75), key=loss))


def sample_share(texts: int, languages: int) -> int:
    """How many of `_STEPS` hash values take a text of a language with so many texts into the sample."""
    return int(_STEPS * min(1, TRAINING_ROWS / languages / texts))


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from text, lang and doc_id; doc_id only decides which rows get into the sample.

    Rows without a language or text are left out. Without any row left the
    model knows no language, and every text is undetermined.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32))
    frequencies = document_frequencies(labelled)
    idf = np.log((1 + sum(counts.values())) / (1 + frequencies)) + 1

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngrams(text.as_py()), return_counts=True) for text in batch["text"]]
            columns = [pa.array([f[i].astype(np.int32) for f in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["lang"], *columns], ["lang", "dimensions", "counts"])

    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, sample_share(n, len(languages)))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < share[F.col("lang")])
    table = sample.mapInArrow(featured, "lang string, dimensions array<int>, counts array<int>").toArrow()
    rows = [
        (d, SCALE * c / c.sum() * idf[d], languages.index(k))
        for k, d, c in ((k.as_py(), np.asarray(d.values), np.asarray(c.values)) for k, d, c in zip(*table.columns, strict=True))
        if len(d)
    ]
    weights = fit_weights([r for i, r in enumerate(rows) if i % 5], len(languages))
    aside = rows[::5]
    logits = np.array([values @ weights[dimensions] for dimensions, values, _ in aside]).reshape(-1, len(languages))
    temperature = fit_temperature(logits, np.array([label for *_, label in aside], int))
    return LanguageModel(languages, (SCALE / temperature * idf[:, None] * weights).astype(np.float32))


def predict(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of each whole text; `und` with score 0 for null and for texts without a letter."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def best(text: str) -> dict:
        found = ngrams(text)
        if not len(found) or not model.languages:
            return {"lang": UNDETERMINED, "score": 0.0}
        chances = _softmax(np.bincount(found, minlength=DIMENSIONS).astype(np.float32) @ model.weights / len(found))
        return {"lang": model.languages[int(chances.argmax())], "score": min(1.0, float(chances.max()))}

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        return pa.array([best(text.as_py() or "") for text in texts], kind)

    return predicted(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    The checksum of the doc_id as text decides which quarter is held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(source_path(data_dir, "documents"))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
