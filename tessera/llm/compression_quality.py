"""Score text quality by how well zstandard compresses it with two dictionaries.

One dictionary is built from text labelled good, one from text labelled bad. A
text is cut into blocks, every block is compressed with each dictionary, and the
difference of the two total sizes, divided by their sum, says which kind the
text resembles. A logistic curve fitted to labelled texts that the dictionaries
have not seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import utf8

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 400_000
LEVEL = 3


class Sizes:
    """Compressed sizes of texts under the dictionaries of bad and good text."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compressors = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                     write_checksum=False, write_dict_id=False) for d in dictionaries]

    def features(self, text: bytes) -> tuple[float, ...]:
        """The normalised size difference, alone and weighted by length, and the log of the compression ratio."""
        blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)] or [b""]
        bad, good = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
        difference, length = (bad - good) / (bad + good), len(text) / (len(text) + 200)
        return difference, difference * length, float(np.log((bad + good + 20) / (2 * len(text) + 20))), length


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the weights of the fitted curve."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[int], odds: float = 1.0) -> QualityModel | None:
        """Learn from labelled texts; None if they do not hold enough of both labels.

        Of each label, two texts in three make the dictionary and the third ones fit the curve.
        ``odds`` says how many good texts there are for a bad one where scores are used.
        """
        by_label = [[t for t, y in zip(texts, labels) if y == label and t] for label in (0, 1)]
        blocks = [[t[i:i + BLOCK_BYTES] for k, t in enumerate(own) if k % 3 for i in range(0, len(t), BLOCK_BYTES)]
                  for own in by_label]
        if min(map(len, blocks)) < 8:
            return None
        try:
            dictionaries = tuple(zstandard.train_dictionary(DICTIONARY_BYTES, b, level=LEVEL).as_bytes() for b in blocks)
        except zstandard.ZstdError:  # too little text to find anything that repeats
            dictionaries = tuple(b"".join(b)[-DICTIONARY_BYTES:] for b in blocks)
        sizes = Sizes(dictionaries)
        held = [(sizes.features(t), y) for y, own in enumerate(by_label) for t in own[::3]]
        x, y = np.array([f for f, _ in held]), np.array([v for _, v in held], float)
        centre, scale = x.mean(0), x.std(0) + 1e-6
        x = np.c_[(x - centre) / scale, np.ones(len(x))]
        weights = np.zeros(x.shape[1])
        for _ in range(50):  # Newton steps, with a small penalty that keeps separable samples finite
            p = 1 / (1 + np.exp(-x @ weights))
            curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(weights))
            weights += np.linalg.solve(curvature, x.T @ (y - p) - 0.05 * weights)
        weights[-1] += np.log(odds * (1 - y).sum() / y.sum())
        return cls(dictionaries, weights, centre, scale)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability, for each text, that its label is 1."""
        sizes = Sizes(self.dictionaries)
        x = np.array([sizes.features(t) for t in texts]).reshape(-1, len(self.centre))
        return 1 / (1 + np.exp(-(np.c_[(x - self.centre) / self.scale, np.ones(len(x))] @ self.weights)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", texts_per_label: int = 2000, longest: int = 32_768) -> QualityModel | None:
    """Fit a model to a bounded sample of labelled texts.

    For each label, ``texts_per_label`` ids are taken in hash order; of their
    texts, those of up to ``longest`` characters are used. This sample, 130 MB
    at the very most, is all that reaches the driver, whatever the corpus size.
    Labels other than 0 and 1 are ignored. Returns None without both labels.
    """
    own = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    order = F.xxhash64("id"), F.col("id")
    picked = [own.filter(F.col("id").isNotNull() & (F.col("label") == y)).distinct().orderBy(*order).limit(texts_per_label)
              for y in (0, 1)]
    texts = docs.filter(F.length(text_column) <= longest).select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    rows = texts.join(picked[0].unionAll(picked[1]), "id").orderBy(*order, F.md5("text")).select("text", "label").toArrow()
    counts = dict(own.filter("label in (0, 1)").groupBy("label").count().collect())
    return QualityModel.fit(rows["text"].to_pylist(), rows["label"].to_pylist(), counts.get(1, 1) / counts.get(0, 1))


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The id column and ``score``, the probability of good quality, of every whole text.

    A missing text counts as empty, and an empty one gets what its length alone
    says. Without a model every score is 0.5. Only the text column is read for
    the score. The model, under 1 MB, goes to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            texts = table.column(1).to_pylist()
            scores = shared.value.scores(texts) if shared.value else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
            .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column))
