"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the text's bytes, the strongest response of each filter is kept
(max pooling), and a linear layer with softmax turns the responses into a probability for each
language. The network is trained in NumPy on a bounded, reproducible sample of labelled texts; every text
is then read in full, in windows of fixed length, whose probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillroll.llm.arrays import binary
from tillroll.llm.common import read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, CHANNELS = 12, 6
#: About so many texts of each language are used for training, an excerpt of this many characters of each.
TRAINING_TEXTS, EXCERPT = 600, 600


class ByteNetwork:
    """Byte embedding, one bank of filters for each width, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        self.weights = {"bytes": draw(256, CHANNELS, scale=0.5), "out": draw(len(WIDTHS) * FILTERS, len(languages), scale=0.1), "base": np.zeros(len(languages), np.float32)}
        self.weights |= {w: draw(w * CHANNELS, FILTERS, scale=0.3) for w in WIDTHS}

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, dict]:
        embedded = self.weights["bytes"][windows].reshape(len(windows), -1)
        grams, pooled = {}, []
        for w in WIDTHS:
            grams[w] = sliding_window_view(embedded, w * CHANNELS, axis=1)[:, ::CHANNELS]
            pooled.append((grams[w].reshape(-1, w * CHANNELS) @ self.weights[w]).reshape(len(windows), -1, FILTERS))
        return pooled, grams

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([p.max(axis=1) for p in self._pooled(windows)[0]], axis=1)
        return self._softmax(np.maximum(pooled, 0))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["out"] + self.weights["base"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict:
        """Of the mean cross-entropy; through max pooling only the strongest position of a filter learns."""
        responses, grams = self._pooled(windows)
        places = [r.argmax(axis=1) for r in responses]
        pooled = np.maximum(np.concatenate([r.max(axis=1) for r in responses], axis=1), 0)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        found = {"out": pooled.T @ error, "base": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        row = np.arange(len(windows))[:, None]
        for k, w in enumerate(WIDTHS):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            found[w] = np.einsum("bfk,bf->kf", grams[w][row, places[k]], part)
            to_bytes = (part[:, :, None] * self.weights[w].T).reshape(*part.shape, w, CHANNELS)
            np.add.at(found["bytes"], windows[row[:, :, None], places[k][:, :, None] + np.arange(w)], to_bytes)
        return found

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, batch: int = 64) -> None:
        """Adam over shuffled batches, with a falling rate."""
        rng = np.random.default_rng(5)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step, steps = 0, epochs * -(-len(windows) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                step += 1
                chosen = order[at : at + batch]
                for k, g in self.gradients(windows[chosen], labels[chosen]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of ``WINDOW`` bytes (the last one ends with its text, a short text is filled up with 0), and their text."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(nth * WINDOW, np.maximum(sizes[text] - WINDOW, 0)) + offsets[text]
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0) if len(text) else np.zeros((0, WINDOW), np.uint8), text


def _predictions(network: ByteNetwork, text_column: str, names: list[str]) -> Callable:
    """The last column of a batch tells which texts have a letter; predictions take its place."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary(pc.fill_null(batch.column(names.index(text_column)), ""))
            total = np.zeros((len(offsets) - 1, len(network.languages)))
            row = 0
            while row < len(total):  # some texts at a time; a long one in parts
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (1 << 20))) - 1)
                for a in range(int(offsets[row]), int(offsets[end]), 1 << 20) if end == row + 1 else [None]:
                    bounds = offsets[row : end + 1] if a is None else np.array([a, min(a + (1 << 20), offsets[end])])
                    windows, text = cut(data, bounds)
                    for at in range(0, len(windows), 32):
                        np.add.at(total, row + text[at : at + 32], network.probabilities(windows[at : at + 32]))
                row = end
            score = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            best = score.argmax(axis=1)
            known = batch.columns[-1].to_numpy(zero_copy_only=False)
            found = [network.languages[k] if y else UNDETERMINED for k, y in zip(best.tolist(), known.tolist())]
            sure = np.where(known, np.minimum(score.max(axis=1, initial=0), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(sure)], names=names)

    return predict


def train(labelled: DataFrame, seed: int = 3) -> ByteNetwork | None:
    """A network for the languages in ``lang``, from about ``TRAINING_TEXTS`` texts of each; None without any.

    Which texts are used follows from a hash of ``id``, so training is repeatable. The driver gets
    one count for each language and the excerpts.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, TRAINING_TEXTS / n)]), F.col("lang"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / F.lit(float(1 << 53))
    room = F.greatest(F.char_length("text") - EXCERPT + 1, F.lit(1))
    start = F.pmod(F.xxhash64("id", F.lit(seed)), room).cast("int") + 1
    sample = labelled.where(draw < share).select("id", "lang", F.substring("text", start, F.lit(EXCERPT)).alias("text")).orderBy("id", "text").toArrow()
    languages = sorted(set(sample.column("lang").to_pylist())) or sorted(counts)
    network = ByteNetwork(languages)
    if sample.num_rows:
        windows, text = cut(*binary(pa.concat_arrays(sample.column("text").chunks)))
        names = {k: n for n, k in enumerate(languages)}
        network.train(windows, np.array([names[k] for k in sample.column("lang").to_pylist()])[text])
    return network


def identify(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row of ``docs``, learned from ``labelled``.

    Both tables have the text column, ``labelled`` also ids and languages. A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing is labelled. Columns of ``docs`` that
    have the new names are replaced; all other rows and columns stay as they are.
    """
    labelled = labelled.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    network = train(labelled)
    docs = docs.drop("lang_pred", "score")
    if network is None:
        return docs.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    rows = docs.select("*", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(_predictions(network, text_column, schema.names), schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def languages_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents")
    result = identify(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return result.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
