"""Scoring texts with a Katz back-off language model learned from the corpus.

Counts of n-grams are discounted after Good and Turing; what the discounts free goes to the words that
never follow a context, by back-off weights under which each context's probabilities sum to 1.

Texts are kept in chunks of about half a million tokens. A chunk sends each of its distinct n-grams once, with
its own count, to the bucket that the n-gram's hash falls in. The bucket adds up what all chunks sent and
answers each of them with the totals. However common an n-gram is, a bucket gets it once from a chunk, so
there are no hot keys, and no task holds a vocabulary. Sums over the followers of a context, which its
back-off weight needs, are exchanged in the same way. Each chunk then scores its own texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.common import read_table, shuffles_dropped, written

#: Tokens in a chunk; a longer text is a chunk of its own.
CHUNK = 1 << 19
#: Tokens of all texts for each bucket.
BUCKET = 1 << 21
#: Counts up to this are discounted, higher ones are taken as they are.
DISCOUNTED = 5
#: Stands after the last word of a text, and before the first.
END = np.uint64(0x5EED)
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

CHUNKS = "ids binary, learned binary, sizes binary, words binary, places binary, tokens long, trained long"
REQUESTS = "kind int, bucket long, chunk long, keys binary, amounts binary"
ANSWERS = "kind int, bucket long, chunk long, totals binary, own binary, tally array<long>"
SCORES = "id long, tokens long, known long, base double, score double"


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's factor for each count from 0 to DISCOUNTED; 1 where the counts allow no estimate."""
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 1)
    cut = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        if n[r] and cut < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut)
            factors[r] = factor if 0 < factor <= 1 else 1.0
    return factors


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers; their first bytes stand together, then their second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def stepped(keys: np.ndarray) -> bytes:
    """Hashes, mostly in order, kept as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def amount_type(kind: int) -> type:
    """Counts of n-grams are whole numbers, which take less room; sums over followers, of negative kinds, aren't."""
    return np.uint64 if kind > 0 else np.float64


@dataclass
class Model:
    """The few figures that all tasks share: how much text there is, and how often n-grams are rare."""

    total: int  # training tokens
    small: dict[int, dict[int, int]]  # by length of n-gram: how many occur once, twice, ...
    distinct: int
    factors: dict[int, np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self.factors = {length: np.append(discounts(n), 1.0) for length, n in self.small.items()}
        words = self.small.get(1, {})
        freed = sum((1 - self.factors[1][r]) * r * words.get(r, 0) for r in range(1, DISCOUNTED + 1)) if words else 0.0
        self.unknown = freed or 1.0  # without discounts, one more token stands for unknown words
        self.mass = max(self.total if freed else self.total + 1, 1)

    def discounted(self, length: int, count: np.ndarray) -> np.ndarray:
        factors = self.factors.get(length, np.ones(DISCOUNTED + 2))
        return count * factors[np.minimum(count, DISCOUNTED + 1).astype(np.int64)]

    def share(self, count: np.ndarray) -> np.ndarray:
        """Probability of a word with this count whatever comes before; at 0, of all unknown words together."""
        return np.where(count > 0, self.discounted(1, count), self.unknown) / self.mass


def tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the first one's row, the hashes of all tokens, and each text's number of tokens."""
    data, offsets = arrays.binary(batch.column("text"))
    for row, end in arrays.blocks(offsets):
        part = offsets[row : end + 1]
        lower = LOWER[data[part[0] : part[-1]]]
        starts, ends, bounds = arrays.words(lower, part - part[0])
        yield row, np.insert(arrays.word_hashes(lower, starts, ends), bounds[1:], END), np.diff(bounds) + 1


def _packed(texts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    ids, learned, sizes, sequence = (np.concatenate(x) for x in zip(*texts))
    words, places, times = np.unique(sequence, return_inverse=True, return_counts=True)
    order = np.lexsort((words, -np.log2(times).astype(np.int64)))  # small numbers for frequent words compress better
    words, places = words[order], np.argsort(order)[places]
    columns = {"ids": ids, "learned": learned, "sizes": sizes.astype(np.int64), "places": places.astype(np.int32)}
    others = {"words": [stepped(words)], "tokens": [len(sequence)], "trained": [int(sizes[learned].sum())]}
    columns = {k: [packed(v)] for k, v in columns.items()} | others
    return pa.RecordBatch.from_pydict({k: columns[k] for k in ("ids", "learned", "sizes", "words", "places", "tokens", "trained")})


def _chunks(size: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in batches:
            ids, learned = arrays.numbers(batch.column("id")), arrays.numbers(batch.column("learned"))
            for row, sequence, sizes in tokens(batch):
                these = slice(row, row + len(sizes))
                texts.append((ids[these], learned[these].astype(bool), sizes, sequence))
                held += len(sequence)
                if held >= size:
                    yield _packed(texts)
                    texts, held = [], 0
        if texts:
            yield _packed(texts)

    return pack


class Chunk:
    """Texts of one chunk, their distinct n-grams in order of hash, and the answers that the chunk got.

    ``grams[n]`` has the distinct n-grams and each token's place among them, the token being the last of
    the n. ``whole[n]`` tells which tokens have enough tokens before them in their text.
    """

    def __init__(self, batch: pa.RecordBatch, row: int, order: int) -> None:
        read = lambda name, kind: unpacked(batch.column(name)[row].as_buffer(), kind)
        self.number = batch.column("chunk")[row].as_py()
        self.ids, self.sizes = read("ids", np.int64), read("sizes", np.int64)
        words = np.cumsum(read("words", np.uint64))
        by_hash = np.argsort(words)
        words, places = words[by_hash], np.argsort(by_hash)[read("places", np.int32)]
        self.text = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.learned = read("learned", bool)[self.text]
        position = np.arange(len(places)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.grams, self.whole = {1: (words, places)}, {1: position >= 0}
        key = sequence = words[places]
        for n in range(2, order + 1):
            key = arrays.mixed(np.roll(key, 1) * np.uint64(arrays.BASE) + sequence)
            self.grams[n], self.whole[n] = np.unique(key, return_inverse=True), position >= n - 2
        self.totals, self.own = {}, {}
        if "answers" in batch.schema.names:
            answers: dict[int, list] = {}
            for a in sorted(batch.column("answers")[row].as_py(), key=lambda a: (a["kind"], a["bucket"])):
                answers.setdefault(a["kind"], []).append((unpacked(a["totals"], amount_type(a["kind"])), unpacked(a["own"], bool)))
            for kind, parts in answers.items():
                self.totals[kind] = np.concatenate([t.reshape(-1, len(own)) for t, own in parts], axis=1).astype(np.float64)
                self.own[kind] = np.concatenate([own for _, own in parts])

    def counts(self, n: int) -> np.ndarray:
        """How often the n-gram ending at each token occurs in training."""
        return self.totals[n][0][self.grams[n][1]]

    def probabilities(self, model: Model, order: int) -> np.ndarray:
        """Of each token after up to ``order - 1`` tokens before it; longer contexts fall back on shorter ones."""
        found = model.share(self.counts(1))
        for n in range(2, order + 1):
            context, times = np.roll(self.grams[n - 1][1], 1), np.roll(self.counts(n - 1), 1)
            used, lower = (x[context] for x in self.totals[-n])
            known = self.whole[n] & (times > 0) & (used > 0)
            times, used, count = np.where(known, times, 1.0), np.where(known, used, 1.0), self.counts(n)
            scale = np.minimum(1 / times, times / (times + 1) / used)  # the rest is always left for other words
            weight = (1 - used * scale) / np.maximum(1 - lower, 1e-300)
            found = np.where(known, np.where(count > 0, model.discounted(n, count) * scale, weight * found), found)
        return found

    def asked(self, kind: int, keys: np.ndarray, amounts: np.ndarray, buckets: int) -> pa.RecordBatch:
        """A row for each bucket that some of the sorted keys fall in."""
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        spans = list(zip(first, np.append(first[1:], len(keys))))
        return pa.RecordBatch.from_pydict(
            {
                "kind": pa.array([kind] * len(spans), pa.int32()),
                "bucket": bucket[first].astype(np.int64),
                "chunk": [self.number] * len(spans),
                "keys": [stepped(keys[a:b]) for a, b in spans],
                "amounts": [packed(amounts[:, a:b].astype(amount_type(kind))) for a, b in spans],
            }
        )


def _own_counts(order: int, buckets: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row, order)
                for n, (keys, place) in chunk.grams.items():
                    count = np.bincount(place, chunk.learned & chunk.whole[n], len(keys))
                    yield chunk.asked(n, keys, count[None], buckets)

    return ask


def _own_followers(n: int, model: Model, buckets: int) -> Callable:
    """For each context of n - 1 tokens: discounted counts of its followers, and their probabilities after a shorter one.

    A third amount tells whether the chunk needs the second sum: only where an unknown n-gram backs off.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row, n)
                place = chunk.grams[n][1]
                token = np.empty(len(chunk.own[n]), np.int64)
                token[place] = np.arange(len(place))  # any of the places where an n-gram ends
                token = token[chunk.own[n]]
                contexts, context = chunk.grams[n - 1][0], np.roll(chunk.grams[n - 1][1], 1)[token]
                each = model.discounted(n, chunk.counts(n)[token]), chunk.probabilities(model, n - 1)[token]
                sums = [np.bincount(context, x, len(contexts)) for x in each]
                needed = np.zeros(len(contexts))
                needed[np.roll(chunk.grams[n - 1][1], 1)[chunk.whole[n] & (chunk.counts(n) == 0)]] = 1
                yield chunk.asked(-n, contexts, np.stack([*sums, needed]), buckets)

    return ask


def _added_up(group: pa.Table) -> pa.Table:
    """Totals of one bucket for every chunk that asked, in the order in which it sent its keys.

    ``own`` marks the keys that no chunk with a smaller number has an amount of, and ``tally`` counts
    these by their total. A second sum is 0 where a third amount says that it isn't needed; it is less
    than 1 and goes without its last 16 bits, an error of 1e-11 at most.
    """
    group = group.sort_by("chunk")
    number = amount_type(group["kind"][0].as_py())
    keys = [np.cumsum(unpacked(k, np.uint64)) for k in group["keys"].to_pylist()]
    amounts = np.concatenate([unpacked(x, number).reshape(-1, len(k)) for x, k in zip(group["amounts"].to_pylist(), keys)], axis=1)
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.stack([np.bincount(place, x, len(distinct))[place] for x in amounts[:2]])
    if len(amounts) > 2:
        totals[1] = ((totals[1] * amounts[2]).view(np.uint64) >> np.uint64(16) << np.uint64(16)).view(np.float64)
    given = np.flatnonzero(amounts[0] > 0)[::-1]
    owner = np.full(len(distinct), -1)
    owner[place[given]] = given
    own = owner[place] == np.arange(len(place))
    size = np.minimum(totals[0], DISCOUNTED + 2).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    spans = [slice(end - len(k), end) for end, k in zip(ends, keys)]
    return pa.table(
        {
            "kind": group["kind"],
            "bucket": group["bucket"],
            "chunk": group["chunk"],
            "totals": [packed(totals[:, s].astype(number)) for s in spans],
            "own": [packed(own[s]) for s in spans],
            "tally": pa.array([np.bincount(size[s][own[s]], minlength=DISCOUNTED + 3) for s in spans], pa.list_(pa.int64())),
        }
    )


def _answered(requests: DataFrame, label: str) -> DataFrame:
    return written(requests.groupBy("kind", "bucket").applyInArrow(_added_up, ANSWERS), label)


def _with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    each = F.collect_list(F.struct("kind", "bucket", "totals", "own")).alias("answers")
    return chunks.join(answers.groupBy("chunk").agg(each), "chunk")


def _scored(model: Model, order: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = np.log10(model.total + model.distinct + 1.0)
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row, order)
                count = chunk.counts(1)
                each = lambda values: np.bincount(chunk.text, values, len(chunk.ids))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": chunk.ids,
                        "tokens": chunk.sizes,
                        "known": each(count > 0).astype(np.int64),
                        "base": each(np.log10(count + 1) - usual),
                        "score": each(np.log10(chunk.probabilities(model, order))),
                    }
                )

    return score


def score_texts(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text", order: int = 2) -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``learned`` is true.

    The model has n-grams of up to ``order`` tokens. Words are runs of anything but ASCII white space,
    A-Z lower-cased; each text has an end token too. Returns ``id``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (add-one word counts) and ``score``. Null
    texts are empty; rows without an id are left out, and the scores of rows that share one are added up.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
    )
    chunks = rows.mapInArrow(_chunks(CHUNK), CHUNKS).withColumn("chunk", F.monotonically_increasing_id())
    with shuffles_dropped(docs.sparkSession):
        chunks = written(chunks, "token-chunks")
        size, total = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
        buckets = size // BUCKET + 1

        answers = _answered(chunks.mapInArrow(_own_counts(order, buckets), REQUESTS), "ngram-counts")
        tallies = answers.groupBy("kind").agg(F.array(*[F.sum(F.col("tally")[k]) for k in range(DISCOUNTED + 3)])).collect()
        small = {kind: dict(enumerate(tally)) for kind, tally in tallies}
        model = Model(total, small, sum(small.get(1, {}).values()))
        for n in range(2, order + 1):
            followers = _with_answers(chunks, answers).mapInArrow(_own_followers(n, model, buckets), REQUESTS)
            answers = answers.unionByName(_answered(followers, "context-sums"))

    return (
        _with_answers(chunks, answers)
        .mapInArrow(_scored(model, order), SCORES)
        .groupBy("id")
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.sum("known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"),
            F.sum("score").alias("score"),
        )
    )


def scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh, by a checksum of the id, is held out of training."""
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 7 == 2
    result = score_texts(read_table(spark, folder, "documents"), ~held_out("doc_id"))
    return result.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
