"""Masked language-model scores: how well each word follows from its neighbours on both sides.

A text's score is the sum of the log probabilities of its words, each hidden in
turn (its pseudo-log-likelihood).  A word's probability has two factors:

1. A small network sees the two words before it and the two behind it, and
   gives a probability to every class of words.
2. Within its class, a word has the share that it has in the whole corpus.

The most frequent words are classes of their own; all others share a class with
words of like endings.  Counts of every distinct word stay in Spark tables,
which grow with the corpus, while the network that tasks hold has a fixed size.

The network is trained with NumPy where the words are: each task goes once
through its own texts, the tasks' networks are averaged by their numbers of
words, and a second round starts from the average.  The rounds share all
documents between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import pieces_of, sums_of
from tablefit.llm.token_files import stored, unpack
from tablefit.llm.word_table import in_blocks, places_of_blocks, read_block

# Classes are leaves of a tree of two levels with this many branches each.
BRANCHES = 64
CLASSES = BRANCHES**2
# So many words are classes of their own.
FREQUENT = 3072
ENDING = 3
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 4096
RATE = 0.1
FIRST_ROUND = 8
SLICE = 4_000_000
# A word's code holds its class and, in the lower bits, minus the logarithm of its share of that class.
COST_BITS = 18
COST_UNIT = 4096


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of all texts in a row as bytes, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    # An empty string between spaces is no word.
    real = pc.greater(pc.binary_length(words), 0)
    counts = sums_of(real.to_numpy(zero_copy_only=False), offsets - offsets[0])
    return words.filter(real).cast(pa.binary()).dictionary_encode(), counts


def words_of_texts(docs: DataFrame) -> DataFrame:
    """Each distinct word of a block of texts, its place there and how often it occurs: (word, block, place, n)."""

    def rows_of(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key, distinct, places, _ = read_block(block, split_words)
        at, n = np.arange(len(distinct), dtype=np.int32), np.bincount(places, minlength=len(distinct))
        yield pa.RecordBatch.from_arrays(
            [distinct, pa.array(np.full(len(distinct), key)), pa.array(at), pa.array(n)], names=["word", "block", "place", "n"]
        )

    words = docs.select("doc_id", "text").mapInArrow(in_blocks(rows_of), "word binary, block long, place int, n long")
    return stored(words, "words-of-texts")


@dataclass
class Vocabulary:
    """The code of every distinct word of a corpus, as a table (word, code), and the corpus' number of words."""

    codes: DataFrame
    n_words: int

    @property
    def unseen(self) -> Column:
        """The code of a word that the corpus lacks: as rare as one occurrence among all of its words."""
        return _code(_ending_class(), F.lit(math.log(self.n_words + 1)))


def _ending_class() -> Column:
    ending = F.substring(F.col("word").cast("string"), -ENDING, ENDING)
    return (F.lit(FREQUENT) + F.pmod(F.xxhash64(ending), F.lit(CLASSES - FREQUENT))).cast("int")


def _code(word_class: Column, cost: Column) -> Column:
    return (word_class * (1 << COST_BITS) + F.round(cost * COST_UNIT)).cast("int")


def learn_vocabulary(words: DataFrame) -> Vocabulary:
    """Classes and shares of all words, from ``words_of_texts`` of a corpus.

    Words of equal counts take classes in the order of their bytes.
    """
    counts = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # At most FREQUENT rows reach Spark's driver here, and CLASSES below.
    top = [(r.word, i) for i, r in enumerate(counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())]
    own = counts.sparkSession.createDataFrame(top, "word binary, own int")
    classed = counts.join(F.broadcast(own), "word", "left").withColumn("class", F.coalesce("own", _ending_class()))
    totals = classed.groupBy("class").agg(F.sum("n").alias("total")).collect()
    of_class = counts.sparkSession.createDataFrame([tuple(r) for r in totals], "class int, total long")
    coded = classed.join(F.broadcast(of_class), "class").select("word", _code(F.col("class"), F.log(F.col("total") / F.col("n"))).alias("code"))
    return Vocabulary(coded, sum(r.total for r in totals))


def join_codes(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The codes of a block's texts from those of its distinct words."""
    counts = texts.column("n_words").to_numpy()
    control, data = (texts.column(c).combine_chunks() for c in ("control", "data"))
    places = unpack(control, data, counts) if counts.sum() else np.zeros(0, np.int64)
    # Equal blocks have one name, and each of them sent its words.
    known, at = np.unique(words.column("place").to_numpy(), return_index=True)
    if len(places) and places.max() >= len(known):
        raise RuntimeError("the texts changed between two reads; score a stored table instead")
    codes = words.column("code").to_numpy()[at][places].astype(np.int32)
    ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return pa.table({"doc_id": texts.column("doc_id"), "codes": pa.ListArray.from_arrays(ends, pa.array(codes))})


def encode_texts(docs: DataFrame, words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The code of each word of every whole text: (doc_id, codes array<int>), stored; ``words`` are those of ``docs``."""
    coded = words.join(vocabulary.codes, "word", "left").select("block", "place", F.coalesce("code", vocabulary.unseen).alias("code"))
    schema = "block long, doc_id long, n_words long, control binary, data binary"
    placed = docs.select("doc_id", "text").mapInArrow(places_of_blocks(split_words), schema)
    joined = placed.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(join_codes, "doc_id long, codes array<int>")
    return stored(joined, "word-codes")


@dataclass
class WindowNetwork:
    """Sums an embedding for each neighbour, then predicts a class by its branch and its leaf there."""

    weights: dict[str, np.ndarray]
    slopes: dict[str, np.ndarray] = field(default_factory=dict)
    # Shares of a batch are written here each time; fresh memory for each batch costs more than the sums.
    room: np.ndarray = field(default_factory=lambda: np.empty((2, BATCH, BRANCHES), np.float32))

    @classmethod
    def fresh(cls, seed: int = 3) -> WindowNetwork:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        # A text's ends have an embedding too.
        near = draw(len(OFFSETS), CLASSES + 1, WIDTH)
        biases = {"branch_bias": np.zeros(BRANCHES, np.float32), "leaf_bias": np.zeros((BRANCHES, BRANCHES), np.float32)}
        return cls({"near": near, "branch": draw(WIDTH, BRANCHES), "leaf": draw(BRANCHES, WIDTH, BRANCHES)} | biases)

    @staticmethod
    def neighbours(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each word the classes of those around it; ``CLASSES`` stands beyond a text's ends."""
        low, high = (np.repeat(b, np.diff(offsets)) for b in (offsets[:-1], offsets[1:]))
        out = np.full((len(OFFSETS), len(classes)), CLASSES, np.int16)
        for k, step in enumerate(OFFSETS):
            at = np.arange(len(classes)) + step
            inside = (at >= low) & (at < high)
            out[k, inside] = classes[at[inside]]
        return out

    def _forward(self, around: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """Hidden values, shares of branches and of leaves by word, and the run of words of each branch; ``classes`` ascend."""
        w = self.weights
        hidden = w["near"][0].take(around[0], axis=0)
        for k in range(1, len(OFFSETS)):
            hidden += w["near"][k].take(around[k], axis=0)
        np.tanh(hidden, out=hidden)
        cuts = np.searchsorted(classes, np.arange(BRANCHES + 1) * BRANCHES)
        runs = [(b, slice(cuts[b], cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts))]
        branches, leaves = self.room[:, : len(classes)]
        np.matmul(hidden, w["branch"], out=branches)
        branches += w["branch_bias"]
        for b, run in runs:
            np.matmul(hidden[run], w["leaf"][b], out=leaves[run])
            leaves[run] += w["leaf_bias"][b]
        return hidden, _softmax(branches), _softmax(leaves), runs

    def log_probabilities(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Of each word's class, given its neighbours."""
        around, out = self.neighbours(classes, offsets), np.zeros(len(classes))
        for a in range(0, len(classes), BATCH):
            part = a + np.argsort(classes[a : a + BATCH], kind="stable")
            own, first = classes[part], np.arange(len(part)) * BRANCHES
            _, branches, leaves, _ = self._forward(around.take(part, axis=1), own)
            out[part] = np.log(branches.take(first + own // BRANCHES)) + np.log(leaves.take(first + own % BRANCHES))
        return out

    def learn(self, classes: np.ndarray, offsets: np.ndarray) -> None:
        """One pass over the words of some texts, a batch at a time, with AdaGrad steps."""
        around = self.neighbours(classes, offsets)
        # Batches take words from all over the texts, in an order that depends on their number only.
        order = np.random.default_rng(len(classes)).permutation(len(classes))
        for a in range(0, len(classes), BATCH):
            part = order[a : a + BATCH]
            part = part[np.argsort(classes[part], kind="stable")]
            own, near, first = classes[part], around.take(part, axis=1), np.arange(len(part)) * BRANCHES
            hidden, branches, leaves, runs = self._forward(near, own)
            branches.reshape(-1)[first + own // BRANCHES] -= 1
            leaves.reshape(-1)[first + own % BRANCHES] -= 1
            back = branches @ self.weights["branch"].T
            slopes = np.empty((len(runs), WIDTH, BRANCHES), np.float32)
            for i, (b, run) in enumerate(runs):
                back[run] += leaves[run] @ self.weights["leaf"][b].T
                np.matmul(hidden[run].T, leaves[run], out=slopes[i])
            back *= 1 - hidden * hidden
            used = np.array([b for b, _ in runs])
            self._step("branch", slice(None), hidden.T @ branches)
            self._step("branch_bias", slice(None), np.ones(len(part), np.float32) @ branches)
            self._step("leaf", used, slopes)
            self._step("leaf_bias", used, np.add.reduceat(leaves, [run.start for _, run in runs], axis=0))
            for k in range(len(OFFSETS)):
                rows, sums = _sum_rows(near[k], back)
                self._step("near", (k, rows), sums)

    def _step(self, name: str, rows, slope: np.ndarray) -> None:
        if name not in self.slopes:
            self.slopes[name] = np.full_like(self.weights[name], 1.0)
        seen = self.slopes[name][rows] + slope * slope
        self.slopes[name][rows] = seen
        self.weights[name][rows] -= RATE * slope / np.sqrt(seen)


def _softmax(x: np.ndarray) -> np.ndarray:
    # Within these bounds neither a term nor the sum of a row leaves the range of its type.
    np.clip(x, -40, 40, out=x)
    np.exp(x, out=x)
    x /= x @ np.ones((x.shape[1], 1), x.dtype)
    return x


def _sum_rows(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(rows.take(order, axis=0), starts, axis=0)


def _average(a: tuple[int, dict], b: tuple[int, dict]) -> tuple[int, dict]:
    total = max(1, a[0] + b[0])
    return a[0] + b[0], {k: (a[1][k] * (a[0] / total) + b[1][k] * (b[0] / total)).astype(np.float32) for k in a[1]}


def _codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole texts with their words' codes in a row and the offsets where each text's begin."""
    for batch in batches:
        for part in pieces_of(batch, "codes", SLICE):
            lists = part.column("codes")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            yield part, lists.flatten().to_numpy(), offsets - offsets[0]


def train_network(encoded: DataFrame, seed: int = 3) -> WindowNetwork:
    """A network trained on every text of ``encode_texts``; what each task sends is one network of fixed size."""
    network = WindowNetwork.fresh(seed)
    context = encoded.sparkSession.sparkContext
    first = F.pmod(F.xxhash64("codes"), F.lit(FIRST_ROUND)) == 0
    shapes = {k: v.shape for k, v in network.weights.items()}
    for texts in (encoded.where(first), encoded.where(~first)):
        shared = context.broadcast(network.weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork({k: v.copy() for k, v in shared.value.items()}), 0
            for _, codes, offsets in _codes_of(batches):
                own.learn((codes >> COST_BITS).astype(np.int16), offsets)
                seen += len(codes)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen]} | {k: [v.tobytes()] for k, v in own.weights.items()})

        trained = texts.select("codes").mapInArrow(run, "seen long, " + ", ".join(f"{k} binary" for k in shapes)).rdd.map(
            lambda r: (r.seen, {k: np.frombuffer(r[k], np.float32).reshape(shape) for k, shape in shapes.items()})
        )
        nothing = (0, {k: np.zeros(shape, np.float32) for k, shape in shapes.items()})
        seen, weights = trained.treeAggregate(nothing, _average, _average, depth=3)
        if seen:
            network = WindowNetwork(weights)
    return network


def score_texts(encoded: DataFrame, network: WindowNetwork) -> DataFrame:
    """(doc_id, n_words long, log_likelihood double, mean_log_probability double) of every whole text.

    A null or empty text has no words, a likelihood of 0 and a null mean.
    Repeated rows get equal scores.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(network.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WindowNetwork(shared.value)
        for part, codes, offsets in _codes_of(batches):
            by_word = known.log_probabilities((codes >> COST_BITS).astype(np.int16), offsets)
            by_word -= (codes & ((1 << COST_BITS) - 1)) / COST_UNIT
            so_far = np.concatenate(([0.0], np.cumsum(by_word)))[offsets]
            total, count = so_far[1:] - so_far[:-1], np.diff(offsets)
            mean = pa.array(total / np.maximum(count, 1), mask=count == 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(count), pa.array(total), mean],
                names=["doc_id", "n_words", "log_likelihood", "mean_log_probability"],
            )

    schema = "doc_id long, n_words long, log_likelihood double, mean_log_probability double"
    return encoded.select("doc_id", "codes").mapInArrow(run, schema)


@dataclass
class LanguageModel:
    """A vocabulary and network learned from a corpus, for scoring other texts."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        return score_texts(encode_texts(docs, words_of_texts(docs), self.vocabulary), self.network)


def fit_language_model(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """A model of all texts of ``docs`` (doc_id, text), and these texts' own scores."""
    words = words_of_texts(docs)
    vocabulary = learn_vocabulary(words)
    encoded = encode_texts(docs, words, vocabulary)
    model = LanguageModel(vocabulary, train_network(encoded))
    return model, score_texts(encoded, model.network)
