"""Removes passages that occur more than once, across and within documents.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else.  Suffix arrays find such strings, and these steps bring
together only text that can match:

1. Each string of ``length`` bytes is known by the least hash of the shorter
   strings inside it.  Neighbouring strings mostly share that hash, so a text
   falls into some runs of starts, and equal strings always meet under one hash.
2. Runs whose whole text is equal elsewhere are repeated at every start.  They
   are found by counting hashes; their text is not moved.
3. The text of runs that share their least hash with another run is gathered by
   that hash.  A task sorts its suffixes in two stages and compares neighbours.
   A string that many texts share can bring more runs under one hash than a task
   holds; the starts in such a group are dealt by the hash of their own string.
4. Each document receives its repeated stretches and drops them.

Copies of a document meet only as counts, so their number does not matter.

Repeated runs of words are found in the same way, in texts that spell each word
by a code of fixed length; the spaces between words do not count there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablefit.llm.batches import pieces_of, ragged, string_bytes, sums_of, texts_of
from tablefit.llm.rolling import SubstringHashes
from tablefit.llm.suffix_array import suffix_array
from tablefit.llm.token_files import stored

LENGTH = 400
SLICE = 4_000_000
CODE = 5
REST = "n_bytes long, n_removed long, n_spans long, kept binary"
RUN = "row long, start int, starts int, least long, content long, loops boolean"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window of ``width`` neighbours."""
    blocks = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(values) - width + 1
    return np.minimum(from_right[:count], from_left[width - 1 : width - 1 + count])


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one least hash: first start, number of starts, least hash, content hash, loops.

    A run loops if the string behind its least hash occurs twice in it; only
    then can it repeat itself.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    short = length // 4
    hashes = SubstringHashes(data)
    inner = hashes.every(short)
    least = sliding_least(inner, length - short + 1)
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    valid = np.cumsum(crossing)[: len(least)] == 0
    first = valid.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(least)]
    first[heads] = valid[heads]
    starts = np.flatnonzero(first)
    run = np.concatenate(([0], np.cumsum(valid)))
    count = run[np.append(starts[1:], len(least))] - run[starts] if len(starts) else np.zeros(0, np.int64)
    ends = starts + count + length - 1
    # Where the least strings stand: a bitmap sifts the places, then each run counts its own.
    values, which = np.unique(least[starts], return_inverse=True)
    sieve = np.zeros(1 << 22, bool)
    sieve[(values & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
    places = np.flatnonzero(sieve[(inner & np.uint64((1 << 22) - 1)).astype(np.int64)])
    at = np.minimum(np.searchsorted(values, inner[places]), max(0, len(values) - 1))
    same = values[at] == inner[places] if len(values) else np.zeros(len(places), bool)
    spots = np.sort(at[same] << 32 | places[same])
    inside = np.searchsorted(spots, which << 32 | (ends - short + 1)) - np.searchsorted(spots, which << 32 | starts)
    return starts, count, least[starts], hashes.of(starts, ends), inside > 1


def repeated_starts(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``valid`` starts begin a string of ``length`` bytes that another valid start begins too."""
    order = suffix_array(data)
    order = order[valid[order]]
    if not len(order):
        return np.zeros(len(data), bool)
    # Equal beginnings are neighbours; two of them share at least ``length`` bytes if their hashes agree.
    beginnings = SubstringHashes(data).of(order, order + length)
    same = beginnings[1:] == beginnings[:-1]
    out = np.zeros(len(data), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def words_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end; spaces and U+0009 to U+000D part them."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def code_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each word as ``CODE`` bytes of its hash, and nothing between words."""
    begin, end = words_in(data, offsets)
    hashes = SubstringHashes(data).of(begin, end)
    codes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE]
    return np.ascontiguousarray(codes).reshape(-1), np.searchsorted(begin, offsets) * CODE


def read_texts(batch: pa.RecordBatch, coded: bool) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batch with the bytes of their texts or coded texts, and the offsets where each begins."""
    # Coding needs memory of its own, so it gets smaller pieces.
    for part in pieces_of(batch, "text", SLICE // 2 if coded else SLICE):
        data, offsets = string_bytes(texts_of(part.column("text")))
        yield part, *(code_words(data, offsets) if coded else (data, offsets))


def word_places(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte stretches, from their text's begin, of places in coded texts; the spaces behind the words belong to them."""
    begin, _ = words_in(data, offsets)
    before = np.searchsorted(begin, offsets)[owner]
    begin = np.append(begin, len(data))
    # Only words whose whole code is repeated go.
    start = begin[before - (-first // CODE)]
    stop = np.minimum(begin[before + last // CODE], offsets[owner + 1])
    return start - offsets[owner], stop - offsets[owner]


def find_runs(rows: DataFrame, length: int, coded: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in read_texts(batch, coded):
                starts, count, least, content, loops = runs_of(data, offsets, length)
                owner = np.searchsorted(offsets, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row").take(pa.array(owner)), pa.array((starts - offsets[owner]).astype(np.int32)),
                        pa.array(count.astype(np.int32)), pa.array(least.view(np.int64)),
                        pa.array(content.view(np.int64)), pa.array(loops),
                    ],
                    names=["row", "start", "starts", "least", "content", "loops"],
                )

    return rows.mapInArrow(run, RUN)


def cut_runs(rows: DataFrame, length: int, coded: bool) -> DataFrame:
    """The text of each run that a row's list ``runs`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in read_texts(batch, coded):
                lists = part.column("runs")
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                fields = dict(zip(("start", "starts", "least", "content", "known"), lists.flatten().flatten()))
                begin = offsets[owner] + fields["start"].to_numpy()
                size = fields["starts"].to_numpy().astype(np.int64) + length - 1
                cuts = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
                cut = pa.BinaryArray.from_buffers(
                    pa.binary(), len(size), [None, pa.py_buffer(cuts), pa.py_buffer(data[ragged(begin, size)])]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(owner)), *fields.values(), cut], names=["row", *fields, "cut"]
                )

    return rows.mapInArrow(run, "row long, start int, starts int, least long, content long, known boolean, cut binary")


def match_runs(cut: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (row, from, to) of runs, found among runs with the same least hash."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        content = table["content"].to_numpy()
        # A row that is stored twice brings its runs twice.
        fresh = np.concatenate(([True], content[1:] != content[:-1]))
        table = table.filter(pa.array(fresh)).combine_chunks()
        data, offsets = string_bytes(table["cut"].chunk(0))
        starts = table["starts"].to_numpy().astype(np.int64)
        valid = np.zeros(len(data), bool)
        valid[ragged(offsets[:-1], starts)] = True
        hit = repeated_starts(data, valid, length)
        hit &= ~np.repeat(table["known"].to_numpy(), np.diff(offsets))
        edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = np.searchsorted(offsets, first, side="right") - 1
        base = table["start"].to_numpy()[owner] - offsets[owner]
        return pa.RecordBatch.from_arrays(
            [
                table["row"].combine_chunks().take(pa.array(owner)), pa.array((first + base).astype(np.int32)),
                pa.array((last + base + length - 1).astype(np.int32)),
            ],
            names=["row", "from", "to"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in pieces_of(batch, "cut", SLICE // 4):
                held.append(part)
                if sum(p.column("cut").nbytes for p in held) < SLICE:
                    continue
                # Solve all runs but those of the last hash, which may go on in the next batch.
                table = pa.Table.from_batches(held)
                least = table["least"].to_numpy()
                cut_at = int(np.flatnonzero(least == least[-1])[0])
                if cut_at:
                    yield solve(table.slice(0, cut_at))
                    held = table.slice(cut_at).combine_chunks().to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    ordered = cut.repartition("least").sortWithinPartitions("least", "content")
    return ordered.mapInArrow(run, "row long, from int, to int")


def match_starts(cut: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (row, from, to) of runs, found by counting the string behind each start.

    No task needs to hold a group, so this serves groups of any size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, "cut", SLICE // 4):
                data, offsets = string_bytes(part.column("cut"))
                starts = part.column("starts").to_numpy()
                owner = np.repeat(np.arange(len(starts)), starts)
                at = ragged(offsets[:-1], starts.astype(np.int64))
                place = at - offsets[owner] + part.column("start").to_numpy()[owner]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row").take(pa.array(owner)), pa.array(place.astype(np.int32)),
                        part.column("least").take(pa.array(owner)),
                        pa.array(SubstringHashes(data).of(at, at + length).view(np.int64)),
                    ],
                    names=["row", "start", "least", "content"],
                )

    starts = stored(cut.mapInArrow(run, "row long, start int, least long, content long"), "shared-starts")
    twice = starts.groupBy("least", "content").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Starts that follow each other keep their distance to their number in the row.
    number = F.row_number().over(Window.partitionBy("row").orderBy("start"))
    hits = starts.join(twice, ["least", "content"]).select("row", "start", (F.col("start") - number).alias("stretch"))
    return hits.groupBy("row", "stretch").agg(
        F.min("start").alias("from"), (F.max("start") + length).alias("to")
    ).drop("stretch")


def drop_spans(docs: DataFrame, spans: DataFrame, into: str) -> DataFrame:
    """Cuts the stretches of ``spans`` (row, spans) out of the texts and adds what is left as ``into``.

    A stretch (from, to, coded) counts bytes of the text, or of the coded text if ``coded``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            whole = pa.RecordBatch.from_arrays(
                [doc, batch.column("spans"), doc.field("text")], names=["doc", "spans", "text"]
            )
            for part in pieces_of(whole, "text", SLICE):
                data, offsets = string_bytes(texts_of(part.column("text")))
                lists = part.column("spans")
                count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                begin = np.repeat(offsets[:-1], count)
                edge = np.zeros(len(data) + 1, np.int64)
                fields = lists.flatten()
                start, stop = (fields.field(k).to_numpy().astype(np.int64) for k in ("from", "to"))
                coded = fields.field("coded").to_numpy(zero_copy_only=False)
                if coded.any():
                    owner = np.repeat(np.arange(len(lists)), count)[coded]
                    start[coded], stop[coded] = word_places(data, offsets, owner, start[coded], stop[coded])
                np.add.at(edge, begin + start, 1)
                np.add.at(edge, begin + stop, -1)
                gone = np.cumsum(edge)[:-1] > 0
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                heads = offsets[:-1][offsets[:-1] < len(data)]
                first[heads] = gone[heads]
                size, removed = np.diff(offsets), sums_of(gone, offsets)
                cuts = np.concatenate(([0], np.cumsum(size - removed))).astype(np.int32)
                kept = pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(cuts), pa.py_buffer(data[~gone])])
                rest = pa.StructArray.from_arrays(
                    [pa.array(size), pa.array(removed), pa.array(sums_of(first, offsets)), kept],
                    names=["n_bytes", "n_removed", "n_spans", "kept"],
                )
                yield pa.RecordBatch.from_arrays([part.column("doc"), rest], names=["doc", "rest"])

    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    joined = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).join(spans, "row", "left")
    joined = joined.select("doc", "spans")
    schema = StructType([joined.schema["doc"], StructField("rest", StructType.fromDDL(REST))])
    return joined.mapInArrow(run, schema).select("doc.*", F.col("rest").alias(into))


def repeated_spans(rows: DataFrame, length: int, group_bytes: int = SLICE, coded: bool = False) -> DataFrame:
    """Stretches (row, from, to, coded) of the texts in ``rows`` (row, text) that strings of ``length`` bytes repeat.

    With ``coded``, all bytes are those of the coded texts.

    Runs that share a least hash are compared in one task if they have at most ``group_bytes`` together.
    """
    runs = stored(find_runs(rows, length, coded), "text-runs")

    contents = runs.groupBy("least", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "starts")).alias("at"), F.max("loops").alias("loops")
    )
    groups = contents.groupBy("least").agg(
        (F.count(F.lit(1)) > 1).alias("mixed"), F.min("n").alias("fewest"), F.max("n").alias("most"), F.max("loops").alias("_l"),
        F.sum(F.col("at.starts") + length - 1).alias("bytes"),
    )
    groups = groups.where("mixed or most > 1 or _l").drop("_l", "most")
    contents = stored(contents.join(groups, "least"), "shared-runs")
    whole = runs.join(contents.where("n > 1").select("least", "content"), ["least", "content"]).select(
        "row", F.col("start").alias("from"), (F.col("start") + F.col("starts") + length - 1).alias("to")
    )

    def texts_of_runs(unsure: DataFrame) -> DataFrame:
        named = F.struct("at.start", "at.starts", "least", "content", (F.col("n") > 1).alias("known"))
        lists = unsure.groupBy(F.col("at.row").alias("row")).agg(F.collect_list(named).alias("runs"))
        return cut_runs(rows.join(lists, "row"), length, coded)

    unsure = contents.where("fewest = 1 and (mixed or loops)")
    large = unsure.where(F.col("bytes") > group_bytes)
    spans = whole.unionByName(match_runs(texts_of_runs(unsure.where(F.col("bytes") <= group_bytes)), length))
    if not large.isEmpty():
        spans = spans.unionByName(match_starts(texts_of_runs(large), length))
    return spans.withColumn("coded", F.lit(coded))


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, into: str = "rest", group_bytes: int = SLICE, words: int | None = None
) -> DataFrame:
    """Adds the struct ``into``: n_bytes, n_removed, n_spans (long) and kept (binary, the bytes that stay).

    Texts are read as UTF-8 bytes, a null one as empty.  All copies of a
    repeated string go, the first one too; overlaps count, and every string is
    judged on the input.  With ``words``, runs of that many words that occur
    elsewhere go too, however short they are.  Rows are told apart by doc_id and text, so rows that
    are stored twice repeat each other and get the same result.  A column
    already called ``into`` is replaced; all others stay.
    """
    docs = docs.drop(into)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    spans = repeated_spans(rows, length, group_bytes)
    if words:
        spans = spans.unionByName(repeated_spans(rows, words * CODE, group_bytes, coded=True))
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("from", "to", "coded")).alias("spans"))
    return drop_spans(docs, spans, into)
