"""Language identification with one Bloom filter for all languages.

The filter's slots hold a bit for each language instead of a single bit, in as
many mask words as the languages need.  An
n-gram's slots are read and combined with AND, which gives the set of all
languages that contain it in one lookup.  A text's n-grams are counted for each
language, the expected share of false positives is taken off, and the largest
count decides.

N-grams are runs of four bytes of the lower-case text in which every run of
other characters than letters reads as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import pieces_of, string_bytes, sums_of, texts_of

GRAM = 4
SLOT_BITS = 22
HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
MASK_BITS = 64
UNKNOWN = "und"


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of all texts in a row as integers, and the offsets where each text's begin."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")
    plain = pc.binary_join_element_wise(" ", pc.ascii_trim_whitespace(plain), "  ", "")
    data, offsets = string_bytes(plain)
    codes = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        codes |= data[k : k + len(codes)].astype(np.uint32) << np.uint32(8 * k)
    # A text's last bytes begin no n-gram of its own.
    keep = np.ones(len(codes), bool)
    for k in range(1, GRAM):
        ends = offsets[1:] - k
        keep[ends[(ends >= 0) & (ends < len(keep))]] = False
    run = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep], run[np.minimum(offsets, len(codes))]


def slots(codes: np.ndarray) -> list[np.ndarray]:
    return [((codes * h) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in HASHES]


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the corrected share of n-grams that the language contains."""
        codes, offsets = grams(texts)
        total, at = np.maximum(np.diff(offsets), 1), slots(codes.astype(np.uint64))
        one, hits = self.masks.dtype.type(1), []
        for word, masks in enumerate(self.masks):
            found = masks[at[0]]
            for slot in at[1:]:
                found &= masks[slot]
            for k in range(min(MASK_BITS, len(self.languages) - word * MASK_BITS)):
                hits.append(sums_of((found >> found.dtype.type(k)) & one, offsets))
        share = np.stack(hits, axis=1) / total[:, None] if hits else np.zeros((len(texts), 0))
        return np.clip((share - self.false_positives) / (1 - self.false_positives), 0, 1)


def fit_language_filter(labelled: DataFrame, rows: int = 40_000, least_share: float = 0.2) -> LanguageFilter:
    """Learns which n-grams each language contains from the columns text and lang.

    About ``rows`` labelled texts are used, shared evenly between the languages
    and spread over the table by a hash of the text; a language with fewer gives
    all it has, so rare ones are learned too.  A language contains an n-gram if
    it uses it at least ``least_share`` times as often as the language that
    uses it most; this leaves out n-grams that are only quoted.  Null labels
    and texts are skipped.  The driver gets the filter's n-grams: at most as
    many as ``rows`` texts hold, and few in practice, as texts share them.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    # One row for each language.
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = [F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows / len(sizes) / n))]
    share = F.try_element_at(F.create_map(*shares), F.col("lang")) if shares else F.lit(1.0)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share * float(1 << 40))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, "text", 4_000_000):
                for lang in part.column("lang").unique():
                    own = part.filter(pc.equal(part.column("lang"), lang))
                    codes, counts = np.unique(grams(texts_of(own.column("text")))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
                        names=["lang", "gram", "n"],
                    )

    counts = sample.mapInArrow(run, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counts = counts.where("n > 1").toPandas()
    languages = sorted(counts["lang"].unique())
    counts["rate"] = counts["n"] / counts.groupby("lang")["n"].transform("sum")
    counts = counts[counts["rate"] >= least_share * counts.groupby("gram")["rate"].transform("max")]
    width = np.uint8 if len(languages) <= 8 else np.uint64
    masks = np.zeros((-(-len(languages) // MASK_BITS), 1 << SLOT_BITS), width)
    wrong = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        own, bit = masks[k // MASK_BITS], width(1 << k % MASK_BITS)
        for slot in slots(counts.loc[counts["lang"] == lang, "gram"].to_numpy(np.uint64)):
            own[slot] |= bit
        wrong[k] = (np.count_nonzero(own & bit) / own.size) ** len(HASHES)
    return LanguageFilter(languages, masks, wrong)


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred string, score double from 0 to 1).

    The score is the corrected share of the text's n-grams that the language
    contains.  Ties go to the first language by name.  A null text, one without
    a letter, or a filter without languages gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for part in pieces_of(batch, "text", 4_000_000):
                texts = texts_of(part.column("text"))
                letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                scores = known.scores(texts)
                best = scores.argmax(axis=1) if known.languages else np.zeros(len(texts), np.int64)
                score = scores[np.arange(len(texts)), best] if known.languages else np.zeros(len(texts))
                best = np.where(letters, best, len(known.languages))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.where(letters, score, 0.0))],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
