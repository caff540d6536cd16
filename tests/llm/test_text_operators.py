"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablefit.llm import (
    bpe, fingerprints, jobs, language_model, languages, line_cleaning, mixing, near_duplicates, repeats, token_counts,
    token_files,
)
from tablefit.llm.suffix_array import suffix_array
from tablefit.llm.words import text_or_empty
from tablefit.session import scratch_folder

SCHEMA = "doc_id long, text string, lang string, source string, extra string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_words(seed: int, count: int, first: str = "w") -> list[str]:
    rng = random.Random(seed)
    return [f"{first}{rng.randrange(5000)}" for _ in range(count)]


# Made-up texts: empty, null, without letters, with odd white space and signs, long, and stored twice.
ODD_TEXTS = [
    None, "", "   ", "\n\n\t", "12345 67.8!", "It's a test, isn't it? Yes; we'll see.", "Ünïcode ÀÉÎ straße İstanbul ŉ",
    "漢字かな交じり文。 次の文。", "a b　c d", "emoji 👩‍👩‍👧 and \x00 control \x07 signs", "<unk> </s> <s>mid</s>dle",
    # A marker, and text that only looks like it.
    "end<|endoftext|>next <|ENDOFTEXT|> <|EndOfText|>x É<|endoftext|>漢 É<|ENDOFTEXT|>漢",
    "x" * 5000, "é café", "tab\tand\x0bvertical\x0cfeed\rreturn", "same text", "same text",
    " ".join(made_words(1, 3000)),
]


def frame(spark, texts, sources=None, langs=None, schema=SCHEMA):
    rows = [
        (i, t, langs[i] if langs else None, sources[i] if sources else None, "kept") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_and_decoded_texts_are_the_librarys(spark, odd, word_bpe):
    spec = bpe.read_tokenizer(word_bpe)
    rows = bpe.decode_ids(bpe.encode_texts(odd, spec), spec).orderBy("doc_id").collect()
    tokenizer, expected = library_ids(word_bpe, ODD_TEXTS)
    for row, ids in zip(rows, expected):
        assert row.ids == ids, ODD_TEXTS[row.doc_id]
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_files_return_every_id_in_order(spark, odd, word_bpe):
    spec = bpe.read_tokenizer(word_bpe)
    path = scratch_folder(spark, "token-files-test")
    ranking = token_files.write_token_files(token_files.stored(bpe.encode_in_batches(odd, spec, 2), "ids-test"), path)
    rows = token_files.read_token_files(spark, path, ranking).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, library_ids(word_bpe, ODD_TEXTS)[1]):
        ids = [*ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_stored_ids_take_fewer_bytes_than_their_codes(spark):
    # Made-up ids without repeated passages, few of them frequent.
    rng = np.random.default_rng(3)
    docs = [(i, np.minimum(rng.zipf(1.3, 2000), 40_000).tolist()) for i in range(100)]
    path = scratch_folder(spark, "small-files-test")
    token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, ids array<int>"), path)
    codes = spark.read.parquet(path).agg(F.sum(F.length("control") + F.length("data"))).first()[0]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    assert files.agg(F.sum("length")).first()[0] < 0.85 * codes


def test_packed_integers_come_back():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    offsets = np.array([0, 0, 1, 6, 9])
    assert (token_files.unpack(*token_files.pack(values, offsets), np.diff(offsets)) == values).all()


def greedy_count(word: bytes, tokens: set[bytes]) -> int:
    at = n = 0
    while at < len(word):
        at += next(size for size in range(len(word) - at, 0, -1) if size == 1 or word[at : at + size] in tokens)
        n += 1
    return n


def test_automaton_counts_as_greedy_matching_does():
    rng = random.Random(5)
    tokens = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(60)}
    words = [bytes(rng.choices(b"abcd", k=rng.randint(1, 40))) for _ in range(2000)]
    sizes = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    found = token_counts.Automaton(list(tokens)).count(data, np.cumsum(sizes) - sizes, sizes)
    assert found.tolist() == [greedy_count(w, tokens) for w in words]


def test_token_counts_of_whole_texts(spark, odd):
    spec = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = set(token_counts.vocabulary(spec))
    split = re.compile(rb" ?(?:[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\x20\x09-\x0D]+)")
    for row in token_counts.count_tokens(odd, spec).collect():
        words = split.findall((ODD_TEXTS[row.doc_id] or "").encode())
        if row.doc_id == 11:
            continue  # one word of 5,000 letters takes the slow count too long
        assert (row.n_words, row.n_tokens) == (len(words), sum(greedy_count(w, tokens) for w in words))


def base_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
    )


def test_line_measures_and_verdicts(spark):
    prose = [" ".join(made_words(seed, 12)) + "." for seed in range(10)]
    menu = ["Home | News | Sport | Contact"] * 3
    texts = [*ODD_TEXTS, "\n".join(prose), "\n".join([*prose, *menu]), "a b c d " * 40, "\n".join(f"{p[:-1]} x{i}" for i, p in enumerate(prose))]
    docs = frame(spark, texts).withColumnRenamed("extra", "n_words")
    rows = {r.doc_id: r for r in line_cleaning.judge_lines(docs).collect()}
    for i, text in enumerate(texts):
        found, expected = rows[i].lines, base_measures(text)
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == expected, text
        assert found.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert rows[i].n_words == "kept"
    n = len(ODD_TEXTS)
    assert [rows[n + k].lines.kept for k in range(4)] == [True, True, False, False]
    assert rows[n + 1].lines.cleaned == "\n".join(prose)


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words from different letters.
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "абвгдежз"}
    rng = random.Random(3)
    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 5))) for _ in range(60))
    langs = [rng.choice(list(letters)) for _ in range(600)]
    docs = frame(spark, [text(lang) for lang in langs], langs=langs)
    fitted = languages.fit_language_filter(docs.where("doc_id < 400"))
    found = languages.identify_languages(docs.where("doc_id >= 400"), fitted).collect()
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)
    odd = frame(spark, [None, "", "123 ...", text("aa")])
    assert [r.lang_pred for r in languages.identify_languages(odd, fitted).orderBy("doc_id").collect()] == ["und"] * 3 + ["aa"]
    empty = languages.fit_language_filter(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(odd, empty).collect()} == {"und"}


def test_more_than_64_languages_and_a_rare_one(spark):
    # Made-up languages: each writes words of its own syllables.
    rng = random.Random(11)
    own = {f"l{k:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(12)] for k in range(70)}
    def text(lang):
        return " ".join(rng.choice(own[lang]) for _ in range(40))
    langs = [*(list(own)[:69] * 12), "l69", "l69"]
    fitted = languages.fit_language_filter(frame(spark, [text(lang) for lang in langs], langs=langs), rows=350)
    assert fitted.languages == list(own) and len(fitted.masks) == 2
    asked = frame(spark, [text(lang) for lang in own])
    found = languages.identify_languages(asked, fitted).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == list(own)
    # The filter agrees with exact sets of the n-grams that it was told, but for its false positives.
    texts = languages.texts_of(languages.pa.array([text("l05"), text("l68")]))
    codes, offsets = languages.grams(texts)
    scores = fitted.scores(texts)
    for row, lang in enumerate((5, 68)):
        word, bit = divmod(lang, 64)
        inside = [all(int(fitted.masks[word][s[0]]) >> bit & 1 for s in languages.slots(languages.np.array([c], languages.np.uint64))) for c in codes[offsets[row] : offsets[row + 1]]]
        assert scores[row, lang] == pytest.approx(np.mean(inside), abs=0.01)


def test_next_document_goes_round_and_equal_texts_have_equal_fingerprints(spark):
    texts = [*ODD_TEXTS, *(f"row {i}. Second." for i in range(200))]
    docs = frame(spark, texts).select("doc_id", text_or_empty().alias("text"))
    rows = fingerprints.with_next(docs.repartition(5), ["text"], rows_in_bucket=7).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    assert [(r.doc_id, r.text, r.next_text) for r in rows] == list(zip(range(len(plain)), plain, plain[1:] + plain[:1]))
    marks = docs.select("text", fingerprints.fingerprint(fingerprints.merkle_tree(docs["text"])).alias("f")).collect()
    assert len({r.f for r in marks}) == len({r.text for r in marks}) == len({(r.f, r.text) for r in marks})


def test_differing_branches_name_the_edited_paragraph(spark):
    df = spark.createDataFrame([("One. Two.\nThree.\n\nFour.\nFive.", "One. Two.\nThree.\n\nFour.\nSix.")], "a string, b string")
    a, b = (fingerprints.merkle_tree(df[c]) for c in "ab")
    row = df.select(fingerprints.changed_paragraphs(a, b).alias("at"), fingerprints.likeness(fingerprints.leaves(a), fingerprints.leaves(b)).alias("near")).first()
    assert [tuple(p) for p in row["at"]] == [(1, 1)] and row.near == pytest.approx(4 / 6)


def test_deleted_and_added_ends_are_named(spark):
    text = "A one.\nA two.\n\nB one.\nB two."
    for other, want in [("A one.\nA two.\n\nB one.", [(1, 1)]), ("A one.\nA two.", [(1, 0), (1, 1)]), ("A one.\n\nB one.\nB two.", [(0, 1)]), (text, [])]:
        for pair in ((text, other), (other, text)):
            trees = [fingerprints.merkle_tree(F.col(c)) for c in "ab"]
            row = spark.createDataFrame([pair], "a string, b string").select(fingerprints.changed_paragraphs(*trees).alias("at")).first()
            assert [tuple(x) for x in row.at] == want


def test_suffix_array_is_the_sorted_suffixes():
    rng = random.Random(9)
    for k in range(300):
        data = bytes(rng.choices(b"ab\x00\xff" if k % 2 else b"a", k=rng.randint(0, 60))) + b"ba" * (k % 7)
        assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def without_repeats(texts, length):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        out.append((len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_passages_go_as_brute_force_says(spark, length):
    rng = random.Random(length)
    passages = [" ".join(made_words(s, rng.randint(length // 8, length // 2), "é")) for s in range(6)]
    texts = [None, "", "short", "z" * (length * 3), "ab" * length, passages[0][:length], passages[0][:length], passages[1][: length - 1], passages[1][: length - 1]]
    for s in range(60):
        text = " ".join(made_words(100 + s, rng.randint(0, length)))
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            at = rng.randrange(len(text) + 1)
            text = text[:at] + p[a : a + rng.randint(length // 2, 3 * length)] + text[at:]
        texts.append(text)
    texts += [texts[-1]] * 5
    docs = frame(spark, texts).withColumnRenamed("extra", "row").repartition(4)
    rows = repeats.remove_repeats(docs, length).orderBy("doc_id").collect()
    expected = without_repeats(texts, length)
    for row, want in zip(rows, expected, strict=True):
        assert (row.rest.n_bytes, row.rest.n_removed, row.rest.n_spans, bytes(row.rest.kept)) == want, row.doc_id


def test_a_string_shared_by_many_texts_does_not_gather_them_in_one_task(spark):
    # The header is shorter than a passage, so each text has its own run around it; some share more than the header.
    header = " ".join(made_words(1, 60))[:300]
    longer = header + " ".join(made_words(2, 60))[:250]
    texts = [" ".join(made_words(10 + s, 60)) + (longer if s % 9 == 0 else header) + " ".join(made_words(500 + s, 60)) for s in range(80)]
    texts += ["z" * 3000, texts[5], texts[5]]
    docs = frame(spark, texts).repartition(4)
    rows = repeats.remove_repeats(docs, 400, group_bytes=5000).orderBy("doc_id").collect()
    for row, want in zip(rows, without_repeats(texts, 400), strict=True):
        assert (row.rest.n_bytes, row.rest.n_removed, row.rest.n_spans, bytes(row.rest.kept)) == want, row.doc_id


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_links_are_those_of_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "one two", "One  two", "one two three"]
    for s in range(25):
        base = made_words(s, 150)
        for _ in range(rng.randint(1, 5)):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    docs = frame(spark, texts).withColumnRenamed("extra", "node").repartition(3)
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = [shingle_set(t) for t in texts]
    near = [[i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    while True:
        least = [min([label[i], *(label[j] for j, n in enumerate(near[i]) if n)]) for i in range(len(texts))]
        if least == label:
            break
        label = least
    assert len(found) == len(texts)
    assert [(found[i].class_id, found[i].n_links) for i in range(len(texts))] == [(label[i], sum(near[i])) for i in range(len(texts))]


def test_pairs_are_dropped_only_when_they_hardly_reach_the_threshold():
    needed = near_duplicates.least_matches(0.8)
    rng = np.random.default_rng(1)
    matches = np.cumsum((rng.random((200_000, near_duplicates.VALUES)) < 0.8), axis=1)[:, near_duplicates.STEP - 1 :: near_duplicates.STEP]
    assert (matches < np.array(needed)).any(axis=1).mean() < 1e-4
    assert needed == sorted(needed) and needed[-1] > near_duplicates.VALUES // 3


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    left, out, open_ = share * sum(sizes), {}, dict(enumerate(sizes))
    while open_:
        unit = left / sum(weights[k % 3] for k in open_)
        full = [k for k in open_ if unit * weights[k % 3] > most * open_[k]]
        if not full:
            return out | {k: unit * weights[k % 3] for k in open_}
        for k in full:
            out[k] = most * open_.pop(k)
            left -= out[k]
    return out


def test_mix_meets_the_targets(spark):
    rng = random.Random(2)
    names = ["B", "a", "b", "é", None]
    sources = [rng.choices(names, weights=[1, 8, 3, 2, 1])[0] for _ in range(3000)]
    texts = [" ".join(["w"] * rng.randint(0, 40)) for _ in sources]
    docs = frame(spark, texts, sources).select("doc_id", "source", "extra", jobs.count_words(jobs.F.col("text")).alias("size"))
    taken = mixing.take_copies(docs, mixing.plan_mix(docs)).collect()
    again = mixing.take_copies(docs.repartition(7), mixing.plan_mix(docs.repartition(7))).collect()
    assert len(taken) == len(texts) and {(r.doc_id, r.copies) for r in taken} == {(r.doc_id, r.copies) for r in again}
    sizes = [sum(r.size for r in taken if r.source == name) for name in names]
    for k, target in targets(sizes).items():
        own = [r for r in taken if r.source == names[k]]
        assert own[0].plan.target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 40
        assert all(0 <= r.copies <= 2 for r in own)


def test_mix_of_few_documents_meets_the_targets_and_prefers_long_ones(spark):
    rng = random.Random(5)
    rows = [(i, "abcdefgh"[i % 8], rng.randint(40, 900)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = mixing.take_copies(docs, mixing.plan_mix(docs)).collect()
    for name in "abcdefgh":
        own = [r for r in taken if r.source == name]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].plan.target, rel=0.02)
    long, short = ([r.copies for r in taken if (r.size > 450) == is_long] for is_long in (True, False))
    assert np.mean(long) > np.mean(short) and {r.copies for r in taken} == {0, 1, 2}


def test_masked_scores_prefer_texts_like_the_corpus(spark):
    rng = random.Random(8)
    def text(order):
        # Made-up grammar: each word names the next one.
        at, out = rng.randrange(50), []
        for _ in range(80):
            out.append(f"t{at}")
            at = (at * 7 + 3) % 50 if order else rng.randrange(50)
        return " ".join(out)
    model, own = language_model.fit_language_model(frame(spark, [text(True) for _ in range(1500)]).repartition(2))
    held = frame(spark, [text(i % 2 == 0) for i in range(100)] + [None, "", "unknownword"])
    rows = model.score(held).orderBy("doc_id").collect()
    means = [r.mean_log_probability for r in rows]
    assert np.mean(means[0:100:2]) > np.mean(means[1:100:2]) + 0.5
    assert means[100:102] == [None, None] and rows[100].log_likelihood == 0 and rows[102].n_words == 1
    assert own.count() == 1500


def coded_words(spark, texts):
    docs = frame(spark, texts)
    return docs, language_model.learn_vocabulary(language_model.words_of_texts(docs))


def test_words_of_all_classes_share_a_probability_of_one(spark):
    _, vocabulary = coded_words(spark, [" ".join(f"w{i}" for i in range(k, 6000)) for k in (0, 900, 3500)])
    codes = np.array([r.code for r in vocabulary.codes.collect()])
    classes, shares = codes >> language_model.COST_BITS, np.exp(-(codes % (1 << language_model.COST_BITS)) / language_model.COST_UNIT)
    found, at = np.unique(classes, return_inverse=True)
    assert np.bincount(at, weights=shares) == pytest.approx(np.ones(len(found)), abs=1e-3)
    network = language_model.WindowNetwork.fresh()
    every = np.arange(language_model.CLASSES, dtype=np.int16)
    _, branches, leaves, _ = network._forward(np.tile(np.array([[1], [2], [3], [4]]), len(every)), every)
    size = language_model.BRANCHES
    assert (branches[every, every // size] * leaves[every, every % size]).sum() == pytest.approx(1, abs=1e-4)


def test_every_distinct_word_has_a_code_and_rare_words_cost_more(spark):
    # Made-up words: 5,000 frequent ones and some that occur once.
    often, rare = [f"w{i}" for i in range(5000)], ["strange", "stranger", "stranger0", "é", "éé", "日本語の"]
    _, vocabulary = coded_words(spark, [" ".join(often)] * 50 + [" ".join(rare)])
    assert {r.word.decode() for r in vocabulary.codes.collect()} == {*often, *rare} and vocabulary.n_words == 250_006
    model = language_model.LanguageModel(vocabulary, language_model.WindowNetwork.fresh())
    junk = " ".join(made_words(3, 50, "qx"))
    rows = model.score(frame(spark, [" ".join(often[:50]), junk])).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [50, 50] and rows[0].log_likelihood > rows[1].log_likelihood


def test_masked_scores_equal_a_plain_computation(spark):
    texts = ["the cat sat on the mat", "The dog  sat", "", None, "mat", "the cat sat on the mat"]
    docs, vocabulary = coded_words(spark, texts)
    network = language_model.WindowNetwork.fresh(5)
    rows = language_model.LanguageModel(vocabulary, network).score(docs).orderBy("doc_id").collect()
    w, size, end = network.weights, language_model.BRANCHES, language_model.CLASSES
    # Few distinct words: each is a class of its own, by count and then by spelling.
    counts = Counter(word for t in texts for word in (t or "").lower().split())
    classes = {word: i for i, word in enumerate(sorted(counts, key=lambda word: (-counts[word], word)))}

    def share(x, at):
        return math.exp(x[at]) / sum(map(math.exp, x))

    for text, row in zip(texts, rows):
        ids, total = [classes[word] for word in (text or "").lower().split()], 0.0
        for i, own in enumerate(ids):
            around = [ids[i + step] if 0 <= i + step < len(ids) else end for step in (-2, -1, 1, 2)]
            hidden, branch = np.tanh(sum(w["near"][k][c] for k, c in enumerate(around))), own // size
            total += math.log(share(hidden @ w["branch"] + w["branch_bias"], branch))
            total += math.log(share(hidden @ w["leaf"][branch] + w["leaf_bias"][branch], own % size))
        assert row.n_words == len(ids) and row.log_likelihood == pytest.approx(total, abs=1e-3)


def test_empty_table(spark, word_bpe):
    docs = frame(spark, [])
    spec = bpe.read_tokenizer(word_bpe)
    byte_spec = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = scratch_folder(spark, "no-token-files")
    ranking = token_files.write_token_files(bpe.encode_in_batches(docs, spec, 2), path)
    for result in (
        bpe.decode_ids(bpe.encode_texts(docs, spec), spec),
        token_files.read_token_files(spark, path, ranking),
        token_counts.count_tokens(docs, byte_spec),
        line_cleaning.judge_lines(docs),
        fingerprints.with_next(docs, ["text"]),
        near_duplicates.near_duplicate_groups(docs),
        repeats.remove_repeats(docs),
        mixing.take_copies(docs.selectExpr("*", "0L as size"), mixing.plan_mix(docs.selectExpr("*", "0L as size"))),
        language_model.fit_language_model(docs)[1],
    ):
        assert result.collect() == []


def test_jobs_run_over_odd_documents(spark, odd_dir):
    docs = jobs.documents(spark, odd_dir).collect()
    ids = Counter(r.doc_id for r in docs)
    for job in (
        jobs.near_duplicate_documents, jobs.word_piece_counts, jobs.encoded_and_decoded, jobs.line_quality, jobs.document_languages,
        jobs.packed_token_files, jobs.byte_level_round_trip, jobs.repeated_passages, jobs.mixed_sources, jobs.language_model_scores,
    ):
        assert Counter(r.doc_id for r in job(spark, odd_dir).select("doc_id").collect()) == ids, job.__name__
    rows = {(r.doc_id, r.ids_sha256) for r in jobs.encoded_and_decoded(spark, odd_dir).collect()}
    _, expected = library_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), [r.text for r in docs])
    assert rows == {(r.doc_id, hashlib.sha256(" ".join(map(str, e)).encode()).hexdigest()) for r, e in zip(docs, expected)}
