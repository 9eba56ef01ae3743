"""Group spelling variants: words that are one edit apart, led by the most frequent form.

Words are looked up through an index of variable-length grams. A gram grows
until it is rare among all words, so no list of the index gets long. One edit
can only spoil the grams that cover its place. For each word this bounds how
many of a few chosen grams an edit affects; the rarest choice of which one must
survive is looked up, and the words found are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored

SHORTEST_GRAM, LONGEST_GRAM = 2, 6
START, END = "\x02", "\x03"
DICTIONARY_GRAMS = 500_000
RARE = 30


def text_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): each run of letters A-Z, a-z or U+00C0 to U+00FF in a text, with A-Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """How many places in distinct words hold a gram, for grams that are not rare.

    A gram is rare below 30 places, or below a share of all places that leaves
    at most 500,000 grams; this bounds what every task has to hold.
    """
    padded = F.concat(F.lit(START), "word", F.lit(END))
    size = F.length(padded)
    grams = words.select(padded.alias("p"), size.alias("size")).select("p", "size", F.explode(
        F.expr(f"sequence({SHORTEST_GRAM}, {LONGEST_GRAM - 1})")).alias("q")).where("size >= q").select(
        F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - F.col("q") + 1),
                              lambda at: F.substring("p", at, F.col("q")))).alias("gram"))
    places = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    least = max(RARE, places * (LONGEST_GRAM - SHORTEST_GRAM) // DICTIONARY_GRAMS)
    return {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).toLocalIterator()}


def variable_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int, bool]]:
    """The word's grams with their places, and whether to look them up.

    A gram starts at every place and grows while it is frequent. For each cut
    through the word, an edit spoils grams on one side of it only; the rarest
    gram before and after the best cut are looked up.
    """
    text = START + word + END
    grams, costs = [], []
    for at in range(len(text) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < min(len(text), at + LONGEST_GRAM) and text[at:end] in frequent:
            end += 1
        grams.append((text[at:end], at))
        costs.append(frequent.get(text[at:end], 0))
    after, best = [(math.inf, -1)] * (len(text) + 1), (math.inf, -1)
    for at in range(len(grams) - 1, -1, -1):
        best = min(best, (costs[at], at))
        after[at] = best
    before, choice = [(math.inf, -1)] * (len(text) + 1), (math.inf, -1, -1)
    for at, (gram, _) in enumerate(grams):
        end = at + len(gram)
        before[end] = min(before[end], (costs[at], at))
    for cut in range(1, len(grams)):
        before[cut] = min(before[cut], before[cut - 1])
        choice = min(choice, (before[cut][0] + after[cut][0], before[cut][1], after[cut][1]))
    return [(gram, at, at in choice[1:]) for gram, at in grams]


def letter_signature(word: str) -> int:
    """64 bits for a word's letters, whatever their order. One edit changes two of them at most.

    A letter's first, second and further occurrences have bits of their own.
    """
    bits, times = 0, {}
    for letter in map(ord, word):
        times[letter] = k = times.get(letter, -1) + 1
        bits |= 1 << ((letter + 29 * k) & 63)
    return bits - (bits >> 63 << 64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n) of words that one insertion, deletion or replacement turns into each other.

    `words` has distinct words of at least six characters, and n. Each pair
    comes in both directions.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [[dict(zip(("gram", "at", "chosen"), g, strict=True)) for g in variable_grams(w, frequent.value)]
                     for w in batch.column("word").to_pylist()]
            kind = pa.list_(pa.struct([("gram", pa.string()), ("at", pa.int32()), ("chosen", pa.bool_())]))
            letters = pa.array(map(letter_signature, batch.column("word").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), letters, pa.array(grams, kind)], ["word", "n", "letters", "grams"])

    index = stored(words.select("word", "n").mapInArrow(
        decompose, "word string, n long, letters long, grams array<struct<gram: string, at: int, chosen: boolean>>"))

    def key(at: Column, size: Column) -> Column:
        return F.xxhash64("g.gram", at, size).alias("key")

    listed = index.select("word", "n", "letters", F.explode("grams").alias("g")).select(
        key(F.col("g.at"), F.length("word")), F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("letters").alias("near_letters"))
    # the other word is as long, or longer by one character before or after the gram
    shifts = F.array(*(F.struct(F.lit(a).alias("at"), F.lit(b).alias("size")) for a, b in ((0, 0), (0, 1), (1, 1))))
    sought = index.select("word", "n", "letters", F.explode(F.filter("grams", lambda g: g["chosen"])).alias("g")).select(
        "word", "n", "letters", "g", F.explode(shifts).alias("s")).select(
        key(F.col("g.at") + F.col("s.at"), F.length("word") + F.col("s.size")), "word", "n", "letters")
    # most words found differ in many letters, which is cheap to see
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    one_edit = (F.levenshtein("word", "near", 1) == 1) & ((F.length("word") < F.length("near")) | (F.col("word") < F.col("near")))
    pairs = stored(sought.join(listed, "key").where(alike & one_edit).select("word", "n", "near", "near_n").distinct())
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def group_spellings(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Lead rare spellings to frequent ones.

    `occurrences` has a row per occurrence of a `word`; other columns are
    ignored, null words left out. Words with fewer than `min_length` characters
    (six at least) or `min_count` occurrences are left out. A word's form is the most frequent word one
    edit away (of equals, the first in code-point order), if that occurs at
    least `ratio` times as often. Returns word, form, root (where following
    forms ends, the word itself without a form), n, n_near (how many words are
    one edit away) and form_n. No words give an empty table.
    """
    if min_length < LONGEST_GRAM or ratio < 2:
        raise ValueError(f"min_length must be at least {LONGEST_GRAM} and ratio at least 2")
    long_enough = occurrences.where(F.length("word") >= min_length)
    words = stored(long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best"))
    found = stored(found.select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")))

    # each form is `ratio` times as frequent, which bounds the steps to a root; every join doubles the steps taken
    steps = math.log(max(words.agg(F.max("n")).first()[0] or 1, 1), ratio)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
