"""Sequence packing, conversation tries and spelling variants against plain Python.

All texts, words and conversations here are made up for the tests.
"""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from txclock.llm.prefix_trie import conversation_trie, end_digests
from txclock.llm.sequence_packing import TokenIds, hilbert_keys, pack_documents
from txclock.llm.sorted_parts import running, sorted_parts
from txclock.llm.spelling_variants import group_spellings, letter_signature, text_words

TEXTS = [None, "", " ", "one", "one", "two  spaces \n and a line\n", "é" * 3000, "x" * 9000 + " y", "a <|endoftext|> b", "\n" * 9000 + " it's 漢字 12"]


@pytest.fixture(scope="module")
def tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return TokenIds(file.read())


def _grown(seed: int, words: str, n: int) -> str:
    return " ".join(random.Random(seed).choices(words.split(), k=n))


def test_remembered_words_give_the_tokenizers_ids(tokens):
    texts = [t or "" for t in TEXTS]
    for _ in range(2):
        ids = [np.frombuffer(x, tokens.type).tolist() for x in tokens.of(texts)]
        assert ids == [tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_the_curve_visits_every_cell_once_in_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_hold_every_token_once(spark, tokens):
    rows = [(k, t, k) for k, t in enumerate(TEXTS)] + [(3, "one", 3), (None, "no id", 0)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset long").repartition(5), length=64).collect()
    sequences = defaultdict(dict)
    for p in pieces:
        sequences[p["sequence_id"]].update(enumerate(np.frombuffer(p["ids"], "<u4").tolist(), p["offset"]))
        assert p["length"] * 4 == len(p["ids"]) > 0
    assert sorted(sequences) == list(range(len(sequences))) and sum(map(len, sequences.values())) == sum(p["length"] for p in pieces)
    assert all(sorted(s) == list(range(64)) for k, s in sequences.items() if k < max(sequences))
    for doc, text, _ in rows[:len(TEXTS)]:
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: (p["sequence_id"], p["offset"]))
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        expected = [*tokens.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids == expected * (2 if doc == 3 else 1)  # the repeated row is packed twice
        assert all(p["doc_tokens"] == len(expected) for p in own)


def test_sequences_hold_documents_of_one_kind(spark):
    kinds = ["river stone water boat fish lake", "tax law court judge rule act", "cell gene protein virus blood drug"]
    docs = spark.createDataFrame([(k, _grown(k, kinds[k % 3], 40)) for k in range(300)], "doc_id long, text string")
    mixed = pack_documents(docs, length=256).groupBy("sequence_id").agg(F.count_distinct(F.col("doc_id") % 3).alias("kinds"))
    assert mixed.where("kinds = 1").count() >= 0.5 * mixed.count()  # in any other order, nearly all would hold all kinds


def test_running_totals_carry_over_parts(spark):
    rows = [(k % 7 and 1, k * 37 % 1000, k) for k in range(1000)]
    frame = spark.createDataFrame(rows, "g int, at int, v long").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = sorted_parts(frame, F.col("g"), F.col("at"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts.select("part").distinct().count() > 4
    for total, start in (("sum", int.__add__), ("bit_xor", int.__xor__)):
        got = {(r["g"], r["at"]): r["total"] for r in running(parts, ["g"], [F.col("at")], {"total": F.col("v")}, total).collect()}
        for g in (0, 1):
            own = sorted((at, v) for h, at, v in rows if h == g)
            assert [got[g, at] for at, _ in own] == list(itertools.accumulate((v for _, v in own), start))


def _trie(conversations: dict[int, list[tuple[str, str]]]):
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
        ends[tuple(conversations[c])].append(c)
    children, leaves, saved = Counter(x[:-1] for x in members if x), Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {(x[0], len(k), members[k[:-1]][0] if k else None, len(x), children[k], leaves[k], saved[k]) for k, x in members.items()}, ends


@pytest.mark.parametrize("height", [2, 3, 32])
def test_tries_equal_plain_python_whatever_the_bands(spark, height):
    rng = random.Random(height)
    conversations = {}
    for c in range(60):
        base = conversations[rng.randrange(c)] if c else []
        conversations[c] = base[:rng.randrange(len(base) + 1)] + [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(12))]
    conversations[60] = conversations[61] = []
    rows = [(c, None if k == 0 else k, role, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no id", "x")], "conv_id long, turn int, role string, text string, node string")
    nodes, found = conversation_trie(turns.repartition(6), spark.createDataFrame([(c,) for c in conversations], "conv_id long"), height)
    expected, ends = _trie(conversations)
    assert {tuple(r) for r in nodes.drop("node").collect()} == expected and nodes.count() == len(expected)
    sizes = found.groupBy("node").count().join(end_digests(found), "node").select("count", "ends_sha256").collect()
    assert Counter(r["count"] for r in sizes) == Counter(map(len, ends.values())) and len({r["ends_sha256"] for r in sizes}) == len(ends)


def test_spellings_equal_plain_python(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(500)]
    counts = {w: rng.choice([1, 2, 3, 30, 400]) for w in words}
    counts |= {"tiedwordx": 50, "tiedwordy": 50, "tiedword": 5, "riverbanks": 2000, "riverbank": 200, "rivrbank": 20, "ivrbank": 2}
    n = {w: c for w, c in counts.items() if c >= 2 and len(w) >= 7}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found = {w: [x for x in n if near(w, x)] for w in n}
    form = {w: min(found[w], key=lambda x: (-n[x], x)) for w in n if found[w]}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    rows = spark.createDataFrame([(w, c, "x") for w, c in counts.items()] + [(None, 9, "x")], "word string, c int, form string")
    got = group_spellings(rows.select("word", "form", F.explode(F.expr("sequence(1, c)")).alias("near"))).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(found[w]), n.get(form.get(w))) for w in n} and len(got) == len(n)
    assert root("ivrbank") == root("riverbank") == "riverbanks" and form["tiedword"] == "tiedwordx"


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Grün-BLAU É_x9y"), (2, None), (3, "1 2")], "doc_id long, text string")
    assert [tuple(r) for r in text_words(docs).collect()] == [(1, w) for w in ("grün", "blau", "É", "x", "y")]


def test_empty_tables_give_empty_results(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert all(frame.count() == 0 for frame in (pack_documents(texts), group_spellings(text_words(texts)), *conversation_trie(turns)))


def test_one_edit_changes_two_signature_bits_at_most():
    rng = random.Random(5)
    for _ in range(2000):
        word = "".join(rng.choices("abcdeéèÿ", k=rng.randint(7, 14)))
        at, letter = rng.randrange(len(word)), rng.choice("abcxyzü")
        for edited in (word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]):
            assert ((letter_signature(word) ^ letter_signature(edited)) % 2**64).bit_count() <= 2
