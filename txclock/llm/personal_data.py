"""Find personal data with fixed expressions and with contexts learned from them.

Expressions find e-mail addresses, IP addresses, cards and phone numbers. These
are seeds: the two words before a seed form a lexical pattern, and other tokens
that look like identifiers may follow the same patterns. Patterns and instances
form a graph. A pattern's confidence is the mean trust in the instances that
follow it; an unknown instance is trusted as much as its best confident pattern.
So identifiers found in one round lead to further patterns in the next. In the
end, tokens behind patterns of high confidence count as personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.text import join_small

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[^\x20\x09-\x0D]+"
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
MARKS = ".,;:!?()[]{}<>\"'"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and _luhn(digits)


class Expression:
    """Leftmost matches of an expression that begins with a run of characters, in linear time.

    A match never starts within a run, as it could then start earlier; only the
    end of the previous match can cut a run in two. So no run is tried from
    each of its characters.
    """

    def __init__(self, pattern: str, run: str):
        self.here, self.ahead = re.compile(pattern), re.compile(f"(?<!{run}){pattern}")

    def finditer(self, text: str) -> Iterator[re.Match]:
        at = 0
        while match := self.here.match(text, at) or self.ahead.search(text, at):
            yield match
            at = match.end()


CHECKS = (
    lambda m: True,
    lambda m: all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")),
    lambda m: _is_card(m[0]),
    lambda m: 9 <= sum(c.isdigit() for c in m[0]) <= 15,
)


def occurrences(docs: DataFrame) -> DataFrame:
    """Per document its seeds and the other identifier-like tokens, each with its pattern.

    Returns (doc_id, seeds, seed_patterns, others), `others` holding structs
    (pattern, token, start, end). A token has five or more digits, or an @.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions = [Expression(EMAIL, "[A-Za-z0-9._%+-]"), Expression(IP, "[0-9]"), re.compile(CARD), re.compile(PHONE)]
        any_word, telling, marks = re.compile(WORD), re.compile("[0-9@]"), ("@", None, None, "+")

        def pattern_before(text: str, start: int) -> str:
            words = text[max(0, start - 80):start].lower().split()[-2:]
            return " ".join(words) if len(words) == 2 else ""

        for batch in batches:
            seeds, patterns, others = [], [], []
            for text in batch.column("text").to_pylist():
                text, own = text or "", []
                for rank, (kind, expression, mark) in enumerate(zip(KINDS, expressions, marks, strict=True)):
                    if mark is None or mark in text:
                        own += [(m.start(), rank, m.end(), kind) for m in expression.finditer(text) if CHECKS[rank](m)]
                own.sort()
                seeds.append([dict(zip(("start", "rank", "end", "kind"), s, strict=True)) for s in own])
                patterns.append([{"pattern": pattern_before(text, s[0]), "token": text[s[0]:s[2]]} for s in own])
                rest, covered = [], iter(own)
                span = next(covered, None)
                for m in any_word.finditer(text):
                    if not telling.search(m[0]):
                        continue
                    while span and span[2] <= m.start():
                        span = next(covered, None)
                    token = m[0].strip(MARKS)
                    if (span and span[0] < m.end()) or not ("@" in token or sum(c.isdigit() for c in token) >= 5):
                        continue
                    start = m.start() + m[0].index(token)
                    rest.append({"pattern": pattern_before(text, m.start()), "token": token,
                                 "start": start, "end": start + len(token)})
                others.append(rest)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(seeds, pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))),
                pa.array(patterns, pa.list_(pa.struct([("pattern", pa.string()), ("token", pa.string())]))),
                pa.array(others, pa.list_(pa.struct([("pattern", pa.string()), ("token", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
            ], ["doc_id", "seeds", "seed_patterns", "others"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id long, seeds array<{SPAN}>, seed_patterns array<struct<pattern:string,token:string>>, "
              "others array<struct<pattern:string,token:string,start:int,end:int>>")


def confident_patterns(found: DataFrame, least: float, support: int, rounds: int) -> DataFrame:
    """Patterns (pattern) that follow known identifiers closely enough to reveal others.

    A confident pattern has at least `support` different trusted instances and
    a mean trust of at least `least`. Seeds are trusted in full; in each round
    unknown instances take the score of their best confident pattern.
    """
    seeds = found.select(F.explode("seed_patterns").alias("s")).select("s.*", F.lit(1.0).alias("known"))
    others = found.select(F.explode("others").alias("s")).select("s.pattern", "s.token", F.lit(0.0).alias("known"))
    graph = stored(seeds.union(others).where("pattern != ''").groupBy("pattern", "token").agg(F.max("known").alias("known")))
    trust = graph.groupBy("token").agg(F.max("known").alias("trust"))
    for _ in range(rounds):
        scores = stored(graph.join(trust, "token").groupBy("pattern").agg(
            F.avg("trust").alias("score"), F.count_if(F.col("trust") >= least).alias("trusted")).where(
            (F.col("score") >= least) & (F.col("trusted") >= support)).select("pattern", "score"))
        trust = graph.join(scores, "pattern", "left").groupBy("token").agg(
            F.greatest(F.max("known"), F.coalesce(F.max("score"), F.lit(0.0))).alias("trust"))
    return scores.select("pattern")


def find_personal_data(docs: DataFrame, least: float = 0.8, support: int = 5, rounds: int = 3) -> DataFrame:
    """Spans of personal data in whole texts.

    `docs` needs doc_id and text; other columns are ignored. Returns (doc_id,
    spans): structs (start, rank, end, kind) ordered by start, then kind, in
    code points with an exclusive end. Matches of one kind are leftmost and do
    not overlap; `context` marks identifiers found through learned patterns.
    A null or empty text has none. Rows without a doc_id are left out; a
    repeated row gives a repeated result.
    """
    found = stored(occurrences(docs.where("doc_id is not null")))
    patterns = confident_patterns(found, least, support, rounds)
    revealed = found.select("doc_id", F.explode("others").alias("o")).select("doc_id", "o.*").join(patterns, "pattern")
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("context").alias("kind"))
    revealed = revealed.groupBy("doc_id").agg(F.collect_set(span).alias("more"))
    return found.select("doc_id", "seeds").join(revealed, "doc_id", "left").select(
        "doc_id", F.sort_array(F.concat("seeds", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def mask_personal_data(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with every span of their text replaced by its kind in angle brackets.

    Overlapping spans become one, named for the first. `n_chars` follows the
    text where the table has it; all other columns stay.
    """
    @F.pandas_udf("string")
    def masked(texts, found):
        def mask(text, own):
            if text is None or own is None or not len(own):
                return text
            parts, at = [], 0
            for s in own:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"<{s['kind']}>"]
                at = max(at, s["end"])
            return "".join(parts) + text[at:]
        return texts.combine(found, mask)

    own = "_".join(["spans", *docs.columns])  # longer than any column that the table has
    held = spans.where(F.size("spans") > 0).dropDuplicates(["doc_id"]).select("doc_id", F.col("spans").alias(own))
    result = join_small(docs, held, "left").withColumn("text", F.when(
        F.col(own).isNotNull(), masked("text", own)).otherwise(F.col("text"))).drop(own)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(docs.columns)
