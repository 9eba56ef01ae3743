"""Find secrets in documents with regular expressions behind a trigram index.

Each rule's expression yields a Boolean query over trigrams that any match must
hold. An inverted index of just those trigrams gives, by intersecting postings,
the documents in which a rule can match; only they are searched for it. A rule
whose matches share no trigram searches every document. Everything is built
from Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.text import join_small

MOST_LITERALS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one group of a match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which any match of the pattern holds in full.

    An empty list means that matches need not share any trigram.
    """
    def literals(items) -> tuple[set[str] | None, list[set[str]]]:
        """All texts that the items can match, if few, and sets of texts of which one must occur."""
        runs, current = [], {""}
        for op, argument in items:
            name, inner, texts = str(op), [], None
            if name == "LITERAL":
                texts = {chr(argument).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in argument):
                texts = {chr(c).lower() for _, c in argument}
            elif name == "SUBPATTERN":
                texts, inner = literals(argument[-1])
            elif name == "BRANCH":
                branches = [literals(branch)[0] for branch in argument[1]]
                texts = set().union(*branches) if all(branches) else None
            elif name == "MAX_REPEAT":
                low, high, repeated = argument
                once, needed = literals(repeated)
                if once and high == 1:
                    texts = once | ({""} if low == 0 else set())
                elif once and low == high and low <= 8:
                    texts = {"".join(p) for p in product(once, repeat=low)} if len(once) == 1 else None
                inner = needed if low else []
            joined = texts and {a + b for a, b in product(current, texts)}
            if joined and len(joined) <= MOST_LITERALS:
                current = joined
            else:
                runs += [current, *inner]
                current = texts or {""}
        return (current if not runs else None), [*runs, current]

    choices = [run for run in literals(re._parser.parse(pattern))[1] if min(map(len, run)) >= 3]
    best = max(choices, key=lambda run: min(map(len, run)), default=set())
    queries = {frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in best}
    return sorted((q for q in queries if not any(other < q for other in queries)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): for each document, the indexed rules that can match it."""
    clauses = [(rule.kind, n, gram, len(grams)) for rule in rules
               for n, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    grams = sorted({clause[2] for clause in clauses})
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    postings = lowered.select("doc_id", F.explode(F.array_compact(F.array(
        *(F.when(F.contains("text", F.lit(gram)), F.lit(gram)) for gram in grams)))).alias("gram")).distinct()
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, gram string, size int")
    return (postings.join(F.broadcast(wanted), "gram").groupBy("doc_id", "kind", "clause", "size").count()
            .where("count = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(rule: Rule, rank: int) -> Column:
    """Structs (start, rank, end, kind) of the rule's matches in `text`, in code points."""
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    between = F.transform(F.split("text", rule.pattern, -1), F.length)
    checked = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length)
    parts = F.arrays_zip(F.transform(matches, F.length).alias("size"), between.alias("gap"), checked.alias("checked"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(held: Column, part: Column) -> Column:
        start = held["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(part["checked"] >= rule.least, F.array_append(held["spans"], span)).otherwise(held["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    return F.aggregate(parts, state, step, lambda held: held["spans"])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Find every rule's leftmost non-overlapping matches in whole texts.

    `docs` needs doc_id and text; other columns are ignored. Returns (doc_id,
    spans), spans being structs (start, rank, end, kind) ordered by start, then
    by the rule's place in `rules`; offsets are code points, the end exclusive.
    A null or empty text has no spans. Rows without a doc_id are left out; a
    repeated row gives a repeated result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    searched = join_small(docs, stored(candidates(docs, indexed)), "left") if indexed else docs.withColumn("kinds", F.array())
    found = [F.when(F.array_contains("kinds", rule.kind), _spans(rule, rank)).otherwise(none) if rule in indexed
             else F.when(F.rlike("text", F.lit(rule.pattern)), _spans(rule, rank)).otherwise(none)
             for rank, rule in enumerate(rules)]
    return searched.select("doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
