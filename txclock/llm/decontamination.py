"""Find benchmark items inside documents with a MinHash search for containment.

Short items in long documents have a tiny Jaccard similarity, so the search is
for containment: the share of an item's word shingles that a document has. An
item of n shingles is sketched by its smallest hashes, so many that a document
holding the wanted share must have one of them: n - ceil(share * n) + 1. One
cut-off holds for all documents: hashes above the largest one in any sketch
cannot matter. It is found by item size, but sizes play no part in the search.
Candidates are verified on all shingles.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.text import BROADCAST_ROWS, join_small


def _once(frame: DataFrame, key: str, column: Column, name: str) -> DataFrame:
    """(key, name) such that later steps read the column and never repeat its expression.

    Spark copies expressions into filters and other expressions, also into a
    function that runs for each element. It doesn't copy through explode.
    """
    return frame.select(key, F.explode(F.array(column)).alias(name))


def word_shingles(texts: DataFrame, key: str, width: int) -> DataFrame:
    """(key, shingles): distinct hashes of a text's runs of `width` words.

    Case does not matter. A text with fewer words is one shingle, a blank one
    has none.
    """
    words = _once(texts, key, F.transform(
        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)),
        lambda word: F.xxhash64(word)), "words")
    runs = F.slice("words", F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(0)))
    shingles = F.transform(runs, lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, width))))
    whole = F.when(F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<bigint>"))
    return _once(words, key, F.when(F.size("words") >= width, F.array_distinct(shingles)).otherwise(whole), "shingles")


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.75, width: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item most of whose shingles it has.

    `docs` needs doc_id and text, `items` item_id and text; other columns are
    ignored. Returns (doc_id, item_id, n_shingles, n_found, containment) where
    containment = n_found / n_shingles >= share, once for each pair. Null and
    blank texts match nothing, items of fewer than `width` words only a
    document of the same words. Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = stored(word_shingles(items.where("item_id is not null"), "item_id", width).where(
        F.size("shingles") > 0).distinct())
    kept = F.size("shingles") - F.ceil(share * F.size("shingles") - 1e-9).cast("int") + 1
    sketches = items.select(F.floor(F.log2(F.size("shingles"))).alias("part"), "item_id",
                            F.explode(F.slice(F.array_sort("shingles"), F.lit(1), kept)).alias("hash"))
    cuts = [row["cut"] for row in sketches.groupBy("part").agg(F.max("hash").alias("cut")).collect()]
    shingles = word_shingles(docs, "doc_id", width).select("doc_id", F.explode("shingles").alias("hash")).where(
        F.col("hash") <= max(cuts, default=-2**63))
    few = sketches.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    sketches = sketches.select("item_id", "hash")
    pairs = stored(shingles.join(F.broadcast(sketches) if few else sketches, "hash").select("doc_id", "item_id").distinct())
    held = word_shingles(join_small(docs, pairs.select("doc_id").distinct(), "left_semi"), "doc_id", width)
    found = F.size(F.array_intersect("shingles", "wanted"))
    return (pairs.join(items.withColumnRenamed("shingles", "wanted"), "item_id").join(held, "doc_id")
            .groupBy("doc_id", "item_id").agg(F.max(F.size("wanted")).cast("long").alias("n_shingles"),
                                              F.max(found).cast("long").alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")).where(F.col("containment") >= share))
