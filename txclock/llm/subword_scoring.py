"""Score texts with a unigram model whose unseen words get a subword probability.

A word's probability mixes its count in the corpus with the probability of its
spelling: the sum over all segmentations into pieces of a public vocabulary,
found by a forward recursion in log space. A text's score is the sum over its
words and its end.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.term_blocks import block_terms, document_sums, term_blocks

END = "\n"  # no word holds a line break


def piece_scores(model_file: str) -> dict[str, float]:
    """Natural-log probabilities of a vocabulary's pieces.

    The vocabulary scores a piece by its rank; Zipf's law turns ranks into
    probabilities. Byte pieces come last; control pieces have none.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    last = model.get_piece_size()
    ranks = {model.id_to_piece(i): last if model.is_byte(i) else 2 - model.get_score(i) for i in ids}
    total = math.log(sum(1 / r for r in ranks.values()))
    return {piece: -math.log(r) - total for piece, r in ranks.items()}


def spelling_log10(word: str, scores: dict[str, float], longest: int) -> float:
    """Log10 of the summed probability of all segmentations of a word.

    A character outside the vocabulary is spelled by its byte pieces.
    """
    text = "▁" + word
    forward = [0.0]
    for end in range(1, len(text) + 1):
        ways = [forward[start] + scores[text[start:end]]
                for start in range(max(0, end - longest), end) if text[start:end] in scores]
        if text[end - 1] not in scores:
            ways.append(forward[end - 1] + sum(scores.get(f"<0x{b:02X}>", -12.0) for b in text[end - 1].encode()))
        top = max(ways)
        forward.append(top + math.log(sum(math.exp(w - top) for w in ways)))
    return forward[-1] / math.log(10)


def score_documents(docs: DataFrame, held_out, model_file: str | None = None) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the documents not held out.

    `docs` needs doc_id and text; `held_out` is a boolean column expression over
    them. Words keep their case but for A-Z. Returns (doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score); the end of a text is a
    token. `base_score` uses add-one word counts alone. With c of N training
    tokens and V distinct ones, a word w has probability
    (c + V * spelling(w)) / (N + V) in `score`. A null text is only its end.
    With nothing to learn from, spelling alone decides. Rows without a doc_id
    are left out; a repeated row counts and returns twice.

    `model_file` is a sentencepiece vocabulary, by default piece_bpe_32k.model
    in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(model_file))
    docs = docs.where("doc_id is not null").select("doc_id", "text", held_out.alias("held_out"))

    def words(text: bytes) -> tuple[list[bytes], None]:
        return [*text.lower().split(), END.encode()], None

    blocks = term_blocks(docs.withColumn("learn", ~F.col("held_out")), words, "string")
    counts = stored(block_terms(blocks).groupBy("term").agg(F.sum("learned").alias("c")))
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("N"), F.count_if(F.col("c") > 0).alias("V")).first()
    n, v = size["N"], size["V"]

    prior = max(v, 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = scores.value
        longest = max(map(len, pieces))
        for batch in batches:
            values = []
            for word, c in zip(batch.column("term").to_pylist(), batch.column("c").to_pylist(), strict=True):
                spelling = math.log10(prior) + spelling_log10("" if word == END else word, pieces, longest)
                top = max(spelling, math.log10(c)) if c else spelling
                mixed = top + math.log10(10 ** (spelling - top) + c * 10**-top) if c else spelling
                values.append(mixed - math.log10(n + prior))
            yield pa.RecordBatch.from_arrays([batch.column("term"), batch.column("c"), pa.array(values, pa.float64())],
                                             ["term", "c", "score"])

    scored = counts.mapInArrow(score, "term string, c long, score double").select(
        "term", F.log10((F.col("c") + 1) / F.lit(float(n + v + 1))).alias("base_score"), "score",
        (F.col("c") > 0).cast("double").alias("known"))
    return document_sums(blocks, scored).select(
        "doc_id", (~F.col("learn")).alias("held_out"), F.col("n_terms").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
