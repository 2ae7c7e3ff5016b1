"""Token counts of whole texts by a two-tier lookup of chunk lengths.

A chunk is a word with its leading white space, which the tokenizer never merges across.
One pass counts frequent chunks over all texts: each task sends a short summary, never its
chunks. Their token lengths are broadcast as a table of bounded size; a worker encodes every
other chunk once and remembers it. The counts are those of the tokenizers library.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.chunks import ChunkTable, chunk_lists, word_encoder, worker_table
from quarry.llm.words import slices


def frequent_chunks(texts: DataFrame, slots: int = 32_768, per_task: int = 1_024) -> list[str]:
    """The most frequent chunks of column ``text`` over all rows, at most ``slots``.

    A task counts in a table that drops its rarest entries when full, and reports its
    ``per_task`` leading ones.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update((text or "").split(" "))
                if len(seen) > 64 * per_task:
                    seen = Counter(dict(seen.most_common(16 * per_task)))
        top = seen.most_common(per_task)
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    counts = texts.select("text").mapInArrow(summaries, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(slots)
    return [" " + row.word for row in top.collect() if len(row.word) <= 64]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, slots: int = 32_768) -> DataFrame:
    """Bytes and tokens of every document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row, repeated rows included: doc_id, n_bytes, n_tokens, over_limit (more than
    ``limit`` tokens). A null text counts as empty (0 bytes, 0 tokens); a null doc_id stays
    null. No special token is added; one spelled out in a text counts as one token.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    encoder = Tokenizer.from_str(model)
    length = lambda chunk: len(encoder.encode(chunk, add_special_tokens=False).ids)
    frequent = {chunk: length(chunk) for chunk in frequent_chunks(texts, slots)}
    shared = spark.sparkContext.broadcast((model, frequent))

    def lengths() -> ChunkTable:
        model, frequent = shared.value
        encode = word_encoder(Tokenizer.from_str(model), fold=False)
        return ChunkTable(lambda chunk: len(encode(chunk)), frequent)

    key = uuid.uuid4().hex

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_table(key, lengths)
        for batch in slices(batches, text=2):
            values, which, rows = known.column(chunk_lists(batch.column(2), fold=False))
            counts = np.concatenate([[0], np.cumsum(np.array(values, np.int64)[which])])[rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(counts))], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long"
    return sized.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary of 50k tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"))
