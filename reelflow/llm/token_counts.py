"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.word_encoding import by_bytes, encoder


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text under the `tokenizers` file ``tokenizer``.

    Only the lengths leave the Python worker. Texts are encoded in runs of
    about equal bytes, and long texts are cut at word starts, where no token can
    span the cut. Null and empty texts count 0.
    """

    @F.arrow_udf("bigint")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = encoder(tokenizer)
        for column in columns:
            yield pa.array([n for run in by_bytes(column) for n in model.lengths(run)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: id, UTF-8 bytes, tokens, and whether the text exceeds ``limit`` tokens.

    Repeated rows are counted each; other columns of ``docs`` are not read. An
    empty table gives an empty result.
    """
    counted = docs.select(
        F.col(id_column),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_column), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
