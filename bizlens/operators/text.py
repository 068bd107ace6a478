"""Text features of reviews: character and word n-gram counts and smoothed tf-idf.

Terms are produced by SQL higher-order functions inside the JVM (no Python UDF).
Long form (one row per id and term) serves reporting and checks; the vector form
in ``models`` feeds the classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.text import char_ngram_terms, word_ngram_terms
from bizlens.session import spread

BLOCKS = {"char": char_ngram_terms, "word": word_ngram_terms}


def term_counts(df: DataFrame, id_col: str, text_col: str, block: str) -> DataFrame:
    """(id, term, tf): occurrences of each term of ``block`` in each non-null text."""
    terms = BLOCKS[block](F.col(text_col))
    return (
        spread(df.where(F.col(text_col).isNotNull()))
        .select(F.col(id_col).alias("id"), F.explode(terms).alias("term"))
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def char_ngrams(df: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    return term_counts(df, id_col, text_col, "char")


def word_ngrams(df: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    return term_counts(df, id_col, text_col, "word")


def tfidf(df: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(id, block, term, weight): smoothed tf-idf per block, L2-normalised per (id, block).

    idf = ln((1 + N)/(1 + df)) + 1 over the N non-null texts. Document frequencies
    are a partial aggregation per term, so common terms are pre-combined before the
    shuffle. Both sides of the join back to term counts are many times larger than the
    texts, by which a planner would judge them, so it always merges and never broadcasts.
    """
    docs = spread(df.where(F.col(text_col).isNotNull()).select(id_col, text_col))
    n_docs = docs.agg(F.count(F.lit(1)).alias("N"))
    counts = term_counts(docs, id_col, text_col, "char").withColumn("block", F.lit("char")).unionByName(
        term_counts(docs, id_col, text_col, "word").withColumn("block", F.lit("word"))
    )
    doc_freq = counts.groupBy("block", "term").agg(F.count(F.lit(1)).alias("df"))
    idf = doc_freq.crossJoin(F.broadcast(n_docs)).select(
        "block", "term", (F.log((1 + F.col("N")) / (1 + F.col("df"))) + F.lit(1.0)).alias("idf")
    )
    raw = counts.join(idf.hint("merge"), ["block", "term"]).select(
        "id", "block", "term", (F.col("tf") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("id", "block")))
    return raw.select("id", "block", "term", (F.col("raw") / norm).alias("weight"))
