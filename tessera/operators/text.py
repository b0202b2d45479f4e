"""Text operators: tokens, stop words, lemmas, TF-IDF and top terms.

Token lists stay inside rows as arrays (no explode) wherever a step is per
document.  Only TF-IDF explodes to one row per (document, term), because
document frequencies need a shuffle by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The common 179-word English stop list (as distributed with NLTK), in its usual order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're",
    "you've", "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his",
    "himself", "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this",
    "that", "that'll", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing",
    "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once",
    "here", "there", "when", "where", "why", "how", "all", "any", "both", "each",
    "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only",
    "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "don't", "should", "should've", "now", "d", "ll", "m", "o",
    "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn", "didn't",
    "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn", "isn't",
    "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't", "shouldn",
    "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn", "wouldn't",
]

WORD_RUN = r"[\p{L}\p{N}_]+"
TERM_RUN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Lower-case runs of letters, digits and underscore, stop words removed, order kept."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_RUN), 0)
    lowered = F.transform(runs, lambda t: F.lower(t))
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]) if stop_words else None
    if stops is None:
        return lowered
    return F.filter(lowered, lambda t: ~F.array_contains(stops, t))


def lemmatize(docs: DataFrame, id_col: str, tokens: str, lexicon: DataFrame) -> DataFrame:
    """Replace tokens found in the (form, lemma) lexicon and join them with spaces.

    A form listed more than once takes its first lemma in alphabetical order.
    """
    lexicon = lexicon.groupBy("form").agg(F.min("lemma").alias("lemma"))
    whole = docs.select(id_col, tokens).repartition(F.col(id_col))  # so that texts are shuffled, not each of their words
    exploded = whole.select(id_col, F.posexplode(tokens).alias("pos", "form"))
    joined = exploded.join(lexicon, "form", "left").select(
        id_col, "pos", F.coalesce("lemma", "form").alias("w")
    )
    rebuilt = joined.groupBy(id_col).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "w"))), lambda s: s["w"]), " "
        ).alias("lemma_text")
    )
    return docs.select(id_col).join(rebuilt, id_col, "left").select(
        id_col, F.coalesce("lemma_text", F.lit("")).alias("lemma_text")
    )


def tfidf(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Smoothed TF-IDF, L2-normalised per document: tf * (ln((1+N)/(1+df)) + 1).

    Terms are runs of two or more word characters of the lower-cased text.
    N counts every document, empty ones included.
    """
    n_docs = docs.count()
    whole = docs.select(id_col, text).repartition(F.col(id_col))  # so that texts are shuffled, not each of their terms
    terms = whole.select(
        id_col, F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TERM_RUN), 0)).alias("term")
    )
    tf = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = tf.join(df_, "term").withColumn(
        "raw",
        F.col("tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0),
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


def top_terms(weights: DataFrame, n: int = 20, skip: int = 2) -> DataFrame:
    """Terms by summed weight, descending (ties by term), skipping the first ``skip``."""
    totals = weights.groupBy("term").agg(F.sum("weight").alias("total_weight"))
    top = totals.orderBy(F.desc("total_weight"), "term").limit(skip + n)
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("total_weight"), "term")))
    return ranked.filter(F.col("_r") > skip).select(
        (F.col("_r") - skip).cast("int").alias("rank"), "term", "total_weight"
    )
