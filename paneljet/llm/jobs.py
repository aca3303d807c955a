"""Entry points ``job(spark, data_dir) -> DataFrame`` of the corpus operators.

Each job applies one operator to a whole table of the corpus folder and returns
a row per input row. Jobs that learn from labels leave out one fold of documents
(``held_out``), so their quality can be measured on rows they never saw.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm import bpe, language_model, mixing, quality_model, toxicity_model
from paneljet.llm.compression_rules import judge_documents
from paneljet.llm.lexical_search import rank_documents
from paneljet.llm.shingle_join import Similarity, link_documents
from paneljet.llm.tables import fold, read_corpus, stored, whole_components
from paneljet.llm.url_filter import judge_urls
from paneljet.llm.vector_graph import audit_recall, link_vectors
from paneljet.llm.vector_search import top_k
from paneljet.llm.whitening import whiten

# Which parts of the web to take: host, start of the path, and what to do with them.
URL_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
  AS rules (host, path, verdict)
"""


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; learn from the labels of two thirds of the ids."""
    held_out = fold("doc_id", 3, 1)
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    stats = stored(quality_model.document_statistics(read_corpus(spark, data_dir, "documents")))
    labelled = stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    scored = quality_model.score_quality(stats, quality_model.fit_quality_model(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by word counts, repetition and compression bands."""
    return judge_documents(read_corpus(spark, data_dir, "documents"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90 % alike."""
    return link_documents(read_corpus(spark, data_dir, "documents"), Similarity(words=3, least=90, of=100))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; learn from the labels of three quarters of the ids."""
    held_out = fold("doc_id", 4, 2)
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").where(~held_out).withColumnRenamed("toxic", "label")
    model = toxicity_model.fit_toxicity_model(toxicity_model.training_sample(docs, labels))
    scored = toxicity_model.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the host and path rules above."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(URL_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the size of the corpus takes."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mix = mixing.mix_documents(sizes, mixing.source_targets(sizes))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    encoded = bpe.encode_documents(read_corpus(spark, data_dir, "documents"), vocabulary, round_trip=True)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; learn from three quarters of the ids."""
    held_out = fold("doc_id", 4, 2)
    docs = read_corpus(spark, data_dir, "documents")
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        vocabulary = file.read()
    model = language_model.fit_language_model(docs.where(~held_out), vocabulary)
    predicted = language_model.predict_languages(docs, model, vocabulary)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.95 or more; ``recall`` is the measured share of links found."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    linked = stored(link_vectors(vectors))
    return linked.withColumn("recall", F.lit(audit_recall(vectors, linked)).cast("double"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth id, on a grid of 1/64."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_components(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors, query=F.col("id") % 20 == 0, k=20)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first 8 principal components, one row for each, on a grid of 1/1024."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_components(F.col("embedding"), 1024, 100_000).alias("vector")
    )
    whitened = whiten(vectors, components=8)
    return whitened.select("*", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"),
        "identity_error",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item's terms best."""
    documents = read_corpus(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    items = read_corpus(spark, data_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    return rank_documents(documents, items, k=10)
