"""Queries that run the operators with production settings, given a session and an input folder.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Each trained model excludes one fold from training and flags its rows as
``held_out``, so that accuracy can be evaluated on the output.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm.decontamination import index_benchmark
from linemine.llm.fitting import is_held_out
from linemine.llm.kneser_ney import fit_kneser_ney
from linemine.llm.language import fit_language_model
from linemine.llm.minhash import MinHash
from linemine.llm.near_duplicates import near_duplicates
from linemine.llm.packing import pack_documents, explode_sequence_pieces
from linemine.llm.quality import fit_quality_model
from linemine.llm.sharding import assign_hilbert_shards
from linemine.llm.similar_vectors import similar_vectors
from linemine.llm.token_store import TokenStore, write_token_store
from linemine.llm.toxicity import fit_severity
from linemine.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_ID = 1
NUM_SHARDS = 24
COSINE_THRESHOLD = 0.93


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``labels.quality`` and return each document's quality score and predicted label."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(5, 0)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    columns = held_out.alias("held_out"), "score", predicted, "n_lines", "n_bad_lines"
    return model.score(docs).select("doc_id", *columns)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify page URLs with ``URL_RULES``, falling back to models trained on the rule matches."""
    classified = classify_urls(read_table(spark, folder, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_accept"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = explode_sequence_pieces(
        pack_documents(docs, get_tokenizer_path(), end_id=EOS_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model of the corpus and with a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(7, 2)
    model = fit_kneser_ney(docs.filter(~held_out), order=3)
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
    )
    score_cols = "base_score", "score", "perplexity"
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), *count_cols, *score_cols
    )


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards with balanced row counts, clustered by language, source and size."""
    metadata = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    metadata = storage.materialize(metadata, "sizes")
    return assign_hilbert_shards(
        metadata, ["lang", "source", "size"], NUM_SHARDS
    ).selectExpr(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for ``benchmark`` contamination and report which items match and where."""
    index = index_benchmark(read_table(spark, folder, "benchmark"))
    return index.find(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity on the ``labels.toxic`` scale and a toxicity flag."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(5, 0)
    model = fit_severity(docs, read_table(spark, folder, "labels").filter(~held_out))
    flags = (F.col("grade") > 0).alias("toxic"), held_out.alias("held_out")
    return model.score(docs).select("doc_id", "severity", "grade", *flags)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, based on 80% overlap of two-word shingles."""
    return near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, comparing within the same label."""
    embeddings = read_table(spark, folder, "embeddings")
    return similar_vectors(embeddings, COSINE_THRESHOLD, within="label")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``lang`` and predict each document's language, flagging poor matches as rejected."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(4, 2)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new token store and read back each document's position and checksum via the index."""
    docs = read_table(spark, folder, "documents")
    store_path = f"{storage.create_scratch_dir(spark, 'tokens')}/store"
    write_token_store(docs, store_path, get_tokenizer_path(), end_id=EOS_ID)
    stored = TokenStore.load(spark, store_path).read(spark)
    checksum = F.crc32("ids").alias("ids_crc32")
    return stored.select("doc_id", "start", "n_tokens", checksum, "shard", "offset")
