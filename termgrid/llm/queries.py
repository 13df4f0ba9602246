"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html), each stored as ``<name>.parquet``. Each query returns a compact summary of
its operator's output, with digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
    when,
)

from termgrid.llm.clustering import Clustering
from termgrid.llm.exact_dedup import exact_duplicates
from termgrid.llm.frames import ascii_lower, word_count
from termgrid.llm.html_extraction import main_text, train_block_classifier
from termgrid.llm.labelled_pages import generate_labelled_pages
from termgrid.llm.language_id import train_language_model
from termgrid.llm.manifest import Manifest, folded_root, record_digest, witness_digest
from termgrid.llm.mixing import DataMixture, assign_cyclic_weights
from termgrid.llm.packing import SequencePacking
from termgrid.llm.posting_index import PostingIndex
from termgrid.llm.simhash import near_duplicates
from termgrid.llm.substring_dedup import remove_repeated_passages
from termgrid.llm.token_store import read_tokens, write_tokens
from termgrid.llm.tokens import Vocabulary
from termgrid.llm.url_filter import Rule, classify_urls
from termgrid.llm.url_vocabulary import DEFAULT_VOCABULARY
from termgrid.storage.scratch import frees_intermediates, new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = [1, 2, 3]
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


@frees_intermediates
def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return PostingIndex(embeddings).search(embeddings.filter("vec_id % 100 = 0"), k)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, read it back, and return each document's offset, length and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, data_dir),
        output,
        Vocabulary.load(VOCABULARY_FILE, EOS_TOKEN_ID, tokenizer_dir),
    )
    return read_tokens(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


@frees_intermediates
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture with source weights cycling through 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir)
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    return DataMixture(
        sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS), col("size")
    ).usage()


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Count the words each document repeats from earlier documents, and hash its remaining words joined by spaces."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir), window)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removed, and its length in code points."""
    classifier = train_block_classifier(generate_labelled_pages(spark))
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text(classifier).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicates(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is kept by exact deduplication (ignoring ASCII case), and its canonical document."""
    return exact_duplicates(read_corpus_table(spark, data_dir))


@frees_intermediates
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE, EOS_TOKEN_ID, tokenizer_dir)
    return SequencePacking(
        read_corpus_table(spark, data_dir), vocabulary, SEQUENCE_TOKENS
    ).layout()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    prediction = train_language_model(docs.filter(~is_held_out())).predict()
    return docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the rule or terms that determined the result."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return (
        classify_urls(pages, URL_RULES, DEFAULT_VOCABULARY)
        .drop("url")
        .withColumn("terms", array_join("terms", " "))
    )


@frees_intermediates
def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with its squared distance, the inertias and a centroid digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return Clustering(embeddings, width=64, clusters=8, rounds=10, seed=3).assignments()


@frees_intermediates
def audited_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest of the documents, with one tree per language, and audit a tampered copy against it.

    The copy lowercases the ASCII letters in about a third of the texts. Each of its records is combined with the
    original's Merkle proof (``witness``), and is ``verified`` if the recomputed root matches the original root.
    """

    def hash_leaf(text: Column) -> Column:
        return record_digest(
            col("doc_id"), col("source"), col("lang"), col("n_chars"), text
        )

    text = col("text")
    tampered_leaf = when(
        crc32(col("doc_id").cast("string")) % 3 == 0, hash_leaf(ascii_lower(text))
    )
    docs = read_corpus_table(spark, data_dir)
    entries = docs.select(
        "doc_id", "lang", hash_leaf(text).alias("leaf"), tampered_leaf.alias("tampered")
    )
    audited = (
        Manifest(entries, group="lang", order="doc_id")
        .witnesses()
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            witness_digest(col("witness")).alias("proof_sha256"),
            folded_root(coalesce("tampered", "leaf"), col("witness")).alias(
                "folded_root"
            ),
        )
    )
    return audited.withColumn("verified", col("folded_root") == col("root"))
