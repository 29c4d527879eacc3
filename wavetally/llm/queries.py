"""Corpus operators configured with production settings, run over the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.exact_dedup import ExactDedup
from wavetally.llm.html_extraction import extract_main_text, find_templates
from wavetally.llm.jaccard_join import JaccardJoin
from wavetally.llm.mixing import mix_sources, compute_source_rates
from wavetally.llm.packing import pack_documents
from wavetally.llm.pseudo_likelihood import LocalSgdTrainer, score_documents
from wavetally.llm.quality import score_quality, train_quality_model
from wavetally.llm.rule_ensemble import RuleEnsemble
from wavetally.llm.token_counts import count_tokens
from wavetally.llm.token_files import TokenFiles
from wavetally.llm.tokenizing import Tokenizer
from wavetally.llm.vector_search import quantize, top_inner_products
from wavetally.session import new_scratch_path
from wavetally.sources.store import TableStore

QUALITY_THRESHOLD = 0.3
EXACT_DEDUP = ExactDedup(keep="largest")
NEAR_DEDUP = JaccardJoin(width=5, threshold=0.75)
MIXING_TEMPERATURE = 2.0
SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 512
N_NEIGHBOURS = 20

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
STORED_END_ID = 2

_N_FOLDS = 5
_QUERY_STRIDE = 20
_QUANTIZATION_SCALE = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 20% of documents whose labels are excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS == 0, F.lit(False)
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs, Tokenizer.load(BYTE_TOKENIZER), PACKED_END_ID, SEQUENCE_LENGTH
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = score_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack(read_table(spark, data_dir, "documents")).drop("ids")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized sample that weights each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_source_rates(docs, temperature=MIXING_TEMPERATURE))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, LocalSgdTrainer().fit(docs))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the one with the largest id as kept."""
    return EXACT_DEDUP.mark(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, token count and over-limit flag. Uses a new cache if ``cache_dir`` is None."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, Tokenizer.load(BYTE_TOKENIZER), TableStore(spark, cache_dir)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, ranked by inner product after quantisation."""
    vector = quantize(F.col("embedding"), _QUANTIZATION_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.where(F.col("vec_id") % _QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, token count and checksum."""
    token_files = TokenFiles(spark, output_dir or new_scratch_path(spark, "tokens"))
    token_files.write(
        read_table(spark, data_dir, "documents"),
        Tokenizer.load(WORD_TOKENIZER),
        STORED_END_ID,
    )
    return token_files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return NEAR_DEDUP.components(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site templates and boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, find_templates(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
