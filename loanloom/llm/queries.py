"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.byte_bpe import ByteLevelBpe
from loanloom.llm.columnar_search import top_by_inner_product
from loanloom.llm.html_text import with_visible_text
from loanloom.llm.language import train_language_model, with_language
from loanloom.llm.packing import tokenize_and_split, pack_best_fit
from loanloom.llm.projected_search import nearest_by_cosine
from loanloom.llm.repeats import remove_repeats
from loanloom.llm.simhash import find_near_duplicate_groups
from loanloom.llm.token_files import read_token_files, write_token_files
from loanloom.llm.unigram import UnigramModel, with_round_trip
from loanloom.sources.raw import table_path
from loanloom.sources.scratch import create_temp_folder

NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50
QUANTIZATION_SCALE = 256
END_ID = 2
SEQUENCE_TOKENS = 1024
REPEAT_WORDS = 35
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it if it has fewer partitions than the default parallelism."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _get_tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> ByteLevelBpe:
    """Load the training data tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return ByteLevelBpe(_get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def _read_queries_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0), vectors


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate 5 nearest neighbours of every 50th embedding, excluding itself."""
    return nearest_by_cosine(
        *_read_queries_and_vectors(spark, data_dir), NUM_NEIGHBOURS
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner products for every 50th embedding, quantized in steps of 1/256."""
    queries, vectors = _read_queries_and_vectors(spark, data_dir)
    return top_by_inner_product(queries, vectors, NUM_NEIGHBOURS, QUANTIZATION_SCALE)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and return each one's offset and token id checksum."""
    folder = folder or create_temp_folder(spark, "tokens")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_files(
        documents, folder, load_training_vocabulary(tokenizer_dir), END_ID
    )
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% `held_out` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = with_language(
        documents, train_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return with_visible_text(pages).select("page_id", "url", "text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    cleaned_df = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), REPEAT_WORDS
    )
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]"), "")
    digest = F.sha2(F.concat_ws(" ", words), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "repeats.n_words", "repeats.n_removed", digest)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return their positions and checksums."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents, load_training_vocabulary(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    checksums_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(checksums_df, SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, its decoded text and whether that matches the original."""
    model = UnigramModel.from_file(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    round_trip_df = with_round_trip(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    is_restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return round_trip_df.select(
        "doc_id", "n_tokens", "ids", "decoded", is_restored.alias("restored")
    )
