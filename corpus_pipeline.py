"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Intermediate results are materialized to shared
storage, so losing an executor never triggers recomputation of an earlier stage.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.language import filter_by_language, train_language_model
from loanloom.llm.packing import tokenize_and_split, pack_best_fit
from loanloom.llm.repeats import drop_repeated_passages
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.sources.scratch import shuffle_file_cleanup, materialize, materialized

# Below this threshold, neither the language family nor the language prediction is better than a
# guess. A text that mixes two known languages scores about 0.5 and is kept.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters or match none of the labelled languages.

    The model is trained on documents with a `lang` label. If there are no labels, every document
    that contains a letter is kept.
    """
    return filter_by_language(docs, train_language_model(docs), MIN_LANGUAGE_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that consist entirely of them.

    Null and empty texts are left unchanged. `n_chars` is recomputed.
    """
    cleaned = drop_repeated_passages(docs, queries.REPEAT_WORDS)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    A null or empty text yields one piece containing the end token id. Duplicate rows are packed
    separately.
    """
    vocabulary = queries.load_training_vocabulary()
    capacity = queries.SEQUENCE_TOKENS
    pieces = tokenize_and_split(docs, vocabulary, capacity, queries.END_ID)
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result.

    Each stage's files are deleted as soon as the next stage's output has been written.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with shuffle_file_cleanup(spark), ExitStack() as stack:
        for stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
