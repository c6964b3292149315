"""Remove every passage that occurs more than once in a corpus, using recompression.

Identical windows of words have the same anchor symbol (see `recompression`). Consecutive windows
usually share an anchor and form an anchor run (`stretches` holds these runs), so with 35-word
windows only one row per seven windows is shuffled:

1. A run whose anchor occurs nowhere else contains no duplicates.
2. If all runs with the same anchor have the same words, all their windows are duplicates.
3. The remaining runs, at the boundaries of shared passages and around edits, are compared window by
   window.

Words are compared by hashes totalling 128 bits, never as text. Every count is a plain aggregation,
so even a passage that appears in a third of the documents shuffles only one row per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import hash_spans, lengths_to_offsets, concat_ranges
from loanloom.llm.columns import (
    document_key,
    map_arrow_batches,
    unused_column_name,
    text_bytes,
    with_arrow_columns,
)
from loanloom.llm.recompression import find_window_anchors
from loanloom.operators.joins import lookup
from loanloom.sources.scratch import (
    shuffle_file_cleanup,
    materialize,
    materialized,
    session_setting,
)

_DOCUMENT_KEY = ["id", "text_hash"]
_ANCHOR_RUN_SCHEMA = (
    "id long, text_hash long, first int, count int, anchor long, name long"
)
_WINDOW_SCHEMA = "id long, text_hash long, first int, name long, second_name long"
_REPORT_TYPE = (
    "struct<n_words long, n_removed long, spans array<struct<start long, end long>>>"
)

# The grouping keys are nearly all distinct, so a task's hash table is several times the size of its
# shuffle read. By default, AQE would coalesce partitions up to 64 MB.
_SMALL_PARTITIONS_CONF = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offset of each text within it."""
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts.to_pylist()
    ]
    return np.concatenate(hashes), lengths_to_offsets(list(map(len, hashes)))


def _location_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, positions: np.ndarray
) -> dict:
    return {name: batch[name].take(row_idx) for name in _DOCUMENT_KEY} | {
        "first": positions.astype(np.int32)
    }


def _extract_anchor_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_hashes, offsets = _hash_words(batch["text"])
        anchors, positions = find_window_anchors(word_hashes, window)
        # Keep only windows that do not cross a document boundary.
        valid_idx = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
        )
        is_run_start = np.ones(len(valid_idx), bool)
        is_run_start[1:] = (np.diff(positions[valid_idx]) != 0) | (
            np.diff(anchors[valid_idx]) != 0
        )
        starts = valid_idx[is_run_start]
        counts = np.diff(np.flatnonzero(is_run_start), append=len(valid_idx))
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            _location_columns(batch, row_idx, starts - offsets[row_idx])
            | {
                "count": counts.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "name": hash_spans(
                    word_hashes, starts, starts + counts + window - 1, seed=0
                ),
            }
        )


def _hash_unverified_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_hashes, offsets = _hash_words(batch["text"])
        runs = batch["unsettled"]
        run_starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
        row_idx = np.repeat(
            np.repeat(np.arange(len(batch)), runs.value_lengths()), counts
        )
        positions = concat_ranges(run_starts, counts)
        starts = offsets[row_idx] + positions
        yield pa.record_batch(
            _location_columns(batch, row_idx, positions)
            | {
                "name": hash_spans(word_hashes, starts, starts + window, seed=0),
                "second_name": hash_spans(word_hashes, starts, starts + window, seed=1),
            }
        )


def _find_shared_anchor_runs(stretches: DataFrame) -> DataFrame:
    """Collect each document's runs whose anchor occurs more than once.

    `settled` runs are confirmed duplicates; `unsettled` runs need window-by-window verification.
    """
    anchor_stats = stretches.groupBy("anchor").agg(
        F.count("*").alias("uses"), (F.min("name") == F.max("name")).alias("alike")
    )
    shared_anchors = anchor_stats.where(F.col("uses") > 1).select("anchor", "alike")
    run = F.struct("first", "count")
    return (
        lookup(stretches, shared_anchors, ["anchor"], "inner")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(F.col("alike"), run)).alias("settled"),
            F.collect_set(F.when(~F.col("alike"), run)).alias("unsettled"),
        )
    )


def _verify_repeats(shared_runs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return the shared runs (`stretches`) and their `unique` windows per document with a repeat.

    A unique window's location is computed in the same aggregation as its count, avoiding a join
    back to the windows.
    """
    unverified_df = shared_runs.where(F.size("unsettled") > 0).select(
        *_DOCUMENT_KEY, "unsettled"
    )
    candidates_df = texts.join(
        unverified_df.hint("shuffle_hash"), _DOCUMENT_KEY
    ).select("text", *_DOCUMENT_KEY, "unsettled")
    windows_df = map_arrow_batches(
        candidates_df, partial(_hash_unverified_windows, window), _WINDOW_SCHEMA
    )
    location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "first")]
    counts_df = windows_df.groupBy("name", "second_name").agg(
        F.count("*").alias("uses"), *location_aggs
    )
    unique_by_doc = counts_df.where(F.col("uses") == 1).groupBy(*_DOCUMENT_KEY)
    verified_df = shared_runs.join(
        unique_by_doc.agg(F.collect_list("first").alias("unique")),
        _DOCUMENT_KEY,
        "left",
    ).select(
        *_DOCUMENT_KEY,
        F.concat("settled", "unsettled").alias("stretches"),
        F.coalesce("unique", F.array()).alias("unique"),
    )
    n_windows = F.aggregate(
        "stretches.count", F.lit(0), lambda total, count: total + count
    )
    return verified_df.where(n_windows > F.size("unique"))


def _find_repeated_spans(
    stretches: pa.Array, unique: pa.Array, window: int
) -> np.ndarray:
    """Merge the repeated windows into maximal word spans, returned as (start, end) rows."""
    run_starts, counts = (field.to_numpy() for field in stretches.flatten())
    repeated = np.sort(
        np.setdiff1d(concat_ranges(run_starts, counts), unique, assume_unique=True)
    )
    starts = repeated[np.diff(repeated, prepend=-np.inf) > window]
    ends = repeated[np.diff(repeated, append=np.inf) > window] + window
    return np.column_stack([starts, ends])


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace, plus the whitespace before a text suffix."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False) & in_word), len(text)
    )
    bounds = [0, *word_starts[spans.ravel()].tolist(), len(text)]
    cleaned = b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    return cleaned.rstrip() if bounds[-2] == len(text) else cleaned


def _strip_repeated_spans(
    window: int, texts: pa.Array, stretches: pa.Array, unique: pa.Array
) -> Iterator[tuple]:
    """Return the cleaned texts (None where unchanged) and their removal reports."""
    results = []
    for text, runs, unique_windows in zip(texts.to_pylist(), stretches, unique):
        spans = (
            _find_repeated_spans(runs.values, unique_windows.values, window)
            if runs.is_valid
            else ()
        )
        cleaned = _remove_word_spans(text, spans) if len(spans) else None
        removed_spans = [(int(start), int(end)) for start, end in spans]
        n_removed = sum(end - start for start, end in removed_spans)
        results.append(
            (cleaned, (len((text or b"").split()), n_removed, removed_spans))
        )
    return zip(*results)


def remove_repeats(
    documents: DataFrame, window: int, report_col: str = "repeats"
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document, and all are detected on the original input. The
    struct column `report_col` overwrites any column of that name and contains `n_words` (before
    removal), `n_removed` and the removed word `spans`.

    All rows and other columns are preserved. A text with nothing to remove, such as a null, empty
    or short one, stays byte-identical; a fully removed text becomes empty. Duplicate rows count as
    repeats of each other, and `doc_id` may be null or non-unique. Task memory grows only with the
    longest text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    key_cols = [
        column.alias(name) for column, name in zip(document_key(), _DOCUMENT_KEY)
    ]
    texts = documents.select(text_bytes("text").alias("text"), *key_cols)
    anchor_runs = map_arrow_batches(
        texts, partial(_extract_anchor_runs, window), _ANCHOR_RUN_SCHEMA
    )
    spark = documents.sparkSession
    with shuffle_file_cleanup(spark), session_setting(spark, *_SMALL_PARTITIONS_CONF):
        with materialized(anchor_runs) as materialized_runs:
            shared_runs = materialize(_find_shared_anchor_runs(materialized_runs))
        repeats_df = materialize(_verify_repeats(shared_runs, texts, window))

    *join_keys, runs_col, unique_col = (
        unused_column_name(documents, name) for name in repeats_df.columns
    )
    # A hash join avoids sorting the texts. Its build side is one partition of the much smaller repeats.
    repeats_df = repeats_df.toDF(*join_keys, runs_col, unique_col).hint("shuffle_hash")
    joined_df = documents.withColumns(dict(zip(join_keys, document_key()))).join(
        repeats_df, join_keys, "left"
    )
    input_cols = [F.col("text").cast("binary"), F.col(runs_col), F.col(unique_col)]
    cleaned_col = unused_column_name(documents, f"{report_col.lower()}_rest")
    schema = f"`{cleaned_col}` binary, `{report_col}` {_REPORT_TYPE}"
    cleaned_df = with_arrow_columns(
        joined_df, partial(_strip_repeated_spans, window), input_cols, schema
    )
    text = F.coalesce(F.col(cleaned_col).cast("string"), F.col("text").cast("string"))
    return cleaned_df.withColumn("text", text).drop(
        *join_keys, runs_col, unique_col, cleaned_col
    )


def drop_repeated_passages(documents: DataFrame, window: int) -> DataFrame:
    """Apply `remove_repeats` and drop the rows it emptied, returning only the input columns."""
    report_col = unused_column_name(documents, "repeats")
    report = F.col(report_col)
    should_keep = (report["n_removed"] == 0) | (report["n_removed"] < report["n_words"])
    return (
        remove_repeats(documents, window, report_col)
        .where(should_keep)
        .drop(report_col)
    )
