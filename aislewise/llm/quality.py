"""Quality filtering: remove per-host boilerplate lines and reject low-content documents.

Boilerplate such as menus, footers and notices is detected by its document frequency within a host.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from aislewise.functions.planning import with_optimizer_barrier
from aislewise.llm.batches import (
    to_list_array,
    interval_mask,
    map_texts,
    concat_ranges,
    segment_sums,
)
from aislewise.llm.corpus import (
    KEY,
    wrap_rows,
    key_columns,
    sanitized_text,
    unwrap_rows,
    join_decisions,
)
from aislewise.llm.words import Words
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import staged

# Characters that are typical of markup and code rather than of prose.
SYMBOLS = b"#*$%&|<>"

# Lines are normalized for comparison: lowercased, digits zeroed, whitespace and punctuation removed.
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_IGNORED_BYTES = (string.whitespace + string.punctuation).encode()

_PROFILE_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint, "
    "n_dup_lines bigint, lines array<struct<number: int, line_hash: bigint, words: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering lines and documents.

    A line is removed if it appears in more than ``max_line_documents`` of a host's documents and in
    more than ``max_line_share`` of them. A document fails the base rules if it has fewer than
    ``min_words`` words, or if more than ``max_repeat_percent`` of them are in duplicate n-grams of
    ``repeat_window`` words. It is flagged as ``depleted`` if line removal leaves fewer than
    ``min_words`` words or drops more than ``max_removed_percent`` of its words.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_removed_percent: int = 50


def judge(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute quality metrics and flags for each row (``doc_id``, ``text``, the ``host`` column).

    In addition to the metrics, returns the zero-based line numbers in ``removed_lines``, their word
    count in ``removed_words``, and the flags ``base_failed``, ``depleted`` and ``kept``.

    Documents are identified by text: duplicate rows and exact copies count once and get the same
    result, so a page that was merely crawled many times is left for deduplication. A null text has
    no words and fails. Null hosts form one host, and ids do not affect the result. Texts are never
    truncated. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    texts = docs.select(
        "doc_id", *key_columns(), F.xxhash64(host).alias("host"), sanitized_text()
    )
    profiles = staged(
        map_texts(texts, partial(_profile_texts, rules.repeat_window), _PROFILE_SCHEMA)
    )
    boilerplate = _find_boilerplate_lines(profiles, rules)

    num_words = F.col("n_words")
    num_removed = F.col("removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    exceeds_removal_limit = 100 * num_removed > rules.max_removed_percent * num_words
    is_low_content = exceeds_removal_limit | (num_words - num_removed < rules.min_words)
    return (
        lookup_join(
            profiles.drop("lines"),
            boilerplate,
            ["host", "digest"],
            "left",
            has_copies=True,
        )
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
        .withColumn("removed_words", F.coalesce(num_removed, F.lit(0)))
        .withColumn("base_failed", (num_words < rules.min_words) | is_repetitive)
        .withColumn("depleted", (num_removed > 0) & is_low_content)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def clean(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``judge``, with boilerplate removed and all columns preserved."""
    join_keys = [*KEY, "host"]
    accepted = staged(
        judge(docs, rules, host)
        .filter("kept")
        .select(*join_keys, "removed_lines")
        .distinct()
    )
    keyed_docs = wrap_rows(docs).withColumn("host", F.xxhash64(F.col("row")[host]))
    rows = join_decisions(keyed_docs, accepted, join_keys, stored=True)

    text = F.col("row.text")
    removed_lines = F.col("removed_lines")
    lines = F.col("lines")
    split_lines = with_optimizer_barrier(
        F.when(F.size(removed_lines) > 0, F.split(text, "\n"))
    )
    retained_indices = F.array_except(F.transform(lines, lambda _, i: i), removed_lines)
    cleaned_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    return unwrap_rows(
        rows.withColumn("lines", split_lines), F.coalesce(cleaned_text, text)
    )


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines above the frequency thresholds for each affected (host, text) pair."""
    unique_docs = staged(
        profiles.select("host", "digest", "lines").dropDuplicates(["host", "digest"])
    )
    hashes = F.explode(F.array_distinct("lines.line_hash")).alias("line_hash")
    line_counts = (
        unique_docs.select("host", hashes).groupBy("host", "line_hash").count()
    )
    candidates = staged(line_counts.filter(F.col("count") > rules.max_line_documents))
    host_counts = unique_docs.groupBy("host").agg(F.count("*").alias("documents"))
    exceeds_share = F.col("count") > rules.max_line_share * F.col("documents")
    boilerplate = staged(
        lookup_join(candidates, host_counts, ["host"])
        .filter(exceeds_share)
        .select("host", "line_hash")
    )

    lines = unique_docs.select("host", "digest", F.inline("lines"))
    return (
        lookup_join(lines, boilerplate, ["host", "line_hash"], "left_semi")
        .groupBy("host", "digest")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )


def _profile_texts(window: int, texts: pa.Array) -> list:
    words = Words(texts)
    codes, vocabulary = words.coded()
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS)).take(words.data)
    )
    return [
        words.counts,
        segment_sums(pc.utf8_length(vocabulary).to_numpy()[codes], words.bounds),
        np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        segment_sums(_in_repeated_window(words, codes, window), words.bounds),
        *_profile_lines(texts, words),
    ]


def _in_repeated_window(words: Words, codes: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the words in n-grams of size ``window`` that repeat within their text."""
    ngram_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    group_ids = words.owners()[starts]
    # Group n-grams by prefix, one word at a time; most are unique after two or three words.
    for offset in range(window):
        prefix_keys = group_ids * len(words) + codes[starts + offset]
        _, group_ids, counts = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    return interval_mask(starts, starts + window, len(words))


def _profile_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's duplicate line count and per-line metadata, ignoring blank lines."""
    split_lines = pc.split_pattern(texts, "\n")
    line_ends = np.flatnonzero(words.data == ord("\n"))
    words_per_line = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    nonblank_idx = np.flatnonzero(words_per_line)
    lines = split_lines.flatten().take(nonblank_idx)
    doc_idx = pc.list_parent_indices(split_lines).to_numpy()[nonblank_idx]
    line_counts = np.bincount(doc_idx, minlength=len(texts))

    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    unique_line_docs = np.unique(line_codes * len(texts) + doc_idx) % len(texts)
    lowercased = pc.utf8_lower(lines).cast(pa.binary()).to_pylist()
    hashes = [
        xxh3_64_intdigest(line.translate(_DIGITS_TO_ZERO, _IGNORED_BYTES))
        for line in lowercased
    ]
    line_numbers = nonblank_idx - split_lines.offsets.to_numpy()[doc_idx]
    fields = [
        line_numbers,
        np.array(hashes, np.uint64).view(np.int64),
        words_per_line[nonblank_idx],
    ]
    line_structs = pa.StructArray.from_arrays(fields, ["number", "line_hash", "words"])
    return line_counts - np.bincount(
        unique_line_docs, minlength=len(texts)
    ), to_list_array(line_structs, line_counts)
