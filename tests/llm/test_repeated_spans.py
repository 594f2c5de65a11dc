"""Test substring deduplication against a brute-force enumeration of sentence spans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from aislewise.llm.repeated_spans import SpanRule, deduplicate, remove_repeated_spans
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, generate_prose, with_clashes, words_of

PASSAGE = generate_prose(100, 7).replace("\n", " ")


def split_sentences(text: str | None) -> list[tuple[str, ...]]:
    sentences = []
    for line in (text or "").split("\n"):
        sentences.append(())
        for word in words_of(line):
            sentences[-1] += (word,)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append(())
    return [sentence for sentence in sentences if sentence]


def brute_force(docs, rule: SpanRule) -> list[tuple]:
    """Deduplicate every qualifying span, up to 30 sentences beyond the minimum length."""
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_docs = rows(docs.select("doc_id", "text").orderBy(*sort_keys))
    seen, results = set(), {}
    for doc in dict.fromkeys(sorted_docs):
        sentences, removed = split_sentences(doc[1]), set()
        for first in range(len(sentences)):
            n_words = n_spans = 0
            for last in range(first, len(sentences)):
                n_words += len(sentences[last])
                meets_minimums = (
                    last - first + 1 >= rule.sentences and n_words >= rule.min_words
                )
                if meets_minimums or n_words >= rule.long_words:
                    span = tuple(sentences[first : last + 1])
                    n_spans = n_spans + 1
                    removed.update(range(first, last + 1) if span in seen else ())
                    seen.add(span)
                if n_spans > 30:
                    break
        remaining_words = [
            word
            for i, sentence in enumerate(sentences)
            if i not in removed
            for word in sentence
        ]
        n_removed_words = len(words_of(doc[1])) - len(remaining_words)
        results[doc] = (
            doc[0],
            remaining_words,
            len(sentences),
            len(removed),
            n_removed_words,
        )
    return [results[doc] for doc in sorted_docs]


def tokenized_rows(df) -> list[tuple]:
    return [(doc_id, words_of(text), *counts) for doc_id, text, *counts in rows(df)]


def test_deduplication_matches_brute_force(any_corpus):
    assert_same_rows(
        tokenized_rows(deduplicate(any_corpus)), brute_force(any_corpus, SpanRule())
    )


@pytest.mark.parametrize(
    ("rule", "partitions"),
    [(SpanRule(), 1), (SpanRule(2, 1, 99), 7), (SpanRule(4, 25, 28), 4)],
)
def test_random_sentences_match_brute_force_regardless_of_partitioning(
    spark, rule, partitions
):
    rng = random.Random(0)
    sentence_pool = [generate_prose(seed, 1) for seed in range(6)] + ["No.", "(Yes!)"]
    docs = documents(
        spark, [(i, " ".join(rng.choices(sentence_pool, k=12))) for i in range(60)]
    )
    actual = deduplicate(docs.repartition(partitions), rule)
    assert_same_rows(tokenized_rows(actual), brute_force(docs, rule))


def test_keeps_only_first_occurrence_of_passage(spark):
    first_text = f" {generate_prose(1)}\t{PASSAGE}\n\n"
    prefix = generate_prose(2)
    suffix = generate_prose(3)
    texts = {
        1: first_text,
        2: f"{prefix}\n{PASSAGE} {suffix}",
        3: PASSAGE,
        4: None,
        5: "",
    }
    texts |= dict.fromkeys([6, 7], "Yes. No. Yes.")
    docs = with_clashes(documents(spark, list(texts.items())))

    cleaned = remove_repeated_spans(docs)
    assert cleaned.columns == docs.columns
    del texts[3]
    texts[2] = f"{prefix}\n{suffix}"
    lengths = {i: len(text) for i, text in texts.items() if text is not None}
    expected = [(i, text, lengths.get(i), "extra") for i, text in texts.items()]
    assert_same_rows(cleaned.select("doc_id", "text", "n_chars", "spans"), expected)


def test_shared_passage_is_removed_from_all_but_one_document(spark):
    docs = documents(
        spark, [(i, f"{generate_prose(i + 200, 2)} {PASSAGE}") for i in range(2000)]
    )
    result = deduplicate(docs.repartition(8))
    removal_stats = result.groupBy("removed_words").agg(F.count("*"), F.min("doc_id"))
    assert_same_rows(removal_stats, [(0, 1, 0), (len(words_of(PASSAGE)), 1999, 1)])
