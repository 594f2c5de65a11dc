"""Test the quality rules against an in-memory reference implementation."""

import re
import string
from collections import Counter, defaultdict

from aislewise.llm import quality, queries, queries_sql
from aislewise.llm.quality import QualityRules
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashes,
    words_of,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed "
    "removed_lines removed_words kept"
).split()
FOOTER = "Subscribe to our newsletter, and follow us for all the latest news of 2024!"


def normalise_line(line: str) -> str:
    ignored = string.whitespace + string.punctuation
    return re.sub(
        "[0-9]", "0", "".join(char for char in line.lower() if char not in ignored)
    )


def brute_force(docs: list[tuple], rules: QualityRules) -> list[tuple]:
    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for _, text, host in docs:
        texts_by_host[host].add(text)
        for line in filter(words_of, (text or "").split("\n")):
            texts_by_line[host, normalise_line(line)].add(text)

    def compute_metrics(doc_id, text, host) -> tuple:
        words = words_of(text)
        lines = (text or "").split("\n")
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
        nonblank = {number: line for number, line in enumerate(lines) if words_of(line)}
        limit = max(
            rules.max_line_documents, rules.max_line_share * len(texts_by_host[host])
        )
        removed_lines = [
            n
            for n, line in nonblank.items()
            if len(texts_by_line[host, normalise_line(line)]) > limit
        ]
        removed_words = sum(len(words_of(lines[number])) for number in removed_lines)
        base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        is_kept = (
            not base_failed
            and len(words) - removed_words >= 20
            and 2 * removed_words <= len(words)
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        base_metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(nonblank) - len(set(nonblank.values())),
        )
        return (
            doc_id,
            *base_metrics,
            len(repeated_positions),
            base_failed,
            removed_lines,
            removed_words,
            is_kept,
        )

    return [compute_metrics(*doc) for doc in docs]


def test_metrics_and_verdicts_match_brute_force(any_corpus):
    rules = QualityRules(max_line_documents=2)
    expected = brute_force(rows(any_corpus.select("doc_id", "text", "source")), rules)
    assert_same_rows(quality.judge(any_corpus, rules).select(*METRIC_COLUMNS), expected)


def test_footer_is_removed_only_from_host_that_repeats_it(spark):
    variants = [FOOTER, FOOTER.upper(), FOOTER.replace("2024", "1999"), f"  {FOOTER} "]
    pages = [(i, f"{generate_prose(i)}\n{variants[i % 4]}", "busy") for i in range(8)]
    other_pages = [
        (8, f"{generate_prose(8)}\n{FOOTER}", "quiet"),
        (9, f"{FOOTER}\nOnly these seven words are its own.", "busy"),
    ]
    docs = with_clashes(documents(spark, pages + other_pages))

    cleaned = quality.clean(docs)
    assert cleaned.columns == docs.columns
    texts = {**{i: generate_prose(i) for i in range(8)}, 8: other_pages[0][1]}
    expected = [(doc_id, text, len(text), "extra") for doc_id, text in texts.items()]
    assert_same_rows(cleaned.select("doc_id", "text", "n_chars", "host"), expected)
    depleted = quality.judge(docs).filter("depleted")
    assert rows(depleted.select("doc_id", "base_failed")) == [(9, False)]


def test_exact_duplicates_are_not_boilerplate(spark, no_broadcast):
    docs = documents(
        spark, [(i, generate_prose(0 if i % 3 else i)) for i in range(900)]
    )
    assert_same_rows(quality.clean(docs), docs)


def test_clean_keeps_rows_that_pass_quality_rules(spark):
    docs = documents(spark, edge_case_rows())
    verdicts = brute_force(edge_case_rows(), QualityRules())
    expected = [row for row, verdict in zip(edge_case_rows(), verdicts) if verdict[-1]]
    assert_same_rows(quality.clean(docs).select("doc_id", "text", "source"), expected)


def test_query_metrics_match_sql(spark, sample_shop):
    metrics = queries.quality_verdicts(spark, sample_shop).select(*METRIC_COLUMNS[:7])
    assert_matches_sql(metrics, sample_shop, queries_sql.QUALITY_MEASURES)
