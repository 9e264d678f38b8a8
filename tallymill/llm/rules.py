"""Rule-based document quality filtering, with host blocking based on per-host failure rates.

Uses only built-in Spark expressions, so no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, any_of, as_column, record
from tallymill.llm.corpus import WORD, null_to_empty, words
from tallymill.llm.shrinkage import fit_prior, posterior_mean, sufficient_stats
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality rules.

    A document is rejected if it fails a base rule (`min_words` or `max_repeat_percent`). Failing
    any rule counts toward its host's failure rate, and a host is blocked if its estimated rate
    exceeds `max_host_failure_rate`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document is too short or too repetitive, based on its metrics."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return whether a document fails any rule, based on its metrics."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return any_of(
            [
                self.base_failed(),
                F.col("n_symbols") > self.max_symbols_per_word * n_words,
                F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"),
                ~F.col("word_chars").between(
                    min_length * n_words, max_length * n_words
                ),
            ]
        )


def apply_rules(
    documents: DataFrame, host: ColumnOrName, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the text metrics, host status and `kept` flag for each (`doc_id`, `text`) row.

    Each host's failure rate is shrunk toward the global rate with an empirical beta prior, so a
    few bad pages do not block a small host. A document is kept unless it fails a base rule or its
    host is blocked.

    Metrics cover the full text; null or empty text has no words and fails. Rows with a null host
    have no host statistics and are evaluated on their own metrics. Rows with null or duplicate ids
    each count as a separate document. Empty input gives empty output; other columns are ignored.
    """
    metrics = F.inline(F.array(text_metrics("text")))
    metrics_df = documents.select("doc_id", as_column(host).alias("host"), "text")
    metrics_df = metrics_df.select("doc_id", "host", metrics).withColumns(
        {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
    )
    metrics_df = materialize(metrics_df, "measures")
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return skew_join(metrics_df, _evaluate_hosts(metrics_df, rules), ["host"]).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_blocked).alias("kept"),
        "any_failed",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )


def _evaluate_hosts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    with_host_df = metrics_df.filter(F.col("host").isNotNull())
    host_stats = materialize(
        with_host_df.groupBy("host").agg(*sufficient_stats(F.col("any_failed"))),
        "hosts",
    )
    prior = fit_prior(host_stats)
    failure_rate = posterior_mean(
        F.col("total"), F.col("n"), F.lit(prior.mean), prior.strength
    )
    return host_stats.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        (failure_rate > rules.max_host_failure_rate).alias("host_blocked"),
    )


def text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null text.

    - `n_words`, `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: characters matching SYMBOL;
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by a word trigram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(parts: Column) -> Column:
        metrics = {
            "n_words": F.size(parts["words"]),
            "word_chars": F.length(F.concat_ws("", parts["words"])),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(parts["lines"]),
            "n_dup_lines": F.size(parts["lines"])
            - F.size(F.array_distinct(parts["lines"])),
            "n_repeat_words": _count_repeated_words(parts["words"]),
        }
        return record(**{name: count.cast("long") for name, count in metrics.items()})

    return _evaluate_once(record(words=words(text), lines=lines), compute_metrics)


def _count_repeated_words(text_words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent in O(n log n)."""
    last_start = F.size(text_words) - _WINDOW_WORDS

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *[text_words[start + offset] for offset in range(_WINDOW_WORDS)]
        )
        return record(run=ngram, start=start)

    def count_covered_words(ngrams: Column) -> Column:
        def get_positions(i: Column) -> Column:
            starts = [ngrams[i - 1]["start"], ngrams[i]["start"]]
            return F.array(
                *[start + offset for start in starts for offset in range(_WINDOW_WORDS)]
            )

        indices = F.sequence(F.lit(1), last_start)
        duplicate_indices = F.filter(
            indices, lambda i: ngrams[i]["run"] == ngrams[i - 1]["run"]
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicate_indices, get_positions)))
        )

    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_ngram))
    return F.when(
        last_start > 0, _evaluate_once(ngrams, count_covered_words)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per reference or lambda call."""
    return F.transform(F.array(value), func)[0]
