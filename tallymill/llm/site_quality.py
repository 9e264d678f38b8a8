"""Score document quality by combining a text classifier with host and path priors.

The hierarchical model has three levels: a corpus-wide rate of good documents, host rates shrunk
toward the corpus rate, and path rates shrunk toward their host's rate. The shrinkage strength is
estimated from the data. A path's posterior rate is the prior for its documents, and is updated
with each document's classifier evidence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.llm.classifier import QualityClassifier, log_odds
from tallymill.llm.corpus import null_to_empty
from tallymill.llm.shrinkage import (
    fit_prior,
    merge_sufficient_stats,
    posterior_mean,
    sufficient_stats,
)
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize

# Bound the site prior away from 0 and 1 so that strong text evidence can always override it.
_MIN_PRIOR = 0.001


def classify_documents(
    documents: DataFrame,
    classifier: QualityClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each (`doc_id`, `text`) row. See `pool_evidence` for the output columns.

    Each text is read once in full, with null treated as empty; only the scores are materialized
    and joined. Rows with null or duplicate ids are separate documents. Other columns are ignored.
    """
    scored_df = documents.select(
        "doc_id",
        as_column(host).alias("host"),
        as_column(path).alias("path"),
        classifier.evidence(documents.sparkSession, "text").alias("evidence"),
    )
    return pool_evidence(
        materialize(scored_df, "evidence"), classifier.base_rate, threshold
    )


def pool_evidence(
    scored_df: DataFrame, base_rate: float, threshold: float = 0.5
) -> DataFrame:
    """Combine the `evidence` of each (`doc_id`, `host`, `path`) row with its site's prior.

    `evidence` is a log likelihood ratio, with null treated as 0. The added columns are:

    - `text_quality`: the probability that the document is good, given only text and `base_rate`;
    - `host_quality`, `path_quality`: leave-one-out posterior rates, so a document's own score is
      not double-counted. Sparse paths shrink toward their host, and sparse hosts toward the
      corpus. Rows with a null host get the corpus rate; a null path is treated as empty;
    - `quality`: the probability given both text and site;
    - `kept`: whether `quality` is at least `threshold`.

    Empty input gives empty output.
    """
    evidence = F.coalesce("evidence", F.lit(0.0))
    doc_scores = scored_df.select(
        "doc_id",
        "host",
        null_to_empty("path").alias("path"),
        evidence.alias("evidence"),
        _sigmoid(evidence + log_odds(base_rate)).alias("text_quality"),
    )
    text_quality = F.col("text_quality")
    all_stats = materialize(
        doc_scores.groupBy("host", "path").agg(*sufficient_stats(text_quality)), "paths"
    )
    corpus_mean = posterior_mean(
        F.sum("total"), F.sum("n"), F.lit(base_rate), strength=1.0
    )
    corpus_rate = F.lit(
        all_stats.agg(F.coalesce(corpus_mean, F.lit(base_rate))).first()[0]
    )
    path_stats = all_stats.filter(F.col("host").isNotNull())
    host_stats = materialize(
        path_stats.groupBy("host").agg(*merge_sufficient_stats()), "hosts"
    )

    def leave_one_out_rate(
        stats_col: str, prior_mean: Column, strength: float
    ) -> Column:
        stats = F.col(stats_col)
        return F.coalesce(
            posterior_mean(
                stats["total"] - text_quality, stats["n"] - 1, prior_mean, strength
            ),
            prior_mean,
        )

    host_rate = leave_one_out_rate(
        "on_host", corpus_rate, fit_prior(host_stats).strength
    )
    path_rate = leave_one_out_rate(
        "on_path", host_rate, fit_prior(path_stats, parent="host").strength
    )
    prior = F.greatest(F.lit(_MIN_PRIOR), F.least(path_rate, F.lit(1 - _MIN_PRIOR)))
    quality = _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))

    stats = F.struct("n", "total")
    joined_df = skew_join(
        doc_scores, host_stats.select("host", stats.alias("on_host")), ["host"]
    )
    path_lookup = path_stats.select("host", "path", stats.alias("on_path"))
    return skew_join(
        joined_df, path_lookup, ["host", "path"], keys_from=doc_scores
    ).select(
        "doc_id",
        quality.alias("quality"),
        (quality >= threshold).alias("kept"),
        "text_quality",
        host_rate.alias("host_quality"),
        path_rate.alias("path_quality"),
        "host",
        "path",
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
