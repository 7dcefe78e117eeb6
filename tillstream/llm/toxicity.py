"""Toxicity scoring using a clause grammar and an insult lexicon learned from labels."""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from tillstream.llm.abuse_grammar import (
    SEED_INSULTS,
    STEM_LENGTHS,
    STEM_WILDCARD,
    UNAIMED_INSULT,
    ClauseMatcher,
    Match,
)
from tillstream.llm.batches import map_texts, mask_unmatched_texts
from tillstream.llm.frames import (
    sample_labels,
    text_of,
    unique_column_name,
    materialize_df,
)

TOXICITY_THRESHOLD = 0.7
PRIOR_LOG_ODDS = -4.0
# Texts with more characters than this are penalized, as they accumulate more benign matches.
_SHORT_TEXT_LENGTH = 500
SEED_LEXICON = {
    word: weight for weight, words in SEED_INSULTS.items() for word in words.split()
}
# Minimum lift in the odds of toxicity, and minimum log-likelihood ratio, for a candidate term.
_LEAST_LIFT, _LEAST_SIGNIFICANCE = 3.0, 6.0
# L1 penalty: the log-likelihood gain required per unit that a term's weight moves from its prior.
# Seed insults have a lower penalty, so a document's toxicity is attributed to them first.
_PENALTY, _SEED_PENALTY = 0.25, 0.05
_FITTING_STEPS = 2000
_MATCH_FIELDS = "start: int, end: int, word: string, pattern: string, evidence: double"


def score_toxicity(
    docs: DataFrame, lexicon: Mapping[str, float] = SEED_LEXICON
) -> DataFrame:
    """Add or replace ``score`` (0 to 1), ``predicted`` and the matched ``clauses`` of ``text``.

    Matched clauses add their evidence to the prior log odds. Each word contributes its strongest
    match, scaled by its log term frequency. A long text needs more weak matches than a short one,
    but one strong match is always enough. Null, empty or unmatched text scores the prior, 0.018.
    Rows are scored independently, without a shuffle; duplicate rows are kept and other columns
    pass through.
    """
    matcher = ClauseMatcher(lexicon)
    trigger_pattern = matcher.trigger_pattern()

    def score_batch(texts: pa.Array) -> list[tuple]:
        batch_matches = [
            list(matcher.matches(text))
            for text in mask_unmatched_texts(trigger_pattern, texts)
        ]
        lengths = pc.utf8_length(texts).to_pylist()
        return [
            (_toxicity_score(matches, length), matches)
            for matches, length in zip(batch_matches, lengths, strict=True)
        ]

    result_col = unique_column_name(docs, "result")
    result_schema = f"score double, clauses array<struct<{_MATCH_FIELDS}>>"
    scored_df = docs.withColumn(
        result_col, map_texts(score_batch, text_of("text"), result_schema)
    )
    new_columns = {
        "score": col(result_col)["score"],
        "predicted": (col(result_col)["score"] >= TOXICITY_THRESHOLD).cast("int"),
        "clauses": col(result_col)["clauses"],
    }
    return scored_df.withColumns(new_columns).drop(result_col)


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_terms: int = 1_000,
) -> dict[str, float]:
    """Reweight and extend the seed lexicon using the ``toxic`` column of ``labels``.

    From a sample of at most ``max_labelled`` labelled documents, Spark selects the ``max_terms``
    words and stems most associated with toxicity. A sparse logistic regression then fits their
    weights and drops redundant terms, such as the rare words of a heavily duplicated toxic
    document. If the labels don't include both classes, the seed lexicon is returned unchanged.
    """
    sampled_labels_df = sample_labels(labels, "toxic", max_labelled)
    words = regexp_extract_all(lower(text_of("text")), lit(r"\p{L}+"), 0).alias("words")
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    sample_df = materialize_df(
        labelled_df.select("doc_id", "label", F.length("text").alias("chars"), words)
    )
    doc_words_df = sample_df.withColumn("word", explode(array_distinct("words")))
    counts_by_label = dict(doc_words_df.groupBy("label").count().collect())
    if len(counts_by_label) < 2:
        return dict(SEED_LEXICON)

    terms_df = materialize_df(
        _select_candidate_terms(
            doc_words_df,
            counts_by_label[True] / sum(counts_by_label.values()),
            max_terms,
        )
    )
    term_counts = _term_counts(sample_df, terms_df).toArrow()
    lexicon = SEED_LEXICON | _fit_term_weights(
        term_counts.sort_by([("term", "ascending"), ("doc_id", "ascending")])
    )
    return {term: weight for term, weight in lexicon.items() if weight > 0}


def _expand_terms(word_col: str) -> Column:
    """Explode a word into itself and its stems, with null for any stem longer than the word."""
    stems = [
        when(
            F.length(word_col) >= length,
            concat(left(word_col, lit(length)), lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    return explode(array(word_col, *stems))


def _select_candidate_terms(
    doc_words_df: DataFrame, base_rate: float, max_terms: int
) -> DataFrame:
    word_counts_df = doc_words_df.groupBy("word").agg(
        count_if("label").alias("toxic"), F.count("*").alias("n")
    )
    by_term = (
        word_counts_df.withColumn("term", _expand_terms("word"))
        .dropna()
        .groupBy("term")
    )
    n_toxic, n = F.sum("toxic"), F.sum("n")

    def log_likelihood_ratio(count: Column, rate: float) -> Column:
        return coalesce(count * log(count / n / rate), lit(0.0))

    significance = log_likelihood_ratio(n_toxic, base_rate) + log_likelihood_ratio(
        n - n_toxic, 1 - base_rate
    )
    has_min_lift = n_toxic * (1 - base_rate) >= _LEAST_LIFT * base_rate * (n - n_toxic)
    scored_df = by_term.agg(when(has_min_lift, significance).alias("significance"))
    is_seed = col("term").isin(*SEED_LEXICON)
    candidates_df = scored_df.filter(
        is_seed | (col("significance") >= _LEAST_SIGNIFICANCE)
    )
    ranked_df = candidates_df.orderBy(is_seed.desc(), desc("significance"), "term")
    return ranked_df.limit(len(SEED_LEXICON) + max_terms)


def _term_counts(sample_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Compute per-document frequencies for a bounded set of terms, log-scaled as in scoring."""

    def stem_prefix(column: str) -> Column:
        return left(column, lit(STEM_LENGTHS[0]))

    words_df = sample_df.select(
        "doc_id", "label", "chars", explode("words").alias("word")
    )
    candidates_df = words_df.join(
        broadcast(terms_df), stem_prefix("word") == stem_prefix("term"), "left_semi"
    )
    word_counts_df = candidates_df.groupBy(*words_df.columns).agg(
        (1 + log(F.count("*"))).alias("count")
    )
    matched_df = word_counts_df.withColumn("term", _expand_terms("word")).join(
        broadcast(terms_df), "term"
    )
    return matched_df.groupBy("doc_id", "label", "chars", "term").agg(
        F.sum("count").alias("count")
    )


def _fit_term_weights(term_counts: pa.Table) -> dict[str, float]:
    """Fit a non-negative, L1-regularized logistic regression by greedy coordinate descent."""
    terms, term_indices = np.unique(term_counts["term"].to_numpy(), return_inverse=True)
    _, doc_indices = np.unique(term_counts["doc_id"].to_numpy(), return_inverse=True)
    features = UNAIMED_INSULT * term_counts["count"].to_numpy()
    labels = term_counts["label"].to_numpy()
    length_penalties = _length_penalty(term_counts["chars"].to_numpy())
    seed_weights = np.array([SEED_LEXICON.get(term, 0.0) for term in terms])
    # A seed term's prior is its seed weight plus its smoothed toxic vs. non-toxic log odds.
    odds = (1 + np.bincount(term_indices, labels)) / (
        1 + np.bincount(term_indices, ~labels)
    )
    priors = np.where(seed_weights > 0, np.maximum(seed_weights + np.log(odds), 0), 0)
    weights = priors.copy()
    l1_penalties = np.where(seed_weights > 0, _SEED_PENALTY, _PENALTY)
    for _ in range(_FITTING_STEPS if len(terms) else 0):
        probs = _to_probability(
            np.bincount(doc_indices, features * weights[term_indices])[doc_indices]
            - length_penalties
        )
        gradient = np.bincount(term_indices, features * (labels - probs))
        curvature = (
            np.bincount(term_indices, features**2 * probs * (1 - probs)) + l1_penalties
        )
        offset = weights + gradient / curvature - priors
        target = priors + np.sign(offset) * np.maximum(
            np.abs(offset) - l1_penalties / curvature, 0
        )
        proposed = np.clip(np.maximum(target, 0), weights - 0.5, weights + 0.5)
        step = proposed - weights
        l1_delta = np.abs(proposed - priors) - np.abs(weights - priors)
        gains = gradient * step - curvature * step**2 / 2 - l1_penalties * l1_delta
        if gains.max() < 1e-3:
            break
        weights[gains.argmax()] = proposed[gains.argmax()]
    return dict(zip(terms, weights.tolist(), strict=True))


def _toxicity_score(matches: Sequence[Match], text_length: int) -> float:
    max_evidence = {
        match.word: match.evidence
        for match in sorted(matches, key=lambda m: m.evidence)
    }
    word_counts = Counter(match.word for match in matches)
    total = sum(
        max_evidence[word] * (1 + np.log(count)) for word, count in word_counts.items()
    )
    return _to_probability(
        max(0.0, total - _length_penalty(text_length), *max_evidence.values())
    )


def _length_penalty(text_length: np.ndarray | int) -> np.ndarray | float:
    return np.log(np.maximum(1.0, text_length / _SHORT_TEXT_LENGTH))


def _to_probability(evidence: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-PRIOR_LOG_ODDS - evidence))
