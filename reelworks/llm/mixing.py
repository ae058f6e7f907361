"""Resample a corpus to target mixture weights, using probabilistic domain assignments for each document."""

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reelworks.llm.batches import (
    to_matrix,
    build_list_array,
    split_batches_by_text_size,
)
from reelworks.llm.corpus import (
    broadcast_if_small,
    join_documents,
    document_key_ddl,
    select_keyed_texts,
    sample_labelled_texts,
    stored,
)
from reelworks.llm.terms import count_terms, lookup_term_indices, split_terms
from reelworks.sources.scratch import IterationCheckpointer

_log = logging.getLogger(__name__)

MAX_DOMAINS = 256

# Each document counts once across domains and once across sources, so any step size below 1 converges.
_STEP_SIZE = 0.75


class DomainClassifier(NamedTuple):
    """Multinomial naive Bayes model. ``log_likelihoods`` has a row per domain and a column per vocabulary term."""

    domains: list[str]
    log_priors: np.ndarray
    vocabulary: pa.Array
    log_likelihoods: np.ndarray


def train_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> DomainClassifier:
    """Train a domain classifier on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``domain``).

    The features are the top ``max_terms`` terms by document frequency. If there are no valid labels,
    the classifier has the single domain "unknown".
    """
    labels = labels.withColumn("domain", col("domain").cast("string"))
    examples = sample_labelled_texts(documents, labels, "domain", max_examples)
    label_counts = dict(
        examples.groupBy("label").count().orderBy("label").take(MAX_DOMAINS + 1)
    ) or {"unknown": 1}
    if len(label_counts) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
    term_counts = count_terms(
        examples.withColumn(
            "label", array_position(lit(list(label_counts)), col("label")) - 1
        )
    )
    by_domain = [
        expr(f"sum(if(label = {index}, occurrences, 0))")
        for index in range(len(label_counts))
    ]
    term_stats = term_counts.groupBy("term").agg(
        array(*by_domain).alias("counts"), F.sum("texts").alias("texts")
    )
    top_terms = term_stats.orderBy(desc("texts"), "term").take(max_terms)
    smoothed = (
        1.0
        + np.array([row.counts for row in top_terms]).reshape(-1, len(label_counts)).T
    )
    return DomainClassifier(
        domains=list(label_counts),
        log_priors=np.log(list(label_counts.values())),
        vocabulary=pa.array([row.term for row in top_terms], pa.string()),
        log_likelihoods=np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
    )


def predict_domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return each row's ``document`` key, ``source``, word count (``tokens``) and ``posteriors`` in domain order.

    Words are not independent, so the log-likelihood of n words is divided by sqrt(n). This keeps a short or
    mixed text spread across several domains. A text with no in-vocabulary words gets the priors.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(classifier))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        domains, log_priors, vocabulary, log_likelihoods = broadcast_model.value
        for batch in split_batches_by_text_size(batches):
            rows, words = split_terms(batch["text"])
            token_counts = np.bincount(rows, minlength=len(batch))
            rows, terms = lookup_term_indices(rows, words, vocabulary)
            scores = np.column_stack(
                [
                    np.bincount(rows, log_probs[terms], len(batch))
                    for log_probs in log_likelihoods
                ]
            )
            logits = log_priors + scores / np.sqrt(np.maximum(token_counts, 1))[:, None]
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            posteriors = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
            posterior_lists = build_list_array(
                np.arange(len(batch)).repeat(len(domains)), posteriors, len(batch)
            )
            passthrough_columns = {name: batch[name] for name in ("document", "source")}
            yield pa.record_batch(
                passthrough_columns
                | {"tokens": token_counts, "posteriors": posterior_lists}
            )

    texts = select_keyed_texts(documents, col("source").cast("string"))
    return texts.mapInArrow(
        classify,
        f"{document_key_ddl(texts)}, source string, tokens long, posteriors array<double>",
    )


def fit_sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float] | None = None,
    source_weights: Mapping[str, float] | None = None,
    budget: float = 0.5,
    max_rate: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Fit a sampling rate for each row so that the mixture matches the target weights.

    Returns each row's ``document`` key, ``source``, ``tokens``, ``posteriors`` by domain, ``rate`` and
    number of sampled ``copies``.

    The target size is ``budget`` times the corpus's token count, split across domains and across sources
    by weight. A group omitted from the given weights has a target of zero. By default, each domain or
    source is weighted by the square root of its token count, which upweights small groups.

    Rates in [0, ``max_rate``] minimise the squared errors between expected and target tokens, each
    normalised by the group's token count; infeasible targets get the closest fit. Each step of projected
    gradient descent is one aggregation over all rows and yields one gradient per group. Source gradients
    stay in a DataFrame that is joined to the rows, so the number of sources is unbounded. Tasks replay
    the gradients to recompute their rows' rates. A row is sampled ``rate`` times on average, using a hash of its key.

    Null and empty texts have no tokens and do not affect the fit. A null source is its own group.
    Duplicate rows each count, and share a random draw. Other columns are ignored. Empty input gives empty output.
    """
    if budget <= 0 or max_rate <= 0:
        raise ValueError("the budget and the highest rate must be above 0")
    if unknown := sorted((domain_weights or {}).keys() - set(classifier.domains)):
        raise ValueError(f"the classifier knows no domain {', '.join(unknown)}")
    for weights in (domain_weights, source_weights):
        if weights and (min(weights.values()) < 0 or not any(weights.values())):
            raise ValueError("weights must not be negative, nor all zero")
    predictions = stored(predict_domain_posteriors(documents, classifier))
    domain_tokens, targets = _compute_domain_targets(
        predictions, classifier.domains, domain_weights, budget
    )
    sources = _compute_source_targets(predictions, source_weights, budget).withColumn(
        "gradients", array().cast("array<double>")
    )

    history, checkpointer = _DescentHistory(
        min(budget, max_rate), max_rate, ()
    ), IterationCheckpointer(stored)
    residual = col("expected") - col("target")
    exceeds_tolerance = col("moved") > tolerance * budget * col("supply")
    for step in range(max_steps):
        totals = checkpointer.advance(
            history.totals(predictions, sources, len(domain_tokens))
        )
        by_domain = collect_list(
            when(isnotnull("domain"), struct("domain", "expected", "moved"))
        )
        domain_sums, max_source_residual, sources_changed = totals.agg(
            by_domain, F.max(F.abs(residual)), F.max(exceeds_tolerance)
        ).first()
        expected, token_deltas = np.zeros((2, len(domain_tokens)))
        for domain, *sums in domain_sums:
            expected[domain], token_deltas[domain] = sums
        max_residual = max(np.abs(expected - targets).max(), max_source_residual or 0)
        _log.info(
            "after %d steps the largest gap to a target is %.0f tokens",
            step,
            max_residual,
        )
        if (
            step
            and not sources_changed
            and (token_deltas <= tolerance * budget * domain_tokens).all()
        ):
            sources = totals.where(isnull("domain"))
            break
        # Round away floating-point differences from summation order to keep the steps deterministic.
        gradient = np.round((expected - targets) / np.maximum(domain_tokens, 1), 9)
        history = history._replace(gradients=(*history.gradients, gradient))
        source_gradients = array_append(
            "gradients", F.round(residual / greatest("supply", lit(1)), 9)
        )
        sources = totals.where(isnull("domain")).withColumn(
            "gradients", source_gradients
        )

    def compute_rates(posteriors: pa.Array, gradients: pa.Array) -> pa.Array:
        return pa.array(history.replay(to_matrix(posteriors), to_matrix(gradients))[0])

    uniform_draw = pmod(xxhash64("document", lit(seed)), lit(1 << 40)) / (1 << 40)
    with_rates = _with_gradients(predictions, sources).withColumn(
        "rate", arrow_udf(compute_rates, "double")("posteriors", "gradients")
    )
    return with_rates.select(
        "document",
        "source",
        "tokens",
        map_from_arrays(lit(classifier.domains), "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform_draw).cast("int").alias("copies"),
    )


def sample_mixture(
    documents: DataFrame, classifier: DomainClassifier, **options
) -> DataFrame:
    """Return each row, with all its columns, once per copy sampled by ``fit_sampling_rates``."""
    copy_counts = stored(
        fit_sampling_rates(documents, classifier, **options)
        .select("document", "copies")
        .distinct()
    )
    copies = explode(sequence(lit(1), "copies"))
    return (
        join_documents(documents, copy_counts.where("copies > 0"), "inner")
        .select("row", copies)
        .select("row.*")
    )


class _DescentHistory(NamedTuple):
    """Gradient descent history: the initial rate for all rows and each step's per-domain gradient."""

    start: float
    max_rate: float
    gradients: tuple[np.ndarray, ...]

    def replay(
        self, posteriors: np.ndarray, source_gradients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows' rates after and before the last step. ``source_gradients`` has a column per step."""
        rates = previous_rates = np.full(len(posteriors), self.start, np.float64)
        for domain_gradient, source_gradient in zip(
            self.gradients, source_gradients.T, strict=True
        ):
            gradient = posteriors @ domain_gradient + source_gradient
            rates, previous_rates = (
                np.clip(rates - _STEP_SIZE * gradient, 0, self.max_rate),
                rates,
            )
        return rates, previous_rates

    def totals(
        self, predictions: DataFrame, sources: DataFrame, num_domains: int
    ) -> DataFrame:
        """Sum ``expected`` tokens and their absolute change in the last step (``moved``), per source and per domain."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            columns = ["domain", "source", "expected", "moved"]
            for batch in batches:
                posteriors = to_matrix(batch["posteriors"])
                rates, previous_rates = self.replay(
                    posteriors, to_matrix(batch["gradients"])
                )
                tokens = batch["tokens"].to_numpy() * [
                    rates,
                    np.abs(rates - previous_rates),
                ]
                encoded = batch["source"].dictionary_encode(null_encoding="encode")
                names = encoded.dictionary
                by_source = [
                    np.bincount(encoded.indices.to_numpy(), metric) for metric in tokens
                ]
                by_domain = tokens @ posteriors
                yield pa.record_batch(
                    [pa.nulls(len(names), pa.int64()), names, *by_source], columns
                )
                yield pa.record_batch(
                    [
                        np.arange(num_domains),
                        pa.nulls(num_domains, names.type),
                        *by_domain,
                    ],
                    columns,
                )

        inputs = _with_gradients(predictions, sources).select(
            "source", "tokens", "posteriors", "gradients"
        )
        partial_sums = inputs.mapInArrow(
            compute_partial_sums,
            "domain long, source string, expected double, moved double",
        )
        passthrough_columns = ["supply", "target", "gradients"]
        combined = partial_sums.unionByName(
            sources.select("source", *passthrough_columns), allowMissingColumns=True
        )
        return combined.groupBy("domain", "source").agg(
            *(F.sum(name).alias(name) for name in ("expected", "moved")),
            *(
                first(name, ignorenulls=True).alias(name)
                for name in passthrough_columns
            ),
        )


def _with_gradients(predictions: DataFrame, sources: DataFrame) -> DataFrame:
    source_gradients = broadcast_if_small(
        sources.select(col("source").alias("name"), "gradients")
    )
    return predictions.join(
        source_gradients, col("source").eqNullSafe(col("name"))
    ).drop("name")


def _compute_domain_targets(
    predictions: DataFrame,
    domains: list[str],
    weights: Mapping[str, float] | None,
    budget: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the available and target token counts for each domain."""
    shares = predictions.select(
        "tokens", posexplode("posteriors").alias("domain", "share")
    )
    domain_tokens = np.zeros(len(domains))
    for domain, tokens in (
        shares.groupBy("domain").agg(F.sum(col("tokens") * col("share"))).collect()
    ):
        domain_tokens[domain] = tokens
    raw_weights = (
        np.array([weights.get(name, 0.0) for name in domains])
        if weights
        else np.sqrt(domain_tokens)
    )
    return domain_tokens, budget * domain_tokens.sum() * raw_weights / (
        raw_weights.sum() or 1
    )


def _compute_source_targets(
    predictions: DataFrame, weights: Mapping[str, float] | None, budget: float
) -> DataFrame:
    """Return the available (``supply``) and ``target`` token counts for each ``source``."""
    sources = stored(predictions.groupBy("source").agg(F.sum("tokens").alias("supply")))
    weight = sqrt("supply")
    total_tokens, total_weight = sources.agg(F.sum("supply"), F.sum(weight)).first()
    if weights:
        weight_rows = [(name, float(value)) for name, value in weights.items()]
        weights_df = predictions.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        sources = stored(
            sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")
        )
        weight = coalesce("weight", lit(0.0))
        total_weight = sum(weights.values())
    return sources.select(
        "source",
        "supply",
        (weight * (budget * (total_tokens or 0) / (total_weight or 1))).alias("target"),
    )
