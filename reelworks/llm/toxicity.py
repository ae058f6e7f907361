"""Toxicity scoring by k-nearest-neighbour (k-NN) voting, using exact TF-IDF cosine similarity.

With the full vocabulary, nearest neighbours match on topic and language rather than tone. Feature selection
therefore keeps only the terms associated with the toxic label, as in Yang and Pedersen (1997).
"""

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from reelworks.llm.batches import (
    flatten_lists,
    build_list_array,
    split_batches_by_text_size,
)
from reelworks.llm.block_max import BlockMaxIndex, build_index, search_top_k
from reelworks.llm.corpus import (
    document_key_ddl,
    select_keyed_texts,
    sample_labelled_texts,
    stored,
    exclude_documents,
)
from reelworks.llm.expressions import shingle_hashes
from reelworks.llm.terms import count_terms, lookup_term_indices, split_terms
from reelworks.operators.ordered import with_running_aggregates
from reelworks.operators.ranking import first_per_group

STEM_LENGTHS = (4, 6)

# Terms found in fewer labelled texts than this are too rare to distinguish from noise.
_MIN_DOCUMENT_FREQUENCY = 3

# A term must be this many times as common in toxic texts. With enough labels, even a tiny effect is significant.
_MIN_RISK_RATIO = 5

# One in this many labelled texts is held out of a trial model, whose votes on them calibrate the final model.
_CALIBRATION_MODULUS = 5

# Initial slope and intercept for Platt scaling. Regularisation keeps the fit near them when examples are few.
_DEFAULT_PLATT_PARAMS = (8.0, -4.0)
_PLATT_REGULARISATION = 0.05


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 200_000,
    max_terms: int = 20_000,
    max_postings: int = 2_000_000,
) -> DataFrame:
    """Return each row's ``document`` key, toxicity ``score`` from 0 to 1, matched ``terms`` and ``evidence``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The evidence lists the ``doc_id``, ``similarity`` and
    ``toxic`` label of the nearest examples. Their vote, weighted by inverse cosine distance, is converted
    to a probability by Platt scaling, fitted on examples held out of a trial model.

    The limits apply only to the model: it trains on ``max_examples`` labelled rows, keeps ``max_terms`` terms,
    and broadcasts ``max_postings`` weights. Document frequencies cover all documents, and texts are scored in full.

    A score depends only on the text, so duplicate texts get equal scores and count as one example. Ties
    between examples are broken by text hash. A text that is null, empty or has no selected term has no
    neighbours and gets the lowest score, as does every text when there are no usable labels. Other
    columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(documents)
    examples = _select_examples(documents, labels, max_examples)
    doc_frequencies = _compute_document_frequencies(
        texts.join(broadcast(examples), "document")
    )
    train_filter = ~col("calibrates")
    all_rows_filter = lit(True)
    trial_terms = _select_toxic_terms(
        doc_frequencies.where(train_filter), examples.where(train_filter), max_terms
    )
    final_terms = _select_toxic_terms(doc_frequencies, examples, max_terms)
    vocabulary = pa.array(sorted(trial_terms | final_terms), pa.string())

    tf_df = stored(_compute_term_frequencies(texts, vocabulary))
    idf = _compute_idf(tf_df, len(vocabulary))
    labelled = stored(tf_df.join(broadcast(examples), "document").distinct())

    def run_knn(
        queries: DataFrame, example_filter: Column, terms: set[str]
    ) -> DataFrame:
        masked_idf = idf * [term in terms for term in vocabulary.to_pylist()]
        index = _index_examples(
            labelled.where(example_filter), masked_idf, max_postings
        )
        return _compute_knn_votes(queries, index, vocabulary, masked_idf, neighbours)

    holdout = run_knn(labelled.where("calibrates"), train_filter, trial_terms).join(
        broadcast(examples), "document"
    )
    holdout = (
        holdout.select("vote", "label")
        .toArrow()
        .sort_by([("vote", "ascending"), ("label", "ascending")])
    )
    slope, intercept = _fit_platt_scaling(
        holdout["vote"].to_numpy(), holdout["label"].to_numpy()
    )
    score = 1 / (1 + exp(-slope * col("vote") - intercept))
    return run_knn(tf_df, all_rows_filter, final_terms).select(
        "document", score.alias("score"), "terms", "evidence"
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **options
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, keeping all columns."""
    return exclude_documents(
        documents,
        score_toxicity(documents, labels, **options).where(col("score") >= threshold),
    )


def _select_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return each example's ``document``, ``label`` and ``calibrates`` holdout flag, with at most one row per id.

    Texts are deduplicated by label and minimum shingle hash. Otherwise a toxic text with many
    near-duplicates would make all of its words look predictive.
    """
    min_hash = coalesce(array_min(shingle_hashes(col("text"), 5)), lit(0))
    deduplicated = (
        sample_labelled_texts(documents, labels, "toxic", max_examples)
        .select(
            "document",
            min_hash.alias("family"),
            col("label").cast("boolean").cast("int").alias("label"),
        )
        .groupBy("family", "label")
        .agg(
            min_by("document", struct("document.text_hash", "document.doc_id")).alias(
                "document"
            )
        )
        .select(
            "document",
            "label",
            (pmod("family", lit(_CALIBRATION_MODULUS)) == 0).alias("calibrates"),
        )
    )
    return stored(
        first_per_group(deduplicated, ["document.doc_id"], ["document.text_hash"])
    )


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``texts`` containing each ``term``, grouped by ``label`` and the ``calibrates`` holdout flag."""
    encoded = examples.withColumn("label", expr("label + 2 * int(calibrates)"))
    counts = count_terms(encoded, STEM_LENGTHS)
    return stored(
        counts.selectExpr(
            "term", "texts", "label % 2 AS label", "label >= 2 AS calibrates"
        )
    )


def _select_toxic_terms(
    doc_frequencies: DataFrame, examples: DataFrame, max_terms: int
) -> set[str]:
    """Select terms strongly overrepresented in toxic examples, using a G-test corrected for multiple comparisons."""
    class_sizes = dict(examples.groupBy("label").count().collect())
    toxic_total = class_sizes.get(1, 0)
    clean_total = class_sizes.get(0, 0)
    if not (toxic_total and clean_total):
        return set()

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        pooled_rate = (toxic + clean) / (toxic_total + clean_total)
        cells = ((toxic, pooled_rate * toxic_total), (clean, pooled_rate * clean_total))
        return sum(
            when(obs > 0, obs * F.log(obs / expected)).otherwise(0)
            for obs, expected in cells
        )

    def count_texts(label: int) -> Column:
        return expr(f"least(sum(if(label = {label}, texts, 0)), {class_sizes[label]})")

    toxic, clean = col("toxic"), col("clean")
    counts = doc_frequencies.groupBy("term").agg(
        count_texts(1).alias("toxic"), count_texts(0).alias("clean")
    )
    candidates = stored(counts.where(toxic + clean >= _MIN_DOCUMENT_FREQUENCY))
    g_value = 2 * (
        log_likelihood_ratio(toxic, clean)
        + log_likelihood_ratio(toxic_total - toxic, clean_total - clean)
    )
    meets_risk_ratio = toxic * clean_total >= _MIN_RISK_RATIO * clean * toxic_total
    significant = candidates.where(
        meets_risk_ratio & (g_value > 2 * log(candidates.count() + 1))
    )
    return {
        row.term for row in significant.orderBy(g_value.desc(), "term").take(max_terms)
    }


def _compute_term_frequencies(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each ``document`` with its ``terms`` as ascending vocabulary indices, and their ``counts``."""
    vocab_size = max(len(vocabulary), 1)

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            rows, terms = lookup_term_indices(
                *split_terms(batch["text"], STEM_LENGTHS), vocabulary
            )
            cells, counts = np.unique(rows * vocab_size + terms, return_counts=True)
            lists = [
                build_list_array(cells // vocab_size, values, len(batch))
                for values in (cells % vocab_size, counts)
            ]
            yield pa.record_batch(
                [batch["document"], *lists], ["document", "terms", "counts"]
            )

    return texts.mapInArrow(
        vectorise_batches,
        f"{document_key_ddl(texts)}, terms array<long>, counts array<long>",
    )


def _compute_idf(tf_df: DataFrame, vocab_size: int) -> np.ndarray:
    doc_frequencies = np.zeros(vocab_size)
    for term, doc_count in (
        tf_df.select(explode("terms").alias("term")).groupBy("term").count().collect()
    ):
        doc_frequencies[term] = doc_count
    return 1 + np.log((1 + tf_df.count()) / (1 + doc_frequencies))


def _compute_tfidf_vectors(
    terms: pa.Array, counts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors as sparse (row, term, weight) arrays, with TF = 1 + log(count)."""
    rows, indices = flatten_lists(terms)
    weights = (1 + np.log(flatten_lists(counts)[1])) * idf[indices]
    rows, indices, weights = (
        column[weights > 0] for column in (rows, indices, weights)
    )
    return rows, indices, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _index_examples(
    examples: DataFrame, idf: np.ndarray, max_postings: int
) -> Broadcast:
    """Index as many examples as ``max_postings`` allows, and broadcast the index with their ids and labels."""
    order = [col("document.text_hash")]
    totals = with_running_aggregates(
        examples.where(F.size("terms") > 0),
        [],
        order,
        postings=("sum", F.size("terms")),
    )
    selected = totals.where(col("postings") <= max_postings).select(
        "document.*", "label", "terms", "counts"
    )
    arrow_table = selected.toArrow().sort_by("text_hash")
    index = build_index(
        *_compute_tfidf_vectors(arrow_table["terms"], arrow_table["counts"], idf),
        len(idf),
    )
    model = (
        tuple(index),
        arrow_table["doc_id"].combine_chunks(),
        arrow_table["label"].to_numpy(),
    )
    return examples.sparkSession.sparkContext.broadcast(model)


def _compute_knn_votes(
    tf_df: DataFrame,
    index: Broadcast,
    vocabulary: pa.Array,
    idf: np.ndarray,
    neighbours: int,
) -> DataFrame:
    """Return each ``document`` with its ``terms`` as text, its nearest examples as ``evidence``, and their ``vote``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, doc_ids, labels = index.value
        for batch in batches:
            rows, terms, weights = _compute_tfidf_vectors(
                batch["terms"], batch["counts"], idf
            )
            query_rows, nearest, similarity = _find_nearest_examples(
                BlockMaxIndex(*arrays), rows, terms, weights, neighbours
            )
            # The weight falls from about 9 at distance 0 to 0 at distance 1. A prior adds a weight of 1 for "clean".
            vote_weights = 1 / (1.1 - similarity) - 1 / 1.1
            toxic = labels[nearest]
            size = len(batch)
            evidence = pa.record_batch(
                {
                    "doc_id": doc_ids.take(nearest),
                    "similarity": similarity,
                    "toxic": toxic,
                }
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "terms": build_list_array(rows, vocabulary.take(terms), size),
                    "evidence": build_list_array(
                        query_rows, evidence.to_struct_array(), size
                    ),
                    "vote": np.bincount(query_rows, vote_weights * toxic, size)
                    / (1 + np.bincount(query_rows, vote_weights, size)),
                }
            )

    id_type = tf_df.schema["document"].dataType["doc_id"].dataType.simpleString()
    evidence_type = f"struct<doc_id {id_type}, similarity double, toxic int>"
    schema = f"{document_key_ddl(tf_df)}, terms array<string>, evidence array<{evidence_type}>, vote double"
    return tf_df.mapInArrow(score_batches, schema)


def _find_nearest_examples(
    index: BlockMaxIndex,
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Return each row's ``k`` nearest neighbours as parallel arrays of row, example index and cosine similarity."""
    matches = [(rows[:0], rows[:0], weights[:0])]
    for row, start, length in zip(
        *np.unique(rows, return_index=True, return_counts=True)
    ):
        examples, similarities = search_top_k(
            index, terms[start : start + length], weights[start : start + length], k
        )
        matches.append(
            (np.full(len(examples), row), examples, np.minimum(similarities, 1.0))
        )
    return map(np.concatenate, zip(*matches))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression of labels on votes with damped Newton steps, and return the slope and intercept."""
    inputs = np.column_stack([votes, np.ones(len(votes))])
    params = np.array(_DEFAULT_PLATT_PARAMS)
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-inputs @ params))
        gradient = inputs.T @ (predicted - labels) + _PLATT_REGULARISATION * (
            params - _DEFAULT_PLATT_PARAMS
        )
        hessian = (
            inputs.T * predicted * (1 - predicted)
        ) @ inputs + _PLATT_REGULARISATION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(step).max())
    return params.tolist()
