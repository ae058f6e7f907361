"""Tokenize texts into term features for the classifiers using Arrow string kernels."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.batches import split_batches_by_text_size

# Table for bytes.translate that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN\p{So}]"


def split_terms(
    texts: pa.Array, stem_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, pa.Array]:
    """Tokenize texts into lowercase words and return parallel arrays of row indices and terms.

    For each n in ``stem_lengths``, words longer than n also emit their n-character prefix plus "*",
    a stem shared by their inflected forms.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    delimited = pa.array(
        [
            text.translate(WORD_BYTES)
            for text in normalized.cast(pa.binary()).to_pylist()
        ],
        pa.string(),
    )
    word_lists = pc.ascii_split_whitespace(delimited)
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    words = word_lists.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        pc.utf8_slice_codeunits(words.filter(lengths > length), 0, length)
        for length in stem_lengths
    )
    terms = [
        words.filter(lengths > 0),
        *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
    ]
    return np.concatenate(
        [row_indices[lengths > length] for length in (0, *stem_lengths)]
    ), pa.concat_arrays(terms)


def lookup_term_indices(
    row_indices: np.ndarray, terms: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Map the output of ``split_terms`` to row and vocabulary indices, dropping out-of-vocabulary terms."""
    term_indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    return row_indices[term_indices >= 0], term_indices[term_indices >= 0]


def count_terms(labelled: DataFrame, stem_lengths: Sequence[int] = ()) -> DataFrame:
    """Compute term frequency (``occurrences``) and document frequency (``texts``) per integer ``label`` and ``term``."""

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            row_indices, terms = split_terms(batch["text"], stem_lengths)
            encoded = terms.dictionary_encode()
            vocab_size = max(len(encoded.dictionary), 1)
            doc_terms, occurrences = np.unique(
                row_indices * vocab_size + encoded.indices.to_numpy(),
                return_counts=True,
            )
            labels = batch["label"].to_numpy().astype(np.int64)[doc_terms // vocab_size]
            keys, inverse, doc_freqs = np.unique(
                labels * vocab_size + doc_terms % vocab_size,
                return_inverse=True,
                return_counts=True,
            )
            term_freqs = np.bincount(inverse, occurrences).astype(np.int64)
            yield pa.record_batch(
                [
                    keys // vocab_size,
                    encoded.dictionary.take(keys % vocab_size),
                    term_freqs,
                    doc_freqs,
                ],
                names=columns,
            )

    columns = ["label", "term", "occurrences", "texts"]
    counts = labelled.select("label", "text").mapInArrow(
        count_batch_terms, "label long, term string, occurrences long, texts long"
    )
    return counts.groupBy("label", "term").agg(
        *(F.sum(name).alias(name) for name in columns[2:])
    )
