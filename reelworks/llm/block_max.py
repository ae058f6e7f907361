"""Exact top-k cosine search over a block-max inverted index, which stores each term's maximum weight per block."""

from typing import NamedTuple

import numpy as np

from reelworks.llm.batches import expand_ranges

BLOCK_SIZE = 64


class BlockMaxIndex(NamedTuple):
    """Inverted index with postings sorted by term and example. A run holds one term's postings within one block."""

    term_runs: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    run_postings: np.ndarray
    examples: np.ndarray
    weights: np.ndarray


def build_index(
    examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, term_count: int
) -> BlockMaxIndex:
    """Build an index from parallel arrays of ``examples``, ``terms`` and their non-zero ``weights``."""
    order = np.lexsort((examples, terms))
    examples = examples[order]
    terms = terms[order]
    weights = weights[order]
    blocks = examples // BLOCK_SIZE
    starts = np.flatnonzero(
        (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
    )
    term_runs = np.searchsorted(terms[starts], np.arange(term_count + 1))
    maxima = np.maximum.reduceat(weights, starts)
    return BlockMaxIndex(
        term_runs,
        blocks[starts],
        maxima,
        np.append(starts, len(terms)),
        examples,
        weights,
    )


def search_top_k(
    index: BlockMaxIndex, terms: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` examples by positive dot product and their scores, breaking ties by lowest example index.

    Blocks are scored in descending order of upper bound, doubling the batch size each iteration, until
    no remaining block can reach the k-th best score.
    """
    run_terms, runs = expand_ranges(index.term_runs[terms], index.term_runs[terms + 1])
    run_blocks = index.run_blocks[runs]
    run_weights = weights[run_terms]
    upper_bounds = np.bincount(run_blocks, run_weights * index.run_maxima[runs])
    pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
    top_examples = np.empty(0, np.int64)
    top_scores = np.empty(0)
    batch_size = k
    while len(pending_blocks):
        blocks = pending_blocks[:batch_size]
        pending_blocks = pending_blocks[batch_size:]
        batch_size = 2 * batch_size
        slots = np.full(len(upper_bounds), -1)
        slots[blocks] = np.arange(len(blocks))
        selected = np.flatnonzero(slots[run_blocks] >= 0)
        run_idx, postings = expand_ranges(
            index.run_postings[runs[selected]], index.run_postings[runs[selected] + 1]
        )
        score_idx = (
            slots[run_blocks[selected]][run_idx] * BLOCK_SIZE
            + index.examples[postings] % BLOCK_SIZE
        )
        scores = np.bincount(
            score_idx, run_weights[selected][run_idx] * index.weights[postings]
        )
        hits = np.flatnonzero(scores)
        top_examples = np.concatenate(
            [top_examples, blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE]
        )
        top_scores = np.concatenate([top_scores, scores[hits]])
        top_idx = np.lexsort((top_examples, -top_scores))[:k]
        top_examples = top_examples[top_idx]
        top_scores = top_scores[top_idx]
        if len(top_examples) == k:
            pending_blocks = pending_blocks[
                upper_bounds[pending_blocks] >= top_scores[-1]
            ]
    return top_examples, top_scores
