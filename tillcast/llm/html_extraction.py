"""Extract the main text of HTML pages with a linear-chain conditional random field (CRF) over their leaf blocks.

Each block is labelled as main text or boilerplate. Emission scores come from its features (see `html_blocks`), and
transition scores depend on how close consecutive blocks are in the DOM tree. Viterbi finds the best label sequence.

Edge cases: null or empty HTML and pages without main text produce empty text. Malformed markup is parsed leniently.
Ties resolve to boilerplate. Each row is processed independently, without truncation or deduplication.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, struct

from tillcast.llm.arrays import sizes_to_group_ids
from tillcast.llm.frames import (
    bounded_sample,
    checkpoint_and_free_shuffles,
    text_or_empty,
)
from tillcast.llm.html_blocks import Block, Page
from tillcast.llm.optimise import minimise
from tillcast.llm.texts import column_to_strings

# A block's DOM relation to the previous block. `UNLINKED` starts a chain and has no transition scores.
UNLINKED, SIBLING, NEPHEW, COUSIN, DISTANT = range(5)
MAX_CHAIN_BLOCKS = 64
_CHAIN_SCHEMA = (
    "features array<array<string>>, relations array<long>, labels array<boolean>"
)


@dataclass(frozen=True)
class BlockModel:
    """CRF parameters: feature `weights` for main text, and `transitions` indexed by [relation][previous label][label]."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def main_blocks(self, html: str) -> list[str]:
        page = Page(html)
        scores = [
            sum(map(self.weights.get, features, repeat(0.0)))
            for features in page.features()
        ]
        labels = viterbi(
            scores,
            [self.transitions[relation] for relation in _block_relations(page.blocks)],
        )
        return [block.text for block in compress(page.blocks, labels)]


def train_extractor(
    labelled_df: DataFrame, max_chains: int = 2000, l2_penalty: float = 1.0
) -> BlockModel:
    """Train the CRF on pages (`html`) labelled with the text of their `main_blocks`.

    Pages are split into chains of up to `MAX_CHAIN_BLOCKS` blocks. At most `max_chains` are collected to the driver.
    """
    pages = labelled_df.filter(isnotnull("main_blocks")).select(
        text_or_empty("html").alias("html"), "main_blocks"
    )
    all_chains = checkpoint_and_free_shuffles(
        pages.mapInArrow(_build_training_chains, _CHAIN_SCHEMA)
    )
    chains = bounded_sample(
        all_chains, struct("features", "labels"), max_chains
    ).toArrow()
    if not len(chains):
        return BlockModel({}, np.zeros((DISTANT + 1, 2, 2)).tolist())
    features, relations, labels = (
        pc.list_flatten(column).combine_chunks() for column in chains.columns
    )
    encoded = features.flatten().dictionary_encode()
    block_ids = sizes_to_group_ids(features.value_lengths().to_numpy())
    feature_ids = encoded.indices.to_numpy().astype(np.int64)
    labels = labels.to_numpy(zero_copy_only=False).astype(np.int64)
    weights, transitions = fit_crf(
        block_ids, feature_ids, relations.to_numpy(), labels, l2_penalty
    )
    return BlockModel(
        dict(zip(encoded.dictionary.to_pylist(), weights.tolist())),
        transitions.tolist(),
    )


def main_blocks(html: Column, model: BlockModel) -> Column:
    """Return the text of each page's main blocks as an array, in document order."""

    @arrow_udf("array<string>")
    def extract_main_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(model.main_blocks, column_to_strings(pages)),
            pa.list_(pa.string()),
            size=len(pages),
        )

    return extract_main_blocks(html.cast("string"))


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[Sequence[float]]]
) -> list[bool]:
    """Return the highest-scoring label sequence, given each block's main-text score and incoming transitions."""
    other_score, main_score, backpointers = 0.0, 0.0, []
    for score, (from_other, from_main) in zip(scores, transitions):
        to_other, to_main = (
            (other_score + from_other[label], main_score + from_main[label])
            for label in (0, 1)
        )
        backpointers.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
        other_score, main_score = max(to_other), max(to_main) + score
    labels = [main_score > other_score]
    for step in reversed(backpointers):
        labels.append(step[labels[-1]])
    return labels[-2::-1]


def fit_crf(
    block_ids: np.ndarray,
    feature_ids: np.ndarray,
    relations: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions by L2-regularised maximum likelihood.

    Features are given in sparse coordinate format: block `block_ids[i]` has feature `feature_ids[i]`.
    """
    num_features = feature_ids.max() + 1
    transition_shape = (DISTANT + 1, 2, 2)
    observed_counts = np.zeros(transition_shape)
    np.add.at(observed_counts, (relations, np.roll(labels, 1), labels), 1)
    relation_one_hot = (relations == np.arange(len(observed_counts))[:, None]).astype(
        float
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        transitions = params[num_features:].reshape(transition_shape)
        scores = np.bincount(block_ids, weights[feature_ids], len(labels))
        log_partition, marginals = pair_marginals(scores, transitions, relations)
        weight_grad = np.bincount(
            feature_ids,
            (marginals[:, :, 1].sum(axis=1) - labels)[block_ids],
            num_features,
        )
        transition_grad = np.tensordot(relation_one_hot, marginals, 1) - observed_counts
        transition_grad[UNLINKED] = 0
        loss = (
            log_partition
            - scores @ labels
            - (transitions * observed_counts).sum()
            + l2_penalty / 2 * params @ params
        )
        return loss, np.append(weight_grad, transition_grad) + l2_penalty * params

    fitted = minimise(
        loss_and_gradient,
        np.zeros(num_features + observed_counts.size),
        iterations=100,
        tolerance=1e-5,
    )
    return fitted[:num_features], fitted[num_features:].reshape(transition_shape)


def pair_marginals(
    scores: np.ndarray, transitions: np.ndarray, relations: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run forward-backward on all chains at once; return the log partition and P(previous label, label) per block."""
    potentials = np.exp(transitions)[relations]
    potentials[:, :, 1] *= np.exp(np.clip(scores, -300, 300))[:, None]
    chain_starts = np.flatnonzero(relations == UNLINKED)
    chain_lengths = np.diff(chain_starts, append=len(scores))
    step_indices = [
        chain_starts[chain_lengths > step] + step for step in range(chain_lengths.max())
    ]
    alpha = np.full((len(scores) + 1, 2), 0.5)
    beta = np.ones((len(scores), 2))
    scales = np.empty(len(scores))
    for idx in step_indices:
        unscaled_alpha = np.einsum("bi,bij->bj", alpha[idx], potentials[idx])
        scales[idx] = unscaled_alpha.sum(axis=1)
        alpha[idx + 1] = unscaled_alpha / scales[idx, None]
    for idx in reversed(step_indices[1:]):
        beta[idx - 1] = (
            np.einsum("bij,bj->bi", potentials[idx], beta[idx]) / scales[idx, None]
        )
    return (
        np.log(scales).sum(),
        alpha[:-1, :, None] * potentials * (beta / scales[:, None])[:, None, :],
    )


def _block_relations(blocks: Sequence[Block]) -> list[int]:
    def get_relation(left: Block, right: Block) -> int:
        left_container = left.container
        right_container = right.container
        if left_container is right_container:
            return SIBLING
        if (
            left_container.parent is right_container
            or right_container.parent is left_container
        ):
            return NEPHEW
        return COUSIN if left_container.parent is right_container.parent else DISTANT

    return [UNLINKED, *(get_relation(left, right) for left, right in pairwise(blocks))]


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, main_texts in zip(
            column_to_strings(batch["html"]), batch["main_blocks"].to_pylist()
        ):
            page, main_texts = Page(html), set(main_texts)
            columns = [
                page.features(),
                _block_relations(page.blocks),
                [block.text in main_texts for block in page.blocks],
            ]
            for start in range(0, len(page.blocks), MAX_CHAIN_BLOCKS):
                features, relations, labels = (
                    column[start : start + MAX_CHAIN_BLOCKS] for column in columns
                )
                relations[0] = UNLINKED
                yield pa.record_batch(
                    {
                        "features": [features],
                        "relations": [relations],
                        "labels": [labels],
                    }
                )
