"""Subword segmentation lattices for batches of words, with the forward-backward algorithm in log space."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from claimdesk.llm.batches import get_utf8_buffer

# Pieces are byte strings. Words are prefixed with a space, and the end-of-text marker never occurs in UTF-8.
_WORD_START, _TEXT_END = b" ", b"\xff"


def read_vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Load the pieces of a SentencePiece model and their natural log probabilities.

    Unigram model scores are used directly. BPE model scores are ranks, which are converted to
    probabilities using Zipf's law. As a byte fallback, any single byte missing from the model is
    added with the minimum score, so that every word can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(piece_ids))
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    encoded_pieces = (
        piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        for piece in model.id_to_piece(piece_ids)
    )
    score_by_piece = {bytes([byte]): scores.min() for byte in range(256)} | dict(
        zip(encoded_pieces, scores)
    )
    log_weights = np.array(list(score_by_piece.values()))
    return list(score_by_piece), log_weights - np.logaddexp.reduce(log_weights)


class PieceTrie:
    """A byte-level trie of pieces. Transition ``steps[i]``, encoded as ``state * 256 + byte``, leads to state ``i + 1``."""

    def __init__(self, pieces: list[bytes]) -> None:
        transitions: dict[int, int] = {}
        final_states = []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
        self.steps = pd.Index(list(transitions))
        self.piece_of = np.full(len(transitions) + 1, -1)
        self.piece_of[final_states] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece in ``data``. A match starting at ``i`` must end by ``limits[i]``."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        matches_by_length = []
        while len(starts):
            length = len(matches_by_length) + 1
            states = self.steps.get_indexer(states << 8 | data[starts + length - 1]) + 1
            piece_ids = self.piece_of[states]
            match_starts = starts[piece_ids >= 0]
            matches_by_length.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            can_extend = (states > 0) & (starts + length < limits[starts])
            starts = starts[can_extend]
            states = states[can_extend]
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Lattice:
    """A segmentation lattice for one or more words, where an empty word represents end of text.

    There is a node at every byte boundary and an edge for every matching piece. Edges are grouped by
    their end position within the word, so each forward or backward step is vectorised over all words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = get_utf8_buffer(words)
        data = np.insert(
            data, offsets[:-1], np.where(np.diff(offsets), _WORD_START[0], _TEXT_END[0])
        )
        word_indices = np.arange(len(words))
        offsets = offsets + np.arange(len(offsets))
        byte_to_word = np.repeat(word_indices, np.diff(offsets))
        starts, ends, piece_ids = trie.matches(data, offsets[1:][byte_to_word])
        edge_to_word = byte_to_word[starts]
        end_positions = ends - offsets[edge_to_word]
        order = np.argsort(
            end_positions.astype(np.min_scalar_type(end_positions.max())), kind="stable"
        )
        self.owners = edge_to_word[order]
        self.pieces = piece_ids[order]
        self.sources, self.targets = (
            starts[order] + self.owners,
            ends[order] + self.owners,
        )
        self.steps = np.cumsum(np.bincount(end_positions)).tolist()
        self.first_nodes = offsets[:-1] + word_indices
        self.last_nodes = offsets[1:] + word_indices

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        return self._forward(log_probs[self.pieces])[self.last_nodes]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given that word ``i`` occurs ``word_counts[i]`` times."""
        edge_scores = log_probs[self.pieces]
        alpha = self._forward(edge_scores)
        beta = self._backward(edge_scores)
        log_posteriors = (
            alpha[self.sources]
            + edge_scores
            + beta[self.targets]
            - alpha[self.last_nodes][self.owners]
        )
        return np.bincount(
            self.pieces,
            np.exp(log_posteriors) * word_counts[self.owners],
            len(log_probs),
        )

    def _forward(self, edge_scores: np.ndarray) -> np.ndarray:
        alpha = self._certain_at(self.first_nodes)
        for start, end in pairwise(self.steps):
            np.logaddexp.at(
                alpha,
                self.targets[start:end],
                alpha[self.sources[start:end]] + edge_scores[start:end],
            )
        return alpha

    def _backward(self, edge_scores: np.ndarray) -> np.ndarray:
        beta = self._certain_at(self.last_nodes)
        for end, start in pairwise(reversed(self.steps)):
            np.logaddexp.at(
                beta,
                self.sources[start:end],
                beta[self.targets[start:end]] + edge_scores[start:end],
            )
        return beta

    def _certain_at(self, nodes: np.ndarray) -> np.ndarray:
        log_probs = np.full(self.last_nodes[-1] + 1, -np.inf)
        log_probs[nodes] = 0
        return log_probs
