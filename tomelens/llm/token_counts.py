"""Count tokens with a unigram tokenizer, tokenizing each distinct word in a batch only once.

The distinct pre-tokens in a batch of texts are stored in a trie. The forward score of a prefix (the
log probability of its best segmentation) depends only on that prefix, so it is computed once per node
and shared by all descendant pre-tokens. Terminal nodes store their token count, and a text's count
is the sum over its pre-tokens. No shuffle is required.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tomelens.llm.frames import with_struct_fields
from tomelens.llm.words import SPACED, Words, offsets_to_segment_ids, map_text_slices

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Bytes of text per trie. Larger values allow more prefix sharing.
_TRIE_TEXT_BYTES = 8 * 2**20
# Log-probability penalty for an unknown character relative to the rarest piece, in nats.
_UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log probabilities.

    Byte-pair encoding (BPE) models store ranks instead of probabilities, so their ranks are
    converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


class Trie:
    """A trie of distinct pre-tokens, stored in depth-first order.

    Each entry in ``branches`` is the length of the prefix shared with the previous pre-token, followed
    by the pre-token itself. Characters after that prefix are new nodes, and the last one is terminal.
    """

    def __init__(self, sorted_pre_tokens: Iterable[str]):
        self.branches: list[tuple[int, str]] = []
        previous = ""
        for pre_token in sorted_pre_tokens:
            prefix_len = 0
            for previous_char, char in zip(previous, pre_token):
                if previous_char != char:
                    break
                prefix_len += 1
            self.branches.append((prefix_len, pre_token))
            previous = pre_token


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer model. ``endings`` maps pieces to their scores and all other piece suffixes to ``-inf``."""

    endings: dict[str, float]
    unknown_score: float

    @classmethod
    def of(cls, vocabulary: Mapping[str, float]) -> "UnigramModel":
        suffixes = {
            piece[start:]: -math.inf
            for piece in vocabulary
            for start in range(1, len(piece))
        }
        return cls(
            suffixes | dict(vocabulary),
            min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY,
        )

    def terminals(self, trie: Trie) -> tuple[list[int], list[float]]:
        """Return the token count and Viterbi score at each terminal node. Ties favor the longer final piece."""
        get_score, neg_inf = self.endings.get, -math.inf
        path_scores, path_counts = [0.0], [0]
        counts, scores = [], []
        for prefix_len, pre_token in trie.branches:
            del path_scores[prefix_len + 1 :], path_counts[prefix_len + 1 :]
            for depth in range(prefix_len + 1, len(pre_token) + 1):
                char = pre_token[depth - 1]
                if (score := get_score(char, neg_inf)) > neg_inf:
                    best_score = path_scores[-1] + score
                    count = path_counts[-1] + 1
                else:
                    best_score = path_scores[-1] + self.unknown_score
                    count = path_counts[-1] + len(char.encode())
                start = depth - 2
                while (
                    start >= 0
                    and (score := get_score(pre_token[start:depth])) is not None
                ):
                    if path_scores[start] + score >= best_score:
                        best_score = path_scores[start] + score
                        count = path_counts[start] + 1
                    start -= 1
                path_scores.append(best_score)
                path_counts.append(count)
            counts.append(path_counts[-1])
            scores.append(path_scores[-1])
        return counts, scores


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and the ``log_probability`` of the best segmentation.

    ``vocabulary`` maps pieces to log probabilities. Pre-tokens are words split on ASCII whitespace
    and prefixed with ``WORD_START``. Out-of-vocabulary characters fall back to one token per byte.
    Null and empty texts have a count of 0. Runtime is linear in pre-token length.
    Duplicate rows get identical results. Output columns overwrite existing ones of the same name.
    """
    model = UnigramModel.of(vocabulary)

    def count_batch_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.split(texts, SPACED)
        encoded = words.values.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        trie = Trie(
            WORD_START + word.decode(errors="replace")
            for word in encoded.dictionary.take(order).to_pylist()
        )
        terminal_ids = np.argsort(order.to_numpy())[encoded.indices.to_numpy()]
        text_ids = offsets_to_segment_ids(words.bounds)
        counts, scores = (
            np.bincount(text_ids, np.array(values)[terminal_ids], len(texts))
            for values in model.terminals(trie)
        )
        return {
            "n_pre_tokens": words.counts,
            "n_tokens": counts,
            "log_probability": scores,
        }

    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return with_struct_fields(
        docs, map_text_slices(count_batch_tokens, schema, _TRIE_TEXT_BYTES)
    )
