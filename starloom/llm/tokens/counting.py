"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word, ordered by end position. The Viterbi recurrence stores
only the best score and its token count at each position, so no backtracking is needed.

Counts match the ``tokenizers`` library's Unigram model with its Metaspace pre-tokenizer: scores are summed in double
precision, a path replaces another only if it scores strictly higher, and paths with longer final pieces are tried first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from starloom.llm.arrays import lengths_to_offsets, slice_batches
from starloom.llm.documents import select_sanitized_texts

WORD_START = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 2**18


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, consecutive unknown
    characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool

    @staticmethod
    def from_sentencepiece(path: str) -> UnigramVocabulary:
        """Load the regular pieces of a SentencePiece model. Control and byte pieces never match text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return UnigramVocabulary(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the best segmentation's ``score`` for each row of ``docs``.

    A null or empty text has no tokens and scores 0. Invalid UTF-8 is replaced with U+FFFD. Rows are processed
    independently without a shuffle, so null and duplicate ids pass through. Other columns are ignored.
    """
    texts = select_sanitized_texts(docs)
    return texts.mapInArrow(
        partial(_count_batches, vocabulary=vocabulary),
        "doc_id long, n_tokens long, score double",
    )


def make_word_token_counter(
    vocabulary: UnigramVocabulary,
) -> Callable[[str], tuple[int, float]]:
    """Return a function that computes the token count and score of a word, given without its leading space."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY

    def count_word_tokens(word: str) -> tuple[int, float]:
        word = WORD_START + word
        matches = automaton.iter(word)
        no_match = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, no_match)
        best_scores = [0.0]
        best_counts = [0]
        prev_is_unknown = False
        for position, char in enumerate(word):
            best_score, best_count, min_length = None, 0, 0
            while match_end == position:
                candidate_score = best_scores[-length] + score
                if best_score is None or candidate_score > best_score:
                    best_score = candidate_score
                    best_count = best_counts[-length] + 1
                min_length = length
                match_end, (length, score) = next(matches, no_match)
            is_unknown = min_length != 1 and (
                best_score is None or best_scores[-1] + unknown_score > best_score
            )
            if is_unknown:
                n_unknown_tokens = (
                    len(char.encode())
                    if vocabulary.byte_fallback
                    else not prev_is_unknown
                )
                best_score = best_scores[-1] + unknown_score
                best_count = best_counts[-1] + n_unknown_tokens
            prev_is_unknown = is_unknown
            best_scores.append(best_score)
            best_counts.append(best_count)
        return best_counts[-1], best_scores[-1]

    return count_word_tokens


def _count_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: UnigramVocabulary
) -> Iterator[pa.RecordBatch]:
    count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(make_word_token_counter(vocabulary))
    for batch in slice_batches(batches, "text"):
        words = pc.split_pattern(
            pc.replace_substring(batch["text"], WORD_START, " "), " "
        )
        offsets = words.offsets.to_numpy()
        dict_encoded = words.flatten().dictionary_encode()
        unique_word_stats = np.fromiter(
            map(count_word_tokens, dict_encoded.dictionary.to_numpy(False)),
            [("tokens", "i8"), ("score", "f8")],
        )
        word_stats = unique_word_stats[dict_encoded.indices.to_numpy()]
        # Splitting a text that is empty or starts with a space yields an empty first element, which is not a word.
        word_stats[
            offsets[:-1][pc.binary_length(pc.list_element(words, 0)).to_numpy() == 0]
        ] = (0, 0.0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(lengths_to_offsets(word_stats["tokens"])[offsets]),
                "score": np.add.reduceat(word_stats["score"], offsets[:-1]),
            }
        )
