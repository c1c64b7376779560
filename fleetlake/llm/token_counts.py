"""Token counts under a unigram vocabulary, by dynamic programming shared along a trie.

The best segmentation of a word's beginning doesn't depend on how the word goes on.  So
distinct words are visited in the order of a trie: each goes on from the forward scores
that the word before left for their common beginning, and only its own letters cost
work.  The number of tokens at a word's last letter is the word's count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.llm.texts import WordMemo, text_slices
from fleetlake.session import ship_package

#: Stands for the space before a word.
START = "▁"
#: How much less likely than the rarest piece a letter outside the vocabulary is.
UNKNOWN_PENALTY = 10.0


@lru_cache(maxsize=2)
def unigram_pieces(path: str) -> dict[str, float]:
    """Pieces and their log probabilities from a ``sentencepiece`` model file.

    A BPE model ranks its pieces instead of giving probabilities; Zipf's law turns the
    rank into one.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in usable}
    ranked = min(scores.values()) < -1000
    return {p: -log(2 - s) for p, s in scores.items()} if ranked else scores


def count_tokens_of_words(words: list[str], pieces: dict[str, float]) -> dict[str, int]:
    """Tokens in the likeliest segmentation of each distinct word.

    Letters outside the vocabulary count one token for each UTF-8 byte.
    """
    unknown = min(pieces.values()) - UNKNOWN_PENALTY
    reach: dict[str, int] = {}  # the longest piece that ends in this letter
    for piece in pieces:
        reach[piece[-1]] = max(len(piece), reach.get(piece[-1], 0))
    get, counts, before = pieces.get, {}, ""
    scores, tokens = [0.0], [0]  # for each beginning of the word before
    for word in sorted(words):
        shared = len(commonprefix((before, word)))
        del scores[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            letter = word[end - 1]
            best, number = (-1e300, 0) if letter in pieces else (scores[end - 1] + unknown, tokens[end - 1] + len(letter.encode()))
            for start in range(max(0, end - reach.get(letter, 0)), end):
                score = get(word[start:end])
                if score is not None and scores[start] + score > best:
                    best, number = scores[start] + score, tokens[start] + 1
            scores.append(best)
            tokens.append(number)
        counts[word], before = tokens[-1], word
    return counts


@lru_cache(maxsize=2)
def counts_memo(path: str) -> WordMemo:
    """Word to its number of tokens; it outlives a task."""
    pieces = unigram_pieces(path)

    def evaluate(words: list[bytes]) -> Iterator[int]:
        texts = [START + w.decode("utf-8", "replace") for w in words]
        return map(count_tokens_of_words(texts, pieces).__getitem__, texts)

    return WordMemo(evaluate)


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    Words are separated by ASCII white space, and each begins a token.  Null and empty
    texts have none.  ``model`` is a file that every node can read.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = counts_memo(model)
        for rows, texts in text_slices(batches):
            split = [t.split() for t in texts]
            memo.learn(split)
            tokens = np.array([sum(map(memo.__getitem__, words)) for words in split], np.int64)
            words = np.array([len(w) for w in split], np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
