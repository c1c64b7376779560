import hashlib
import os
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from fleetlake.llm.bpe import WordBpe, encode_and_decode
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.token_counts import START, count_tokens, count_tokens_of_words, unigram_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_BPE = os.path.join(FOLDER, "word_bpe_49k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(WORD_BPE)


@pytest.fixture(scope="module")
def own():
    return WordBpe(WORD_BPE)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F), max_size=60) | st.sampled_from(
    ["<|endoftext|>a", "a<|startoftext|>é", "I'LL can't 12ab", "aaaaaaaaa", "ΑΣ ΣΑ", "日本語"]))
def test_encoding_equals_the_library(own, library, text):
    want = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text.encode()) == want
    assert own.decode(want) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=60))
def test_exact_merging_alone_gives_the_same_ids(own, text):
    words = text.encode().split()
    assert own.encode_words(words, speculate=False) == own.encode_words(words)


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefghijklmnopqrstuvwxyz", "éàüß日本"])
def test_very_long_words(own, library, letters):
    for size in (499, 501, 20_000, 300_000):
        word = "".join(np.random.default_rng(size).choice(list(letters), size))
        want = library.encode(word, add_special_tokens=False).ids
        start = time.process_time()
        assert own.encode(word.encode()) == want
        assert own.encode_words([word.encode()], speculate=False) == [np.array(want, "<u4").tobytes()]
        assert time.process_time() - start < 30


def test_documents_round_trip(odd_documents, library):
    rows = encode_and_decode(odd_documents, WORD_BPE).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_is_gapless_and_tight(documents, library):
    rng = np.random.default_rng(5)
    texts = ["cat " * int(n) for n in rng.lognormal(2.5, 1, 400)] + ["dog"] * 150 + [None, "", "cat " * 500]
    df = documents(list(enumerate(texts)))
    placed = pack_documents(df, WORD_BPE, capacity=64).toPandas()
    total = 0
    for doc_id, own in placed.sort_values("piece").groupby("doc_id"):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        assert own.start.tolist() == list(range(0, len(ids), 64))
        assert own.length.tolist() == [len(ids[at:at + 64]) for at in own.start]
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes()) for at in own.start]
    assert placed.doc_id.nunique() == len(texts)
    placed = placed.sort_values(["sequence_id", "offset"])
    sequences = placed.groupby("sequence_id").length
    assert (sequences.cumsum() - placed.length == placed.offset).all()
    assert sequences.sum().max() <= 64
    assert placed.sequence_id.nunique() <= 1.03 * total / 64 + 1


def test_packing_an_empty_table(documents):
    assert pack_documents(documents([]), WORD_BPE).count() == 0


def test_token_counts_equal_a_unigram_library():
    pieces = unigram_pieces(PIECES)
    reference = Tokenizer(models.Unigram([("<unk>", min(pieces.values())), *pieces.items()], 0, False))
    words = [START + w for w in ["the", "then", "thenceforth", "internationalisation", "a", "über", "señor", "xyzzy", "..."]]
    counts = count_tokens_of_words(words, pieces)
    assert counts == {w: len(reference.encode(w).tokens) for w in words}


def test_token_counts_of_odd_texts(odd_documents):
    rows = {r["doc_id"]: r for r in count_tokens(odd_documents, PIECES).collect()}
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == rows[2]["n_tokens"] == 0
    assert rows[9]["n_words"] == 3000 and rows[9]["n_tokens"] % 3000 == 0
