"""Token files and packing against the tokenizer itself."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from isobar.llm.packing import OpenSequences, pack_documents, pieces_of
from isobar.llm.token_files import decode_values, encode_values, read_token_files, write_token_files
from isobar.llm.tokens import WordEncoder

from .conftest import ODD


def _ids(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_values_round_trip(values):
    values = np.array(values, np.uint32)
    assert (decode_values(*encode_values(values), len(values)) == values).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_are_those_of_the_text(tokenizer, name):
    encoder, plain = WordEncoder(tokenizer(name), most_words=50), Tokenizer.from_file(tokenizer(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from([*"abT'sΣé\u0301ÀßÑ÷   \n\t\r.,!12—’𝒳|<\x1c\x85\x7f", "'LL", "Word", "größe", "<|endoftext|>"])).map("".join))
    def check(text):
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want

    check()


def test_new_words_are_encoded_many_at_a_time(tokenizer):
    encoder, given = WordEncoder(tokenizer("byte_bpe_50k.json")), []
    plain = encoder.tokenizer

    class Listening:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Listening()
    text = " ".join(f"(word{k})," for k in range(5000))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text).ids
    assert 0 < len(given) < 100


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_with_null_characters(tokenizer, name):
    # Made-up texts: the encoder itself puts null characters between words.
    texts = ["one two", "a\0b", None, "x,\0's \0 \0\0", "", "two 's\n't one", " \0", "\0 two"]
    encoder, plain = WordEncoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name))
    want = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    assert encoder.encode([]) == []


def test_a_tokenizer_with_a_token_for_unknown_words(tmp_path):
    small = Tokenizer(WordLevel({"one": 0, "two": 1, "?": 2}, unk_token="?"))
    small.pre_tokenizer = Whitespace()
    small.save(f"{tmp_path}/small.json")
    encoder = WordEncoder(f"{tmp_path}/small.json")
    for text in ("two one two", "one three two four"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == small.encode(text).ids


def test_token_files_round_trip(spark, odd, tokenizer, scratch):
    path = tokenizer("word_bpe_49k.json")
    write_token_files(odd, f"{scratch}/files", path, end_id=2, block_tokens=1000)
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/files").collect()}
    start = 0
    for k, text in enumerate(ODD):
        want = _ids(path, text, 2)
        assert (got[k].start, got[k].n_tokens) == (start, len(want))
        assert np.frombuffer(got[k].ids, "<u4").tolist() == want
        start += len(want)


def test_packing_keeps_every_token_without_gaps(odd, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    pieces = pack_documents(odd, path, end_id=0, length=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for k, text in enumerate(ODD):
        own = sorted(documents[k], key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == _ids(path, text, 0)
        assert len(own) == -(-len(ids) // 64) and all(p.length == 64 for p in own[1:])
    for placed in sequences.values():
        end = 0
        for p in sorted(placed, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 64


def test_empty_tables(spark, rows, tokenizer, scratch):
    none = rows(["x"]).where("doc_id < 0")
    assert pack_documents(none, tokenizer("byte_bpe_50k.json"), 0).count() == 0
    write_token_files(none, f"{scratch}/none", tokenizer("byte_bpe_50k.json"), 0)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_a_piece_goes_where_it_fits_best():
    sequences = OpenSequences(10, most_open=2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    for n in (6, 7, 8):  # the third makes the fullest close
        sequences.place(n)
    assert sequences.place(2) == (3, 7)
    assert pieces_of(10, 10) == [(0, 10)] and pieces_of(23, 10) == [(0, 3), (3, 10), (13, 10)]
