"""Token counts, encoding round trips and packing, against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millrace.llm.bpe import token_spellings
from millrace.llm.lexicon import Lexicon, decode_ids, encode_texts, frequent_units
from millrace.llm.packing import pack_documents, piece_lengths
from millrace.llm.token_counts import count_tokens

BYTES, WORDS, PIECES = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
LETTERS = "abcAB 'İΣ \n\t\x1c\x85\xa0　é1٣½漢字<|>endoftext.'s'll🙂́\x00\x02\x03"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    # Random letters made up for the test: every kind of space, mark and control.
    draw = random.Random(7)
    made = ["".join(draw.choices(LETTERS, k=draw.randint(0, 50))) for _ in range(400)]
    return [None, "", " ", "a<|endoftext|> b", "x   \n y", "same text", "same text",
            "word " * 30_000, "z" * 70_000, *made]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(number, text, "en", 3) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int"
                                 ).repartition(3)


@pytest.fixture(scope="module")
def byte_ids(texts):
    slow = Tokenizer.from_file(tokenizer_path(BYTES))
    return [slow.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_counts_equal_the_library(documents, byte_ids):
    found = count_tokens(documents, tokenizer_path(BYTES))
    assert sorted(found.columns) == ["doc_id", "lang", "n_tokens"]
    assert {row.doc_id: row.n_tokens for row in found.collect()} == dict(
        enumerate(map(len, byte_ids)))


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_counts_with_other_tokenizers(spark, name):
    df = spark.createDataFrame([(1, "Two words"), (2, ""), (3, None)], "doc_id long, text string")
    counts = {row.doc_id: row.n_tokens for row in count_tokens(df, tokenizer_path(name)).collect()}
    assert counts == {1: 2, 2: 0, 3: 0}


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_encoding_equals_the_library_and_decodes_back(documents, texts, byte_ids, lexicon_words):
    ids_df = encode_texts(documents, tokenizer_path(BYTES), lexicon_words)
    rows = decode_ids(ids_df, tokenizer_path(BYTES)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == byte_ids[row.doc_id]
        assert row.text == (texts[row.doc_id] or "")


def test_lexicon_numbers_each_word_and_no_other(tmp_path):
    words = sorted(f"{a}{b}{c}".encode() for a in "ab" for b in "cde" for c in ("ing", "s", ""))
    path = tmp_path / "lexicon"
    path.write_bytes(Lexicon.pack(words, [[number] for number in range(len(words))]))
    lexicon = Lexicon(str(path))
    others = ["", "a", "acin", "acings", "zz"]
    found = lexicon.numbers(pa.array([word.decode() for word in words] + others))
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1, -1]
    assert len(lexicon.ends) < 9          # shared endings


def test_lexicon_leaves_out_long_units(spark):
    texts = ["漢字" * 5000, "漢" * 21 + "a", "漢" * 21 + "ab"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row.unit for row in frequent_units(df).collect()] == ["漢" * 21 + "a"]


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(df, tokenizer_path(BYTES)).count() == 0
    assert encode_texts(df, tokenizer_path(BYTES)).count() == 0
    assert pack_documents(df, tokenizer_path(WORDS)).count() == 0


def test_pieces_cover_each_document_and_fill_sequences(documents, texts):
    slow = Tokenizer.from_file(tokenizer_path(WORDS))
    expected = [slow.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents, tokenizer_path(WORDS), capacity=64).collect():
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
        ids = np.array(expected[row.doc_id][row.start:row.start + row.length], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids) and row.doc_tokens == len(expected[row.doc_id])
    for number, ids in enumerate(expected):
        place = 0
        for row in sorted(by_document[number], key=lambda row: row.start):
            assert row.start == place
            place += row.length
        assert place == len(ids)
    for rows in by_sequence.values():
        place = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == place
            place += row.length
        assert place <= 64
    filled = sum(map(len, expected))
    assert len(by_sequence) * 64 < filled * 1.03 + 64 * 16


def test_piece_lengths_waste_little():
    for tokens in range(1, 5000):
        pieces = piece_lengths(tokens, 2048, 1 / 64)
        assert sum(pieces) == tokens
        assert all(2048 - 2048 // piece * piece <= 2048 // 16 for piece in pieces)


def test_frequent_units_of_equal_count_stay_together(spark):
    texts = ["a a a a b b b", "c c c d d", "e"]       # " a" and " b" 3, " c" and " d" 2, others 1
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for limit, wanted in ((1, set()), (3, {" a", " b"}), (4, {" a", " b", " c", " d"}),
                          (99, {"a", " a", " b", "c", " c", " d", "e"})):
        assert {row.unit for row in frequent_units(df, limit).collect()} == wanted


def test_spellings_cover_the_whole_vocabulary():
    library = Tokenizer.from_file(tokenizer_path(BYTES))
    spelled, lengths = token_spellings(tokenizer_path(BYTES))
    ends = np.cumsum(lengths)
    assert len(lengths) == library.get_vocab_size()
    for number in [*range(0, len(lengths), 97), len(lengths) - 1]:
        text = spelled[ends[number] - lengths[number]:ends[number]].tobytes().decode("utf-8", "replace")
        assert text == library.decode([number], skip_special_tokens=False)
