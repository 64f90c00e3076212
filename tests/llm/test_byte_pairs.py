import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from claimlens.llm import byte_pairs as module
from claimlens.llm.byte_pairs import SPLIT_PATTERN, Vocabulary, merge_bytes, read_ranks


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(rank_file):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def texts():
    pick = random.Random(6)
    alphabet = [*"abcde  \n\t'.,7é", "ß", "日", "😀", "\x00", "\x85", "　", "'ll", "<|endoftext|>", "the", "ing"]
    out = [None, "", " ", "  a", "a  ", "don't", "a" * 5000, "xyz" * 700, " " * 3000, "\n \n"]
    return out + ["".join(pick.choices(alphabet, k=pick.randint(1, 300))) for _ in range(300)] + out[:5]


def test_tokens_equal_the_reference_and_decode_to_the_text(spark, rank_file, reference):
    rows = [(i, text, "mine") for i, text in enumerate(texts())]
    vocabulary = Vocabulary(spark, rank_file)
    table = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    encoded = table.select("doc_id", vocabulary.encode(F.col("text")).alias("ids"))
    for row in encoded.select("doc_id", "ids", vocabulary.decode(F.col("ids")).alias("bytes")).collect():
        text = rows[row["doc_id"]][1] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == reference.encode_ordinary(text)
        assert row["bytes"] == text.encode()


def test_merging_equals_the_reference_on_random_pieces(reference, rank_file):
    ranks, pick = read_ranks(rank_file), random.Random(8)
    for size in (1, 2, 3, 7, 8, 9, 100, 2000):
        for letters in ("ab", "etaoinshr"):
            piece = "".join(pick.choices(letters, k=size))
            assert merge_bytes(piece.encode(), ranks) == reference.encode_ordinary(piece)


def test_long_texts_are_cut_between_pieces(monkeypatch, reference, rank_file):
    monkeypatch.setattr(module, "STRETCH", 5)
    monkeypatch.setattr(module, "REMEMBERED", 6)
    pieces, split = module._Pieces(read_ranks(rank_file)), regex.compile(SPLIT_PATTERN)
    for text in filter(None, texts()):
        cut = [piece for ends in module._stretches(text) for piece in split.findall(text, *ends)]
        assert cut == split.findall(text)
        assert np.frombuffer(b"".join(map(pieces.__getitem__, cut)), "<u4").tolist() == reference.encode_ordinary(text)


def test_empty_table_and_null_tokens(spark, rank_file):
    vocabulary = Vocabulary(spark, rank_file)
    assert spark.createDataFrame([], "text string").select(vocabulary.encode(F.col("text"))).count() == 0
    assert spark.createDataFrame([(None,)], "ids binary").select(vocabulary.decode(F.col("ids"))).first()[0] is None
