import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobtide.llm.piece_ids import PieceIds
from jobtide.llm.token_counts import PrefixCounter, characters_within, prefix_token_counts, tokens_before
from jobtide.llm.token_files import WaveletMatrix, count_token, read_token_files, write_token_files
from jobtide.session import run_folder

# Made-up texts: nothing, white space, special strings, several scripts, a long run.
TEXTS = [None, "", " ", "a  b\n\n c", "x<|endoftext|>y <|endof", "It's 12 o'clock, isn't it?", "é中😀 ß  z", "ab" * 4000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_every_prefix_has_the_library_s_count(vocabulary):
    tokenizer, counter, draw = Tokenizer.from_str(vocabulary), PrefixCounter(vocabulary), random.Random(3)
    parts = ["a", "the", "'", "re", "s", " ", "  ", "\n", "\t", "é", "中", "1", "!", "<|endoftext|>", "<|", "\x1c", " ", "😀"]
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        expected = [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.table([text])[0].tolist() == expected, text


def test_counts_answer_budgets(spark, documents, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    counted = prefix_token_counts(documents(list(enumerate(TEXTS)) * 2), vocabulary)
    rows = counted.select("*", characters_within("prefix_tokens", 3).alias("fits"), tokens_before("prefix_tokens", 2).alias("two")).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))
        assert max(k for k, n in enumerate(row.prefix_tokens) if n <= 3) == row.fits
        assert row.two == (row.prefix_tokens[2] if len(text) >= 2 else None)
    assert prefix_token_counts(documents([]), vocabulary).count() == 0


def test_wavelet_matrix_answers_like_the_sequence():
    draw = np.random.default_rng(1)
    for size in (1, 8, 511, 512, 513, 3000):
        ids = draw.integers(0, 40, size).astype("u2")
        matrix = WaveletMatrix.build(ids, 16)
        assert (matrix.decode() == ids).all()
        assert [matrix.access(i) for i in range(0, size, 37)] == ids[::37].tolist()
        for value in (0, 7, 39, 41):
            assert matrix.rank(value, size // 2) == (ids[: size // 2] == value).sum()
            assert [matrix.select(value, k) for k in range(matrix.rank(value))] == np.flatnonzero(ids == value).tolist()
        with pytest.raises(IndexError):
            matrix.select(41, 0)


def test_pieces_have_the_library_s_ids(vocabulary):
    """Made-up mixtures of letters, signs, white space of all kinds and special strings."""
    tokenizer, pieces, draw = Tokenizer.from_str(vocabulary), PieceIds(vocabulary), random.Random(5)
    parts = [*"aT's1.!-_\n\t \x1c\x00é×÷»Жά中😀’¼\u0301\u00a0\u0085\u2003\u2028\u3000\u200b", "re", "  ", "\r\n", "<|endoftext|>", "<|", "|>", "endoftext"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(20_000)]
    for some in (texts, texts[:9], ["", ""], []):
        ids, ends = pieces.encode(pa.array(some, pa.string()))
        expected = [x.ids for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected


def test_a_word_is_encoded_once_whatever_follows_it(vocabulary):
    pieces, asked = PieceIds(vocabulary), []
    encode = pieces._encode
    pieces._encode = lambda new: asked.extend(new) or encode(new)
    for text in ("a river, a river. é river!", "é river? a river\na river"):
        pieces.encode(pa.array([text]))
    assert sorted(asked) == sorted(set(asked)) and asked.count(b" river") == 1 and not any(b"river" in x and x != b" river" for x in asked)


def test_token_files_give_back_what_was_written(spark, documents, vocabulary):
    tokenizer, path = Tokenizer.from_str(vocabulary), run_folder(spark, "test")
    write_token_files(documents([*enumerate(TEXTS), (3, TEXTS[3])]), path, vocabulary)
    expected, start, zeros = [], 0, 0
    for i, text in sorted([*enumerate(TEXTS), (3, TEXTS[3])], key=lambda x: x[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, zeros = start + len(ids), zeros + ids.count(0)
    assert sorted(tuple(r) for r in read_token_files(spark, path).collect()) == expected
    assert sum(r.n for r in count_token(spark, path, 0).collect()) == zeros


def test_an_empty_table_gives_empty_token_files(spark, documents, vocabulary):
    path = run_folder(spark, "test")
    write_token_files(documents([]), path, vocabulary)
    assert read_token_files(spark, path).count() == 0
