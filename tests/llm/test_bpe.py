import hashlib
import random
from array import array

import pytest
import tiktoken

from pitwall.llm import bpe
from tests.llm.docs import documents


@pytest.fixture(scope="module")
def ranks():
    with open(bpe.default_rank_file(), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=bpe._load(ranks, bpe.SPLIT_PATTERN)[0].ranks)


def ids(text, ranks):
    return array("I", bpe.encode_text(text, ranks)).tolist()


def test_random_texts_encode_as_the_tokenizer_library_does(ranks, reference):
    random.seed(3)
    letters = " \n\t\r\u0085\x1c  '’stvredlm aàéßñ12²½Ⅷ漢字🙂!#.,​　"
    for _ in range(5000):
        text = "".join(random.choices(letters, k=random.randint(0, 25)))
        assert ids(text, ranks) == reference.encode_ordinary(text), repr(text)
        assert bpe.decode_bytes(bpe.encode_text(text, ranks), ranks) == text.encode()


@pytest.mark.parametrize("text", ["a" * 30_000, "ab" * 20_000, "=-" * 9_000, "x y" * 40_000, "\n" * 70_000 + "a", ""])
def test_very_long_pre_tokens_and_texts(text, ranks, reference):
    assert ids(text, ranks) == reference.encode_ordinary(text)


def test_ranks_of_a_large_vocabulary(ranks):
    small = bpe._load(ranks, bpe.SPLIT_PATTERN)[0].ranks
    large = {k: v + 180_000 for k, v in small.items()}
    for piece in (b"unbelievablenesses", b"ab" * 500, bytes(range(256))):
        assert bpe.merge_bytes(piece, large) == [i + 180_000 for i in bpe.merge_bytes(piece, small)]


def test_columns_and_digests(spark, ranks):
    docs = documents(spark, [(1, "Hello there"), (2, None), (3, ""), (1, "Hello there")])
    coded = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, ids_col="row"), ids_col="row").collect()}
    assert coded[1].decoded == b"Hello there" and coded[2].decoded is None and coded[3].decoded == b""
    rows = sorted(bpe.token_digests(docs).collect())
    assert [r.doc_id for r in rows] == [1, 1, 2, 3] and rows[0] == rows[1]
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows[2][1:] == rows[3][1:] == (0, nothing, nothing)
    assert rows[0].ids_sha256 == hashlib.sha256(bpe.encode_text("Hello there", ranks)).hexdigest()
    assert bpe.token_digests(docs.limit(0)).count() == 0
