import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    return bpe._load(bpe.vocabulary(PATH))


def ids(codec, text):
    packed = codec.encode(text)
    return [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)]


def test_same_ids_as_the_library(codec):
    library = Tokenizer.from_file(PATH)
    rng = random.Random(5)
    texts = ["", " ", "\n\n  x", "it's we'll I'D", "aaaa" * 3000, "<|endoftext|> a<|endoftext|><|endoftext|>", "\x1c\x1f a\x85b\xa0  c", "é \U0001f600‍", "\x00"]
    texts += ["".join(chr(rng.choice((rng.randrange(1, 0x250), 32, 10, rng.randrange(0x300, 0xD000)))) for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    texts += ["".join(rng.choice("abtheinr ") for _ in range(300)) for _ in range(50)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(codec, text) == want, repr(text)
        assert codec.decode(want) == library.decode(want, skip_special_tokens=False) == text


def test_splitting_agrees_on_every_character(codec):
    library = Tokenizer.from_file(PATH)
    for low in range(0, 0x30000, 64):
        text = "".join(f"a{chr(c)} {chr(c)}1" for c in range(low, low + 64) if not 0xD800 <= c < 0xE000)
        assert ids(codec, text) == library.encode(text, add_special_tokens=False).ids, hex(low)


def test_columns_nulls_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "ab ab", None)], "doc_id int, text string, token_ids string")
    out = bpe.encode(rows, bpe.vocabulary(PATH)).collect()
    assert [(r.doc_id, r.text, r.decoded_text) for r in out] == [(1, None, ""), (1, "", ""), (None, "ab ab", "ab ab")]
    assert [len(r.token_ids) // 4 for r in out] == [0, 0, 2]
    assert bpe.encode(rows.limit(0), bpe.vocabulary(PATH)).count() == 0
