import os
import random
import time

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, odd_documents
from tezgah.llm.bpe import Codec, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_encoding_equals_the_library_on_random_texts(library):
    with open(PATH, encoding="utf-8") as file:
        codec = Codec(file.read())
    rng = random.Random(5)
    bits = ["a", "b", " ", "  ", "\n", "é", "ß", "漢", "😀", "'s", "'LL", "12", "½", "\x1c", "\x85", "　", "<|endoftext|>", "!!", "the", "ing", "aaaa", "\x00", "�"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghij", k=rng.randint(1, 30))) for _ in range(3000)] + ["a" * 3001, " " * 999]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(codec.encode(text)) == text == library.decode(ids, skip_special_tokens=False)


def test_long_texts_without_spaces_take_linear_time(library):
    with open(PATH, encoding="utf-8") as file:
        codec = Codec(file.read())
    rng = random.Random(6)
    took = []
    for n in (100_000, 1_000_000):
        text = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n))
        start = time.process_time()
        ids = codec.encode(text)
        took.append(time.process_time() - start)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert took[1] < 30 * took[0]


def test_rows_come_back_encoded_and_decoded(spark, library):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).selectExpr("*", "'x' as decoded")
    found = encode_texts(docs, PATH).collect()
    assert len(found) == len(odd_documents())
    for row in found:
        assert row.decoded == (row.text or "")
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
    assert encode_texts(docs.limit(0), PATH).count() == 0
