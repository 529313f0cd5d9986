import os
import random

import sentencepiece

from tests.llm.rows import SCHEMA, odd_documents
from tezgah.llm.token_counts import Counter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_by_parts_equal_whole_encodings():
    counter = Counter(PATH)
    rng = random.Random(5)
    bits = ["a", " ", " ", "  ", "the", "\n", "é", "▁", "<s>", "\t", "<unk>", "\xa0", "　"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(5000)]
    assert counter.count(texts) == [len(counter.processor.encode(t)) for t in texts]


def test_rows_with_nulls_and_long_texts(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).selectExpr("*", "'x' as n_tokens")
    whole = sentencepiece.SentencePieceProcessor(model_file=PATH)
    found = count_tokens(docs, PATH).collect()
    assert len(found) == len(odd_documents())
    for row in found:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(whole.encode(text)))
    assert count_tokens(docs.limit(0), PATH).count() == 0
