"""Token counts and ids against the tokenizers library itself."""

import os
import random

import numpy as np
import pytest
from stationclimate.llm import bpe_codec, token_counts
from tokenizers import Tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    random.seed(2)
    letters = [*map(chr, range(32, 127)), *"éèßñÇΣσİı中文字👍🏽́‍\n\t'''ssstrevemlld"]
    made = ["", "x" * 700, "hahaha" * 90, "I'd 'Sabc''s", "<|endoftext|> a<|startoftext|>b", "ΟΔΟΣ İ x́"]
    made += ["".join(random.choices(letters, k=random.choice([4, 40]))) for _ in range(400)]
    return made + ["".join(random.choices(random.choice(["ab", "the", "=-_"]), k=300)) for _ in range(60)]


def test_ids_and_decoded_text(spark, texts):
    library = Tokenizer.from_file(PATH)
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in bpe_codec.encode_documents(frame, PATH).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert found[-1].n_tokens == 0 and found[-1].decoded == ""


def test_counts(spark, texts):
    library = Tokenizer.from_file(PATH)
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in token_counts.count_tokens(frame, PATH, 100).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].over_limit) == (n, n > 100)
        assert found[i].n_bytes == len(text.encode())
    assert found[-1].n_tokens == 0


def test_odd_documents(odd_documents, no_documents):
    assert bpe_codec.encode_documents(odd_documents, PATH).count() == odd_documents.count()
    assert token_counts.count_tokens(no_documents, PATH).count() == 0
