"""Chunked encoding against the tokenizers library on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from martlet.llm.bpe import encode_documents
from tests.llm.rows import copied_texts, documents

ODD = ["é é ́x", "A'LL don't  we'RE x y", "<|endoftext|> a<|startoftext|>b", "123 45\n\n\n6 7", "日本 語\tΣΑΣ ς",
       " lead and trail \n", "\x1c\x1d a \x85 b", "🙂🙂 🙂", "!!! ??? ...", "a\r\nb", "word " * 3000]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_whole_text_encoding(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    texts = copied_texts(3) + ODD
    got = {r.doc_id: r for r in encode_documents(documents(spark, texts), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].ids, got[i].n_tokens) == (ids, len(ids)), repr(text)[:80]
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_documents(documents(spark, ["a"]).limit(0), path).collect() == []
