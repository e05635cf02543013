"""Token files against encoding each text by itself, on small made-up texts with odd rows."""

import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickrank.llm.token_files import MANIFEST, encode_documents, read_token_files, write_token_files

# Made-up texts: null, empty, blanks only, words of several scripts, a control character, and a long one.
TEXTS = [None, "", " \n\t", "It's the 2nd test; isn't it?", "é́ ß 😀 x", "one\ttwo\r\nthree", "a mark \x01 and a\x01b", "<b>1,234.5</b> " * 9, "long text of many words " * 20_000]


def _expected(file, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, -1, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(3)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_each_text_alone(documents, file):
    encoded = encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], file)).collect()
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded}
    assert found == dict(enumerate(_expected(file, TEXTS)))


def test_files_give_all_documents_back_in_order(spark, documents, scratch):
    write_token_files(documents, f"file://{scratch}/ids")
    rows = read_token_files(spark, f"file://{scratch}/ids").collect()
    expected = _expected("word_bpe_49k.json", TEXTS)
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.n_tokens for r in rows] == [len(ids) for ids in expected]
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    with pytest.raises(ValueError):
        write_token_files(documents, f"file://{scratch}/ids")


def test_only_wanted_documents_are_decompressed(spark, documents, scratch):
    write_token_files(documents.coalesce(1), f"{scratch}/ids")
    with open(f"{scratch}/ids/{MANIFEST}") as listed:
        names = [file["name"] for file in json.load(listed)["files"]]
    # Deliberately damaged frame: that of the first document, which is the first in the first file.
    with open(f"{scratch}/ids/{names[0]}", "r+b") as file:
        file.seek(8)
        file.write(b"\xff\xff\xff")
    assert [r.doc_id for r in read_token_files(spark, f"{scratch}/ids", [5, 3, 99]).collect()] == [3, 5]
    with pytest.raises(Exception, match="(?i)zstd|checksum|corrupt|decompress"):
        read_token_files(spark, f"{scratch}/ids").collect()


def test_repeated_and_missing_numbers_and_no_rows(spark, scratch):
    rows = spark.createDataFrame([(4, "b"), (None, "a"), (4, "b"), (-3, None)], "doc_id long, text string")
    write_token_files(rows, f"{scratch}/some")
    assert [(r.doc_id, r.n_tokens) for r in read_token_files(spark, f"{scratch}/some").collect()] == [(None, 2), (-3, 1), (4, 2), (4, 2)]
    write_token_files(rows.limit(0), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []
