import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pvcube.llm.packing import default_vocabulary
from pvcube.llm.token_files import TokenFile, read_token_files, write_token_files
from rows import SCHEMA, documents, made_up_texts


def test_every_document_comes_back(spark, scratch_dir):
    texts, vocabulary = made_up_texts(60), default_vocabulary("word_bpe_49k.json")
    files, dictionary = write_token_files(documents(spark, texts), scratch_dir + "/ids", vocabulary)
    rows = sorted(read_token_files(files, dictionary).collect())
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for i, row in enumerate(rows):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(texts)
    file = TokenFile(files.orderBy("part").first().path, dictionary)
    assert file.find(1).tolist() == [1]
    with pytest.raises(KeyError):
        file.find(10**9)
    with pytest.raises(ValueError):
        TokenFile(files.first().path, b"another dictionary")


def test_empty_table_and_rows_without_id(spark, scratch_dir):
    vocabulary = default_vocabulary("word_bpe_49k.json")
    assert read_token_files(*write_token_files(spark.createDataFrame([], SCHEMA), scratch_dir + "/none", vocabulary)).collect() == []
    docs = spark.createDataFrame([(None, "b"), (3, "a"), (3, "a")], "doc_id long, text string")
    rows = read_token_files(*write_token_files(docs, scratch_dir + "/some", vocabulary)).collect()
    assert sorted((r.start, r.doc_id) for r in rows) == [(0, 3), (2, 3), (4, None)]
