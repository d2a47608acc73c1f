import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.token_store import TextEncoder, read_tokens, write_tokens


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def encoders():
    return [
        TextEncoder(Path(get_tokenizer_path()).read_text(), 1, by_word)
        for by_word in (False, True)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from([*" \n\t\x01\x1c\x85\xa0\u0301Σİ'", "'s", "<|endoftext|>"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, fragments):
    full_text_encoder, word_encoder = encoders
    assert word_encoder.encode(
        pa.array(["".join(fragments)])
    ) == full_text_encoder.encode(pa.array(["".join(fragments)]))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(
            Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(), 1, by_word=True
        )


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, end_id):
    rows = [
        *make_edge_case_rows(),
        *[(n, generate_text(n, 40)) for n in range(200, 0, -1)],
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    write_tokens(
        docs,
        str(tmp_path),
        get_tokenizer_path(name),
        end_id,
        by_word=name.startswith("word"),
    )
    stored = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (
            row[0] or 0,
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id],
        )
        for row in rows
    ]
    assert sorted((row.doc_id or 0, row.ids) for row in stored) == sorted(expected)
    assert [row.doc_id or 0 for row in stored] == sorted(
        doc_id for doc_id, _ in expected
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([len(row.ids) for row in stored[:-1]]),
    ]


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path
):
    docs = make_documents(
        spark,
        [
            (n, f"{generate_text(n % 7, 25)} {n} {generate_text(n % 5, 25)}")
            for n in range(500)
        ],
    )
    dict_store = tmp_path / "shared"
    plain_store = tmp_path / "plain"
    write_tokens(docs, str(dict_store), get_tokenizer_path(), 1)
    write_tokens(docs, str(plain_store), get_tokenizer_path(), 1, dictionary_bytes=0)
    sizes = [
        sum(file.stat().st_size for file in store.glob("frames/*"))
        for store in (dict_store, plain_store)
    ]
    assert sizes[0] < sizes[1] / 2
    doc_filter = col("doc_id").isin(3, 4, 77)
    assert sorted(read_tokens(spark, str(dict_store), doc_filter).collect()) == sorted(
        read_tokens(spark, str(plain_store)).filter(doc_filter).collect()
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(dict_store), get_tokenizer_path(), 1)
    for file in dict_store.glob("frames/*"):
        file.write_bytes(next(plain_store.glob("frames/*")).read_bytes())
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_tokens(spark, str(dict_store), doc_filter).collect()
    (dict_store / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="manifest"):
        read_tokens(spark, str(dict_store))


def test_receipts_contain_token_id_checksum(spark):
    token_ids = [
        *Tokenizer.from_file(get_tokenizer_path()).encode("Two coffees").ids,
        1,
    ]
    receipts = queries.round_trip_token_store(
        make_documents(spark, [(2, "Two coffees"), (1, None)])
    ).drop("store")
    assert sorted(map(tuple, receipts.collect())) == [
        (1, 0, 1, zlib.crc32(b"\x01\0\0\0")),
        (2, 1, len(token_ids), zlib.crc32(np.array(token_ids, "<u4").tobytes())),
    ]


def test_empty_input_produces_empty_store(spark):
    assert queries.round_trip_token_store(make_documents(spark, [])).collect() == []
