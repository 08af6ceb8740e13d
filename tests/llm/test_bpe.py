"""Test BPE encoding and decoding against the tokenizers library, and lexicon lookups against a dict."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallario.llm import queries
from tallario.llm.bpe import BpeCodec
from tallario.llm.transducer import Transducer, compile_lexicon
from tallario.llm.vocabulary import Vocabulary
from tallario.workspace import literal_table
from tests.llm.support import (
    make_documents_df,
    prose,
    read_shared_rows,
    with_clashing_columns,
)
from tests.support import shared_delivery_path

EDGE_CASE_FRAGMENTS = [
    *"'' \n\t 　\x85\x1c\0ast1٣!é😀中́",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "a" * 40,
    "=" * 33,
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=3)), max_size=12
).map("".join)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def build_transducer(directory, entries):
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Transducer(str(directory / "lexicon"))


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, max_size=8))
def test_batch_encoding_matches_per_text_encoding(vocabulary, tokenizer, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_lexicon_lookup_matches_dict(tmp_path):
    rng = random.Random(1)
    words = sorted(
        {bytes(rng.choices(b"\0ab\xff", k=rng.randrange(6))) for _ in range(900)}
    )
    entries = {
        word: [rng.randrange(3) for _ in range(rng.randrange(4))]
        for word in rng.sample(words, 200)
    }
    actual = (
        build_transducer(tmp_path, entries.items()).look_up(pa.array(words)).to_pylist()
    )
    assert actual == [
        packed(entries[word]) if word in entries else None for word in words
    ]


def test_lexicon_shares_suffix_states(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    lexicon = build_transducer(
        tmp_path,
        [
            (stem + suffix, [stems[stem], suffixes[suffix]])
            for stem in stems
            for suffix in suffixes
        ],
    )
    # Expected states: initial, after a stem, after "i", "in" and "e", after a complete word, and past the word's end.
    assert lexicon.states == 7


def test_round_trip_handles_edge_case_rows(spark, vocabulary, tokenizer):
    texts = [
        None,
        "",
        "it's <|endoftext|> the the",
        "ab" * 30_000,
        " " * 5_000 + "x",
        prose(random.Random(1), 50_000),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    codec = BpeCodec.for_corpus(docs_df, vocabulary, lexicon_words=50)
    encoded_df = codec.encode(docs_df)
    expected = [
        (doc_id, packed(tokenizer.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text in rows
    ]
    assert [(row.doc_id, bytes(row.ids)) for row in encoded_df.collect()] == expected
    assert codec.decode(encoded_df).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), 50_256, 60_000]) for _ in range(n % 9)]
        for n in range(300)
    ]
    encoded_df = literal_table(
        spark,
        [*enumerate(map(packed, id_lists)), (None, None)],
        "doc_id long, ids binary",
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]
    assert [
        row.text for row in BpeCodec(vocabulary).decode(encoded_df).collect()
    ] == expected


def test_round_trip_with_codec_built_from_empty_corpus(spark, vocabulary):
    codec = BpeCodec.for_corpus(make_documents_df(spark, []), vocabulary)
    assert codec.round_trip(make_documents_df(spark, [])).collect() == []
    assert (
        codec.round_trip(make_documents_df(spark, [(1, "new words")])).first().text
        == "new words"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_query_digests(spark, tokenizer):
    expected = []
    for row in read_shared_rows("sf0.001", "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = (
            sha256(content).hexdigest()
            for content in (packed(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        queries.token_round_trips(spark, shared_delivery_path("sf0.001")).collect()
    ) == sorted(expected)
