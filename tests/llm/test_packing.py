"""Test sequence packing with token ID round trips and a reference sum-of-squares packer."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import AddedToken, Tokenizer

from hydroprofile.llm import jobs, tokenizing
from hydroprofile.llm.packing import (
    SumOfSquaresPacker,
    pack_documents,
    padded_sequences,
)
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns


def load(name=tokenizing.DEFAULT_VOCABULARY):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def get_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])]


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 40_000)
    tokenizer, rng = load(name), random.Random(0)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    fragments = [
        *"   \n\t\xa0\u2003\u3000\x85\x00é中😀<7.",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [get_token_ids(tokenizer, text) for text in texts]
        assert [
            part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])
        ] == expected
    assert encoder.encode(pa.array(["", ""]))[0].tolist() == [0, 0]


def test_word_is_tokenized_once_regardless_of_trailing_text(monkeypatch):
    tokenizer, calls = load(), []
    encoder = tokenizing.Encoder(tokenizer.to_str())
    tokenize = encoder._tokenize
    monkeypatch.setattr(
        encoder, "_tokenize", lambda text: calls.append(text) or tokenize(text)
    )
    for suffix in ["", ",", ".", "'s", "?!", "-bound", "\nNext", ".\n\nNext", "\tcell"]:
        texts = [f"A harbour{suffix}", f"The harbour{suffix} again"]
        assert encode_texts(encoder, texts) == [
            get_token_ids(tokenizer, text) for text in texts
        ]
    assert ["".join(calls).count(word) for word in ("harbour", "Next")] == [1, 1]


@pytest.mark.parametrize(
    "added",
    [
        [],
        ["a.b", "7-", "!a"],
        ["\na", "b\t"],
        ["a b", "  "],
        [AddedToken("the", single_word=True), AddedToken("-a", single_word=True)],
        [AddedToken("the", lstrip=True, rstrip=True)],
    ],
)
def test_splitting_on_punctuation_and_line_breaks_preserves_token_ids(added):
    tokenizer, rng = load(), random.Random(2)
    tokenizer.add_tokens(added)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    # Fragments for generating random synthetic text.
    fragments = [
        *"  \n\n\r\t\x0b\x1c\xa0\u2028é’aabs7.,!-_'<|",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = ["end\n\n", "", "next", "\n", "."]
        texts += [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)
        ]
        assert encode_texts(encoder, texts) == [
            get_token_ids(tokenizer, text) for text in texts
        ]


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(1), 24
    packer, levels = SumOfSquaresPacker(capacity, capacity), []
    for item_id in range(600):
        size = rng.randint(1, capacity)

        def simulate_placement(level):
            level_counts = Counter(levels) - Counter([level]) + Counter([level + size])
            return [
                open_level
                for open_level in level_counts.elements()
                if open_level < capacity
            ]

        def cost(level):
            return (
                sum(count**2 for count in Counter(simulate_placement(level)).values()),
                -level,
            )

        levels = simulate_placement(
            min((level for level in {0, *levels} if level + size <= capacity), key=cost)
        )
        list(packer.add(item_id, np.zeros(size)))
        assert (
            packer.counts.tolist()
            == np.bincount(levels, minlength=capacity + 1).tolist()
        )


@pytest.mark.parametrize("options", [{}, {"max_open": 3}, {"shortest_cut": 128}])
def test_chunks_reconstruct_every_document_and_are_packed_contiguously(spark, options):
    rows = [(n, generate_text(n, 3 * n)) for n in range(60)]
    rows += [
        (7, generate_text(7, 21)),
        (7, "other"),
        (None, "no id"),
        (70, None),
        (71, generate_text(71, 30_000)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "ids", "offset", "row_id")
    chunks = pack_documents(docs_df, capacity=128, **options).collect()

    rebuilt = defaultdict(list)
    sequence_lengths = Counter()
    tokenizer = load()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.length) == (len(rebuilt[chunk[:3]]), len(chunk.ids))
        rebuilt[chunk[:3]] += chunk.ids
    expected = Counter(
        (doc_id, *get_token_ids(tokenizer, text)) for doc_id, text in rows
    )
    assert Counter((key[0], *ids) for key, ids in rebuilt.items()) == expected
    assert all(doc_tokens == len(ids) for (_, _, doc_tokens), ids in rebuilt.items())
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 128
    if "shortest_cut" in options:
        assert all(chunk.start % 128 == 0 for chunk in chunks)


def test_sequences_are_padded_in_order(spark):
    chunks_df = pack_documents(
        documents(spark, [(1, "a b"), (2, None)]).coalesce(1), 6, end_id=9
    )
    a, b, _ = get_token_ids(load(), "a b")
    assert collect_rows(padded_sequences(chunks_df, 6, pad_id=-1)) == [
        (0, [a, b, 9, 9, -1, -1], 4, [0, 3])
    ]


def test_token_counts_include_eos_token(spark):
    texts = [None, "", generate_text(1, 500)]
    counts_df = documents(spark, enumerate(texts)).select(tokenizing.token_count(spark))
    assert collect_rows(counts_df) == [
        (len(get_token_ids(load(), text)),) for text in texts
    ]


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_job_packs_with_low_padding_and_no_shuffle(spark, sample_dir):
    packed_df = jobs.packed_pieces(spark, sample_dir)
    tokenizer = load()
    assert "Exchange" not in get_physical_plan(packed_df)
    chunks = packed_df.collect()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: get_token_ids(tokenizer, doc["text"]) for doc in docs}
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *expected_ids)
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.99 * 1024 * len({chunk.sequence_id for chunk in chunks})
