import os
import zlib

import numpy as np
import pytest

from revlens.llm import packing
from revlens.llm.packing import pack, packed_documents, token_pieces
from revlens.llm.token_files import FrequencyTable, decode_block, encode_block, read_token_set, write_token_set
from revlens.llm.tokens import WordEncoder
from tests.llm.documents import documents

TEXTS = ["", None, "Hello, World!  it's 2024 ok   x\x1cy", "́ é É ΣΣ 中文 <|endoftext|> don't",
         "ab " * 20_000, "z" * 5_000, '"', "\ttabs\nand lines\r\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(tokenizer, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encode_like_whole_texts(tokenizer):
    for encoder in (WordEncoder(tokenizer), WordEncoder(tokenizer, most_words=3)):
        for text, ids in zip(TEXTS, encoder.encode_all(TEXTS, end_id=1)):
            assert ids.tolist() == whole(tokenizer, text)


def test_new_words_share_calls_of_the_tokenizer(tokenizer):
    # Words made up for the test.
    words = [f"{a}{b}{end}" for a in ("Wor", "\x1c", "é", "'s", "İ", "ß中") for b in range(60) for end in ("", ",", "<|endoftext|>", "\0")]
    encoder, given = WordEncoder(tokenizer), []

    class Counting:
        def __getattr__(self, name, inner=encoder.tokenizer):
            return lambda texts, **options: given.extend(texts) or getattr(inner, name)(texts, **options)

    encoder.tokenizer = Counting()
    assert encoder.encode_all([" ".join(words)], end_id=1)[0].tolist() == whole(tokenizer, " ".join(words))
    assert len(given) < len(words) / 20


def test_a_full_memory_keeps_words_that_recur(tokenizer):
    encoder, learnt = WordEncoder(tokenizer, most_words=100), []
    encode = encoder._word_ids
    encoder._word_ids = lambda words: learnt.extend(words) or encode(words)
    for i in range(40):
        text = f"a word that recurs {' '.join(f'once{i}x{k}' for k in range(30))}"
        assert encoder.encode_all([text, text[:18]], end_id=1)[0].tolist() == whole(tokenizer, text)
        assert len(encoder) <= 100
    assert len(learnt) == len(set(learnt))


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 200_001])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 40_000).astype(np.uint32)
    table = FrequencyTable.from_counts(*np.unique(np.append(ids, [7, 70_000]), return_counts=True))
    assert table.scaled.sum() == 1 << table.bits
    data = encode_block(ids, table, most_lanes=64, segment_steps=32)
    assert (decode_block(data, table) == ids).all()
    if n == 200_001:
        assert (decode_block(data, table, 1, 3) == ids[64 * 32:64 * 32 * 3]).all()
        assert len(data) < 0.6 * 4 * n
        with pytest.raises(ValueError):
            decode_block(data[:-4000] + bytes(4000), table)


def test_token_set_keeps_order_and_ids(spark, tokenizer, scratch):
    rows = [(7 * i % 97, TEXTS[i % len(TEXTS)]) for i in range(97)]
    write_token_set(documents(spark, rows), f"{scratch}/set", tokenizer, block_ids=5000)
    found = {r.doc_id: r for r in read_token_set(spark, f"{scratch}/set").collect()}
    assert len(found) == 97
    start = 0
    for doc_id, text in sorted(rows):
        row = found[doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == whole(tokenizer, text)
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens
    write_token_set(documents(spark, []), f"{scratch}/none", tokenizer)
    assert read_token_set(spark, f"{scratch}/none").count() == 0


def test_packed_sequences_have_no_gaps(spark, tokenizer):
    docs = documents(spark, [(i, TEXTS[i % len(TEXTS)]) for i in range(60)] + [(0, TEXTS[0])])
    rows = packed_documents(docs, tokenizer, capacity=4096).collect()
    whole_texts = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length
        if r.doc_id:
            assert r.start == len(whole_texts.get(r.doc_id, b"")) // 4 and (r.length == 4096 or r.start + r.length)
            whole_texts[r.doc_id] = whole_texts.get(r.doc_id, b"") + r.ids
    for doc_id, ids in whole_texts.items():
        assert np.frombuffer(ids, "<u4").tolist() == whole(tokenizer, TEXTS[doc_id % len(TEXTS)])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        assert sum(n for _, n in parts) <= 4096
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    assert len(sequences) <= 1 + 1.02 * sum(r.length for r in rows) / 4096


def test_packing_tasks_get_no_ids(spark, tokenizer, monkeypatch):
    given = []
    monkeypatch.setattr(packing, "pack", lambda pieces, *rest: given.extend(pieces.columns) or pack(pieces, *rest))
    assert "ids" in packed_documents(documents(spark, [(1, "a")]), tokenizer).columns
    assert "length" in given and "ids" not in given


def test_pack_fills_sequences(spark):
    lengths = spark.range(20_000).selectExpr("id AS doc_id", "0 AS piece", "1 + pmod(xxhash64(id), 1500) AS length")
    packed = pack(lengths, capacity=4096, task_pieces=10_000)
    used = packed.selectExpr("count(DISTINCT sequence_id) AS n", "sum(length) / 4096 AS least").first()
    assert used.n <= 1.01 * float(used.least) + 2
    assert token_pieces(documents(spark, []), "").count() == 0
    assert pack(lengths.limit(0)).count() == 0


def test_checksum_is_of_little_endian_ids():
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0")
