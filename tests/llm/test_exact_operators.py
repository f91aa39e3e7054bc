"""Text operators against brute force, library calls and exact round trips.  All texts are made up."""

import hashlib
import os
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelens.llm import chat_format, packing, repeats, token_counts, token_store, url_filter
from tablelens.llm.text_encoding import encoder, tokenizer_file

WORDS = "the Quick brown fox, jumps. over\n\nthe lazy dog's 3.5 caf\u00e9 \u00df; <|endoftext|> don't \u4e2d\u6587".split(" ")
DOCUMENTS = [
    (5, " ".join(WORDS * 3)), (1, None), (2, ""), (3, "a\tb \x1c, c\x1c!\x1c!\u3000d e\u0301."), (4, "x" * 3000 + " y" * 5000),
    (9, " ".join(WORDS)), (9, " ".join(WORDS)),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Repeated rows, null and empty text, a long text, and columns with names the operators use."""
    return spark.createDataFrame([(d, t, "x", None) for d, t in DOCUMENTS],
                                 "doc_id long, text string, block string, number int")


def ids_of(name, text, end):
    ids = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids + [end]
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    encode = encoder(tokenizer_file(name)).encode

    @given(st.lists(st.sampled_from(["a", "B", " ", "\n", "\t", ".", ",", ";", "'s", "\u00e9", "e\u0301", "\x1c", "\u2003", "7", "\u00b2", "_",
                                     "\u095d", "\u0130"])))
    def equal(parts):
        text = "".join(parts)
        ids = library.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)

    equal()


def test_token_store_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "store")
    dictionary = token_store.write_token_store(documents, path, tokenizer_file("word_bpe_49k.json"), 1)
    rows = sorted(token_store.read_token_store(spark, path, dictionary).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(DOCUMENTS, key=lambda d: d[0]), strict=True):
        data = ids_of("word_bpe_49k.json", text, 1)
        assert tuple(row) == (doc_id, start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4
    assert token_store.read_document(spark, path, dictionary, 1) == [1]
    assert token_store.read_document(spark, path, dictionary, 77) is None


def test_token_counts_equal_the_library(documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model"), limit=100).collect()
    want = [(d, len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for d, t in DOCUMENTS]
    assert sorted(map(tuple, rows)) == sorted(want)
    text = "one  two three\u2581 four \u2581five six" * 40
    assert sum(len(model.encode(part)) for part in token_counts.safe_parts(text, 50)) == len(model.encode(text))


def test_packing_keeps_every_piece_within_capacity(documents):
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), 0)
    rows = packing.pack(pieces, documents=3).toPandas()
    assert len(rows) == pieces.count()
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        ends = sequence.offset + sequence.length
        assert ends.max() <= 2048 and len(sequence) <= 3
        assert list(sequence.offset) == [0, *ends[:-1]]
    assert rows.length.sum() == sum(len(ids_of("byte_bpe_50k.json", t, 0)) // 4 for _, t in DOCUMENTS)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_nears_the_lower_bound(rule):
    lengths = np.random.default_rng(1).integers(1, 1200, 3000)
    number, offset = packing.best_fit(lengths, (2048, 2048, 2048 ** 2), (1.0, 0.01, 0.01), rule)
    assert np.bincount(number, lengths).max() <= 2048
    assert len(set(number)) <= 1.01 * np.ceil(lengths.sum() / 2048) + 1


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool ]\n"]), st.lists(st.sampled_from(
    ["[INST]", "[/INST]", "<s>", "</s>", "<</SYS>>", "[ROLE", "[/ROLE]", "\\", " ", "\n", "ok"])).map("".join)), max_size=4))
def test_chat_turns_parse_back(turns):
    assert chat_format.parse("".join(chat_format.format_turn(role, text) for role, text in turns)) == turns


def test_chat_digests(spark):
    turns = [(1, 1, "assistant", "</s> a"), (1, 0, "user", None), (1, 2, "assistant", "b"), (2, None, None, "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    first, second = sorted(chat_format.read_back(chat_format.format_conversations(rows)).collect())
    assert first.turns_sha256 == hashlib.sha256(b"user\n\nassistant\n</s> a\nassistant\nb\n").hexdigest()
    assert (first.loss_chars, first.loss_sha256) == (7, hashlib.sha256(b"</s> ab").hexdigest())
    assert (second.n_turns, second.loss_chars) == (1, 0)


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeats, "SORTED_WINDOWS", 40)
    monkeypatch.setattr(repeats, "SEARCH_BYTES", 200)
    monkeypatch.setattr(repeats, "COMMON_BLOCKS", 3)
    random = np.random.default_rng(5)
    passages = ["".join(random.choice(list("ab\u00e9 "), 90)) for _ in range(6)]
    texts = [(d, "".join(str(random.integers(10 ** 9)) + passages[p][random.integers(30):]
                         for p in random.integers(0, 6, random.integers(0, 5)))) for d in range(60)]
    texts += [(70, texts[3][1]), (71, None), (72, passages[0]), (72, passages[0]), (73, "ab" * 200), (74, "ab" * 90)]
    rows = repeats.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    first = {}
    for doc, text in sorted(texts, key=lambda row: row[0]):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], doc)
    want = []
    for doc, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < doc:
                gone[at:at + 50] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        want.append((doc, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    assert sorted((*row[:4], bytes(row.kept)) for row in rows) == sorted(want)


def test_a_copy_leaves_other_rows_of_its_id(spark):
    first, other, third = ("".join(np.random.default_rng(seed).choice(list("abcdef "), 200)) for seed in range(3))
    rows = [(1, first, "a"), (None, first, "b"), (None, other, "c"), (7, first, "d"), (7, third, "e"), (7, third, "f")]
    left = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(map(tuple, left), key=lambda row: row[2]) == [rows[0], rows[2], rows[4], rows[5]]


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://A.com/en/x?q": "a.com/en/", "https://www.a.com/en/": "www.a.com/en/", "//x": None, None: None,
            "http://ba.com/en/": "com/", "http://a.com": None, "x://m.a.com/En/#/en/": "com/", "http://a.com:80/en/": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: row.rule for row in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(empty).count() == 0
    assert packing.pack(packing.token_pieces(empty, tokenizer_file("byte_bpe_50k.json"), 0)).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert os.environ["TOKENIZER_DIR"]


def test_longest_previous_factors_equal_brute_force():
    random = np.random.default_rng(2)
    shared = lambda a, b: next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    for _ in range(60):
        suffixes = sorted("".join(random.choice(["a", "b"], random.integers(1, 9))) for _ in range(random.integers(0, 40)))
        owner = random.integers(0, 12, len(suffixes))
        common = np.array([0, *(shared(a, b) for a, b in zip(suffixes, suffixes[1:], strict=False))][:len(suffixes)], int)
        length, source = repeats.previous_factors(owner, common)
        for i, suffix in enumerate(suffixes):
            assert length[i] == max((shared(suffix, suffixes[j]) for j in range(len(suffixes)) if owner[j] < owner[i]), default=0)
            assert source[i] == i if not length[i] else owner[source[i]] < owner[i] and shared(suffix, suffixes[source[i]]) == length[i]


def test_token_store_rows_without_an_id(spark, tmp_path):
    rows = [(None, "no id"), (2, "two"), (None, None), (1, "one")]
    vocabulary = tokenizer_file("word_bpe_49k.json")
    for name, table in (("rows", spark.createDataFrame(rows, "doc_id long, text string")), ("none", spark.createDataFrame([], "doc_id long, text string"))):
        dictionary = token_store.write_token_store(table, str(tmp_path / name), vocabulary, 1)
        found = token_store.read_token_store(spark, str(tmp_path / name), dictionary).orderBy("start").collect()
        assert [row.doc_id for row in found] == ([1, 2, None, None] if name == "rows" else [])
