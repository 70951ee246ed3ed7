"""Test the BPE encoder and decoder against the tokenizers library."""

import json
import os
import random
import sys
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendfeed.llm import bpe
from tests.llm.corpora import documents, to_sorted_tuples, generate_edge_case_rows
from tests.support.frames import create_df


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def agree(library, vocabulary):
    encoder = bpe.Encoder(vocabulary)
    return (
        lambda text: array("i", encoder.encode(text)).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.text()
    | st.lists(st.sampled_from([*" \n\t'stremld01=-.aA", "<|endoftext|>", "<|"])).map(
        "".join
    )
)
def test_encode_matches_library_for_arbitrary_text(agree, text):
    assert agree(text)


def test_concatenated_tokens_follow_merge_rules(agree, vocabulary):
    rng = random.Random(1)
    words = [
        token for token in vocabulary.tokens if token.isascii() and token.isalpha()
    ]
    assert agree(
        " ".join(
            "".join(rng.choices(words, k=rng.randint(2, 5))) for _ in range(20_000)
        )
    )


def test_repeated_characters_merge_left_to_right(agree):
    assert all(
        agree(character * length)
        for character in "a0=-._ \né"
        for length in range(1, 140)
    )


def test_encodes_very_long_pretoken(agree):
    assert agree("".join(random.Random(1).choices("abet", k=200_000)))


def test_encode_matches_library_across_unicode_planes(agree):
    code_points = [
        cp for cp in range(0, sys.maxunicode // 4, 7) if not 0xD800 <= cp < 0xE000
    ]
    assert agree("".join(f"{chr(cp)}'s " for cp in code_points))


@pytest.mark.parametrize("ending", ["", "🙂"], ids=["alone", "beside a higher plane"])
def test_encode_matches_library_for_all_bmp_characters(agree, ending):
    characters = [chr(cp) for cp in range(0x10000) if not 0xD800 <= cp < 0xE000]
    assert agree(
        "".join(f"{character}'s  {character}1 " for character in characters) + ending
    )


def test_documents_round_trip_without_truncation(spark, library, vocabulary):
    rows = [*generate_edge_case_rows() * 6, (1000, "one<|endoftext|> two")]
    tokenized_df = bpe.tokenize(documents(spark, rows), vocabulary)
    tokenized_df = tokenized_df.withColumn("ids", bpe.encode("text", vocabulary))
    expected = [
        (row[0], ids := library.encode(row[1] or "").ids, ids, len(ids), True, "extra")
        for row in rows
    ]
    assert to_sorted_tuples(
        tokenized_df, "doc_id", "token_ids", "ids", "n_tokens", "round_trip", "key"
    ) == to_sorted_tuples(expected)


def test_tokenize_evaluates_udf_once(spark, vocabulary):
    plan = (
        bpe.tokenize(documents(spark, [(1, "a")]), vocabulary)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("bpe_round_trip(") == plan.count("ArrowEvalPython") == 1


def test_decode_matches_library_for_arbitrary_ids(spark, library, vocabulary):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(30))]
        for _ in range(500)
    ]
    ids_df = create_df(
        spark, "ids array<int>", [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.tokenize(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        bpe.Vocabulary.load(get_tokenizer_path("word_bpe_49k.json"))


def test_rejects_unreachable_merge(tmp_path):
    with open(get_tokenizer_path(), encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    spec["model"]["merges"] = ["a b", "b c", "a bc"]
    (tmp_path / "odd.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="never join"):
        bpe.Vocabulary.load(str(tmp_path / "odd.json"))


def test_cache_size_is_bounded_for_long_pretokens(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_LENGTH", 5000)
    encoder = bpe.Encoder(bpe.Vocabulary.load())
    texts = ["ab" * repeats for repeats in range(500, 540)]
    first_pass = [encoder.encode(text) for text in texts]
    assert sum(map(len, encoder.encoded)) < 5000 + len(texts[-1])
    assert [encoder.encode(text) for text in reversed(texts)] == first_pass[::-1]
