"""Benchmark items and words of any length, against a full edit-distance table and the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest

from socialframe.llm import decontaminate
from socialframe.llm.sentencepiece_codec import WordEncoder, load_model


def edits_within(item: str, text: str) -> int:
    """Least edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, wanted in enumerate(item):
        new = [i + 1]
        for j, char in enumerate(text):
            new.append(min(row[j] + (wanted != char), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def damaged(rng: random.Random, text: str, n: int) -> str:
    chars = list(text)
    for _ in range(n):
        k = rng.randrange(len(chars))
        chars[k:k + 1] = rng.choice([[], [rng.choice("abcde")], [chars[k], rng.choice("abcde")]])
        chars = chars or ["a"]
    return "".join(chars)


@pytest.mark.parametrize("long_item", [4000, 20])
def test_items_of_any_length_are_found_within_a_tenth_of_edits(monkeypatch, long_item):
    """Made-up items of 1 to 60 characters; the second round aligns even short ones by the method for long ones."""
    monkeypatch.setattr(decontaminate, "LONG_ITEM", long_item)
    rng = random.Random(4)
    found = 0
    for _ in range(150):
        items = [decontaminate.normalise("".join(rng.choice("abcde ") for _ in range(n)))
                 for n in rng.sample([1, 3, 5, 8, 10, 11, 15, 19, 20, 25, 30, 31, 40, 60], 5)]
        texts = [decontaminate.normalise(" ".join([damaged(rng, rng.choice(items) or "a", rng.randint(0, 4)),
                                                   "".join(rng.choice("abcde") for _ in range(rng.randint(0, 12)))]))
                 for _ in range(4)]
        index = decontaminate.Items(list(enumerate(items)), 8, 0.1)
        got = {(row, index.ids[item]): edits for row, item, edits, *_ in index.matches(texts)}
        assert got == {(row, k): edits for row, text in enumerate(texts) for k, item in enumerate(items)
                       if item and (edits := edits_within(item, text)) <= len(item) // 10}
        found += len(got)
    assert found > 300


def test_an_item_of_a_million_characters_and_one_of_five(spark):
    rng = random.Random(5)
    item = decontaminate.normalise("".join(rng.choice("abcdefghijk lmnop") for _ in range(1_000_000)))
    copy = list(item)
    for k in range(1000, 31000, 1000):
        copy[k] = "xy"
    docs = spark.createDataFrame([(1, "zz " + "".join(copy)), (2, "say hurry there"), (3, "nothing")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "Hurry"), (3, ""), (4, None)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in sorted(found)] == [(1, 1, 1), (2, 2, 1)]
    assert 30 <= min(r.edits for r in found if r.item_id == 1) <= 60


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_nul_characters_and_texts_without_spaces_give_the_ids_of_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=path), WordEncoder(load_model(path))
    rng = random.Random(3)
    han = [chr(code) for code in range(0x4E00, 0x5600)]
    parts = ["\0", "a", "\n", " ", "  ", "the", "ing", "é", "漢", "▁", "😀", "\t", "0", "="]
    texts = ["a\n\0b", "\0", "\0\0a", " " * 50, "".join(rng.choices(han, k=300_000))]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(2000)]
    texts += ["".join(rng.choices(["the", "house", "tion", "q"], k=rng.randint(20, 100))) for _ in range(100)]
    assert encoder.encode(texts).to_pylist() == [library.encode(text) for text in texts]
